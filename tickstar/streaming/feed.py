"""Push the latest prices to the reporting tool as facts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstar.operators import feed
from tickstar.plans.feed import labelled
from tickstar.sources.batch_tables import BatchLog
from tickstar.sources.receivers import PUSH, DryRunReceiver, Receiver, push_one
from tickstar.sources.scratch import resolve_work_dir
from tickstar.sources.warehouse import ParquetWarehouse, Warehouse
from tickstar.streaming.facts import FactStream
from tickstar.streaming.runner import CATCH_UP

FEED_TRIGGER = "10 seconds"


def push_log(spark: SparkSession, work_dir: str) -> BatchLog:
    """Return the log of each push's body, row count and status."""
    return BatchLog(spark, f"{work_dir}/feed_pushes", PUSH)


def start_feed(
    facts: FactStream,
    warehouse: Warehouse,
    receiver: Receiver,
    work_dir: str,
    trigger: str = FEED_TRIGGER,
    limit: int = feed.FEED_SIZE,
) -> StreamingQuery:
    """Start a query that pushes the latest facts seen so far after each non-empty micro-batch.

    The feed is updated incrementally from the batch and the stored feed, without scanning the history. The
    ``warehouse`` dimensions are reloaded for each batch to pick up coins added by a concurrent load.
    """
    spark = facts.spark
    snapshots = BatchLog(spark, f"{work_dir}/feed", feed.FEED_ROW)
    pushes = push_log(spark, work_dir)

    def refresh_feed(batch_df: DataFrame, batch_id: int) -> None:
        if pushes.has_batch(batch_id) or batch_df.isEmpty():
            return
        snapshots.append(
            feed.newest(
                labelled(batch_df, warehouse).union(snapshots.read_last()), limit
            ),
            batch_id,
        )
        pushes.append(
            push_one(feed.newest_body(snapshots.read_last(), limit), receiver), batch_id
        )

    return facts.start(refresh_feed, work_dir, "feed", trigger)


def feed_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    receiver: Receiver | None = None,
) -> DataFrame:
    """Stream the facts to the feed and return the rows of the last push. Without a ``receiver`` this is a dry run."""
    work_dir = resolve_work_dir(spark, work_dir)
    facts = FactStream(spark, data_dir)
    warehouse = ParquetWarehouse(spark, data_dir)
    start_feed(
        facts, warehouse, receiver or DryRunReceiver(), work_dir, CATCH_UP
    ).awaitTermination()
    return feed.parse_bodies(push_log(spark, work_dir).read_last().select("body"))
