"""Inspect a live topic: the keys on each partition and the latest message for each key."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstar.operators.messages import DISPLAY_KEY_SQL, decode_ticks
from tickstar.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from tickstar.session import run_concurrently
from tickstar.sources import files
from tickstar.sources.batch_tables import BatchLog, KeyedTable
from tickstar.sources.scratch import staged, resolve_work_dir
from tickstar.sources.tables import open_file_topic
from tickstar.sources.topic import Topic
from tickstar.streaming.runner import CATCH_UP, DEFAULT_TRIGGER, start_foreach_batch

_KEYS = ("partition_no", "message_key")
_LISTING_SCHEMA = build_schema(
    partition_no=INT,
    msg_offset=LONG,
    message_key=STRING,
    name=STRING,
    current_price=DOUBLE,
)
_LAST_MESSAGE_SCHEMA = build_schema(
    last_offset=LONG, last_time=TIMESTAMP, last_name=STRING, last_price=DOUBLE
)
# Per-key metrics: name -> (data type, aggregate function, SQL expression for a single message).
_METRICS = {
    "message_count": (LONG, "sum", "1"),
    "malformed_count": (LONG, "sum", "is_malformed"),
    "keyless_count": (LONG, "sum", "is_keyless"),
    "first_offset": (LONG, "min", "msg_offset"),
    "earliest_time": (TIMESTAMP, "min", "msg_time"),
    "latest_time": (TIMESTAMP, "max", "msg_time"),
    "last_message": (
        _LAST_MESSAGE_SCHEMA,
        "max",
        "struct(msg_offset, msg_time, name, current_price)",
    ),
}
_KEY_METRICS_SCHEMA = build_schema(
    partition_no=INT,
    message_key=STRING,
    **{name: spec[0] for name, spec in _METRICS.items()},
)


class Inspector:
    """Maintains a ``listing`` of all messages, a ``view`` by key and a ``summary`` by partition under ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self._spark, self._work_dir = spark, work_dir
        self._tallies = KeyedTable(
            spark, f"{work_dir}/keys", _KEYS, _KEY_METRICS_SCHEMA
        )
        self.listing = BatchLog(spark, f"{work_dir}/message_audit", _LISTING_SCHEMA)
        summary_schema = _summarize_by_partition(
            files.empty(spark, _KEY_METRICS_SCHEMA)
        ).schema
        self.summary = KeyedTable(
            spark, f"{work_dir}/partition_summary", ["partition_no"], summary_schema
        )

    def start(self, topic: Topic, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
        """Read from the earliest offsets. Offsets are checkpointed in ``work_dir``, so no other consumer is affected."""
        partition_ids = list(range(topic.partition_count))
        topic_metadata = {
            "topic": topic.name,
            "partitions": partition_ids,
            "partition_count": len(partition_ids),
        }
        logging.getLogger(__name__).info("Inspecting %s", topic_metadata)
        files.write_json(
            self._spark, f"{self._work_dir}/partitions.json", topic_metadata
        )
        decoded = decode_ticks(
            topic.stream(positions={}), ["name", "current_price"]
        ).selectExpr("*", DISPLAY_KEY_SQL, "nullif(msg_key, X'') IS NULL AS is_keyless")
        return start_foreach_batch(
            decoded.drop("msg_key", "msg_value"),
            self._update,
            self._work_dir,
            "inspector",
            trigger,
        )

    def view(self) -> DataFrame:
        """Return the message count, malformed count, first offset and latest message per partition and key."""
        return self._tallies.read().select(
            *_KEYS, "message_count", "malformed_count", "first_offset", "last_message.*"
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as messages:
            append_listing = partial(self.listing.append, messages, batch_id)
            run_concurrently(
                self._spark, [append_listing, partial(self._tally, messages, batch_id)]
            )
        self.summary.replace_days(
            _summarize_by_partition(self._tallies.read()), [], batch_id
        )

    def _tally(self, messages: DataFrame, batch_id: int) -> None:
        metric_cols = [
            F.expr(sql).cast(data_type).alias(name)
            for name, (data_type, _, sql) in _METRICS.items()
        ]
        agg_exprs = [
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (_, agg_func, _) in _METRICS.items()
        ]
        combined_metrics = messages.select(*_KEYS, *metric_cols).union(
            self._tallies.read()
        )
        self._tallies.replace_days(
            combined_metrics.groupBy(*_KEYS).agg(*agg_exprs), [], batch_id
        )


def topic_inspector(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Inspect the whole topic and return its metrics by partition and key."""
    inspector = Inspector(spark, resolve_work_dir(spark, work_dir))
    inspector.start(open_file_topic(spark, data_dir), CATCH_UP).awaitTermination()
    return inspector.view()


def _summarize_by_partition(key_metrics: DataFrame) -> DataFrame:
    """Aggregate per-key metrics by partition, with the same columns as ``topic_health.partition_summary``."""
    return key_metrics.groupBy("partition_no").agg(
        F.expr("sum(message_count) AS message_count"),
        F.expr("min(first_offset) AS first_offset"),
        F.expr("max(last_message.last_offset) AS last_offset"),
        F.expr("min(earliest_time) AS first_time"),
        F.expr("max(latest_time) AS last_time"),
        F.expr("sum(keyless_count) AS keyless_count"),
        F.expr("count_if(message_count > keyless_count) AS key_count"),
    )
