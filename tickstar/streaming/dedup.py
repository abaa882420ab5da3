"""Deduplicate the tick stream so that producer retries do not become duplicate facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstar.operators.screening import filter_accepted, validate_messages
from tickstar.schemas import MEASURES, STRING, TIMESTAMP, build_schema
from tickstar.sources.batch_tables import BatchLog
from tickstar.sources.scratch import resolve_work_dir
from tickstar.sources.tables import open_file_topic
from tickstar.streaming.runner import CATCH_UP, DEFAULT_TRIGGER, start_stateful

_DISTINCT_TICKS_SCHEMA = build_schema(coin_id=STRING, recorded_at=TIMESTAMP, **MEASURES)


def distinct_ticks_log(spark: SparkSession, work_dir: str) -> BatchLog:
    """Open the log of distinct ticks, each stored in the batch in which it first arrived."""
    return BatchLog(spark, f"{work_dir}/distinct_ticks", _DISTINCT_TICKS_SCHEMA)


def start_dedup(
    messages: DataFrame, work_dir: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start deduplicating valid ticks by coin, timestamp and measures, no matter how late a duplicate arrives.

    ``dropDuplicates`` would shuffle every duplicate in a retry storm to one task. Partial aggregation combines
    duplicates before the shuffle, and a tick is new exactly when its earliest and latest batch times are equal.
    """
    ticks = filter_accepted(validate_messages(messages)).selectExpr(
        "coin_id",
        "filed_at AS recorded_at",
        *MEASURES,
        "current_timestamp() AS batch_time",
    )
    new_ticks = (
        ticks.groupBy(*_DISTINCT_TICKS_SCHEMA.names)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
    )
    log = distinct_ticks_log(messages.sparkSession, work_dir)
    return start_stateful(
        new_ticks, log.append, log.has_batch, work_dir, "dedup", trigger
    )


def stream_tick_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process all available messages on the topic and return the distinct valid ticks."""
    work_dir = resolve_work_dir(spark, work_dir)
    start_dedup(
        open_file_topic(spark, data_dir).stream(), work_dir, CATCH_UP
    ).awaitTermination()
    return distinct_ticks_log(spark, work_dir).read()
