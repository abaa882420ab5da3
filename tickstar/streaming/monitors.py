"""Topic monitors: polling uptime per coin and hot keys per partition."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstar.functions.clock import MINUTE, bucket_start
from tickstar.operators.messages import MESSAGE_KEY_SQL, decode_timestamped_ticks
from tickstar.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from tickstar.sources.batch_tables import BatchLog, KeyedTable
from tickstar.sources.scratch import staged, resolve_work_dir
from tickstar.sources.tables import open_file_topic
from tickstar.streaming.runner import CATCH_UP, DEFAULT_TRIGGER, start_foreach_batch

DEFAULT_NUM_COUNTERS = 400

_UPTIME_INTERVALS_SCHEMA = build_schema(
    coin_id=STRING, first_at=TIMESTAMP, last_at=TIMESTAMP, tick_count=LONG
)
_KEY_COUNTERS_SCHEMA = build_schema(
    partition_no=INT, message_key=STRING, approx_count=LONG
)


def uptime_table(spark: SparkSession, work_dir: str) -> KeyedTable:
    """Return the table of continuous uptime intervals for each coin."""
    return KeyedTable(
        spark,
        f"{work_dir}/uptime",
        ["coin_id", "first_at"],
        _UPTIME_INTERVALS_SCHEMA,
        "last_at",
    )


def start_uptime(
    messages: DataFrame,
    work_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    max_pause: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Start a query that maintains ``uptime_table``. Two stored intervals are merged if a late tick closes their gap.

    Each batch is pre-aggregated into buckets of width ``max_pause``, since no gap within one can exceed the limit.
    """
    table = uptime_table(messages.sparkSession, work_dir)

    def upsert_intervals(batch_df: DataFrame, batch_id: int) -> None:
        with staged(
            _merge_intervals(batch_df, bucket_start("first_at", max_pause))
        ) as new_intervals:
            lower_bound = (F.min("first_at") - max_pause).alias("since")
            coin_bounds = new_intervals.groupBy(F.col("coin_id").alias("coin")).agg(
                lower_bound
            )
            (days,) = (
                coin_bounds.agg(F.min("since").alias("since"))
                .select(_days_on_or_after("since", table.days))
                .first()
            )
            candidates = table.read(days).join(
                coin_bounds, F.expr("coin_id = coin AND last_at >= since"), "left_semi"
            )
            table.upsert(
                _merge_across_short_gaps(candidates.union(new_intervals), max_pause),
                batch_id,
                replaced=candidates,
            )

    single_tick_intervals = decode_timestamped_ticks(messages).selectExpr(
        "coin_id",
        "recorded_at AS first_at",
        "recorded_at AS last_at",
        "1L AS tick_count",
    )
    return start_foreach_batch(
        single_tick_intervals, upsert_intervals, work_dir, "uptime", trigger
    )


def start_hot_keys(
    messages: DataFrame,
    work_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    counters: int = DEFAULT_NUM_COUNTERS,
) -> StreamingQuery:
    """Start a query that maintains a Misra-Gries summary of at most ``counters`` keys per partition.

    Each batch's counts are added to the summary, and the largest evicted count is subtracted from the
    remaining keys (Agarwal et al., "Mergeable Summaries"). Regardless of arrival order, a key is undercounted
    by at most the partition's message count divided by ``counters + 1``.
    """
    summary_log = _key_counters_log(messages.sparkSession, work_dir)

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("partition_no", "message_key").count()
        # Rows with a NULL key sum to the partition's total message count.
        with_total = counts.selectExpr(
            "partition_no", "explode(array(message_key, NULL))", "count"
        )
        summary_log.append(
            _summarize_heavy_hitters(
                summary_log.read_last().union(with_total), counters
            ),
            batch_id,
        )

    keys = messages.where("length(msg_key) > 0").selectExpr(
        "partition_no", MESSAGE_KEY_SQL
    )
    return start_foreach_batch(keys, update_summary, work_dir, "hot_keys", trigger)


def read_hot_keys(
    spark: SparkSession,
    work_dir: str,
    share: float = 0.02,
    counters: int = DEFAULT_NUM_COUNTERS,
) -> DataFrame:
    """Return the keys that may hold at least ``share`` of their partition's messages, given the summary's error bound."""
    total_expr = (
        "max(approx_count) OVER (PARTITION BY partition_no) AS partition_messages"
    )
    summary = (
        _key_counters_log(spark, work_dir)
        .read_last()
        .selectExpr("*", total_expr)
        .where("message_key IS NOT NULL")
    )
    return summary.where(
        F.col("approx_count")
        >= (share - 1 / (counters + 1)) * F.col("partition_messages")
    )


def stream_feed_uptime(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume the topic and return the intervals in which each coin was polled without a long gap."""
    work_dir = resolve_work_dir(spark, work_dir)
    start_uptime(
        open_file_topic(spark, data_dir).stream(), work_dir, CATCH_UP
    ).awaitTermination()
    return uptime_table(spark, work_dir).read()


def approx_hot_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, share: float = 0.02
) -> DataFrame:
    """Consume the topic and return each partition's hot keys, approximated in bounded memory."""
    work_dir = resolve_work_dir(spark, work_dir)
    start_hot_keys(
        open_file_topic(spark, data_dir).stream(), work_dir, CATCH_UP
    ).awaitTermination()
    return read_hot_keys(spark, work_dir, share)


def _days_on_or_after(timestamp_col: str, days: list[str]) -> Column:
    return F.filter(
        F.lit(days).cast("array<string>"),
        lambda day: day.cast("date") >= F.col(timestamp_col).cast("date"),
    )


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    """Merge the intervals into one per coin and ``group_key``."""
    agg_exprs = [
        "min(first_at) AS first_at",
        "max(last_at) AS last_at",
        "sum(tick_count) AS tick_count",
    ]
    return (
        intervals.groupBy("coin_id", group_key)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(*_UPTIME_INTERVALS_SCHEMA.names)
    )


def _merge_across_short_gaps(intervals: DataFrame, max_pause: timedelta) -> DataFrame:
    window_spec = "PARTITION BY coin_id ORDER BY first_at, last_at"
    gap = F.expr(
        f"first_at - max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    flagged = intervals.withColumn("starts_anew", gap > max_pause)
    return _merge_intervals(
        flagged.selectExpr(
            "*", f"count_if(starts_anew) OVER ({window_spec}) AS stretch_no"
        ),
        F.col("stretch_no"),
    )


def _summarize_heavy_hitters(counts: DataFrame, counters: int) -> DataFrame:
    """Merge ``counts`` into a Misra-Gries summary. The partition total ranks first and is never decremented."""
    window_spec = "PARTITION BY partition_no ORDER BY total DESC, message_key"
    cutoff_rank = counters + 2
    return (
        counts.groupBy("partition_no", "message_key")
        .agg(F.expr("sum(approx_count) AS total"))
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .where(f"place <= {cutoff_rank}")
        .selectExpr(
            "*",
            f"max(if(place = {cutoff_rank}, total, 0)) OVER (PARTITION BY partition_no) AS cut",
        )
        .selectExpr("*", "total - if(message_key IS NULL, 0, cut) AS approx_count")
        .where("approx_count > 0")
    )


def _key_counters_log(spark: SparkSession, work_dir: str) -> BatchLog:
    return BatchLog(spark, f"{work_dir}/key_counters", _KEY_COUNTERS_SCHEMA)
