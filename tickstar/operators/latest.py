"""Find the latest fact per group by timestamp, breaking ties by highest id. Null timestamps sort as oldest.

The ``max`` of a struct that starts with timestamp and id gives this ordering. Unlike a ranking window, it is
partially aggregated before the shuffle, so even a heavily skewed coin shuffles only one row per task. However,
it forces a sort-based aggregation, so it is only applied after a hash aggregation has reduced the facts.

The hash aggregation needs a single numeric sort key. Within a time bucket, a fact's time offset and the low bits
of its id pack into 63 bits. Also grouping by the id's high bits keeps the result exact for any id.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.functions.clock import DAY, MICROSECOND, bucket_start, micros_between

# ``recency`` is only comparable between facts with the same values in these columns.
RECENCY_SCOPE = ("bucket_start", "id_block")


def latest(*columns: str) -> Column:
    """Return an aggregate for a group's latest fact, as a struct of its timestamp, id and ``columns``."""
    return F.expr(f"max(struct({', '.join(['recorded_at', 'fact_id', *columns])}))")


def with_recency(facts: DataFrame, width: timedelta) -> DataFrame:
    """Add the ``recency`` sort key and the ``RECENCY_SCOPE`` columns for time buckets of size ``width``."""
    id_bits = 63 - (width // MICROSECOND).bit_length()
    offset = F.coalesce(micros_between("bucket_start", "recorded_at"), F.lit(0))
    return facts.withColumn(
        "bucket_start", bucket_start("recorded_at", width)
    ).withColumns(
        {
            "id_block": F.expr(f"shiftright(fact_id, {id_bits})"),
            "recency": F.shiftleft(offset, id_bits)
            + F.expr(f"fact_id & {2**id_bits - 1}L"),
        }
    )


def get_closing_facts(facts: DataFrame, width: timedelta, *measures: str) -> DataFrame:
    """Return each coin's last fact per time bucket: ``bucket_start``, ``tick_count``, timestamp, id and ``measures``.

    The result is partitioned by coin, so a downstream window or aggregation by coin needs no further shuffle.
    The row count per coin scales with the number of buckets rather than the number of facts.
    """
    last_values = [
        F.expr(f"max_by({column}, recency) AS {column}")
        for column in ("recorded_at", "fact_id", *measures)
    ]
    partial_df = (
        with_recency(facts, width)
        .groupBy("coin_id", *RECENCY_SCOPE)
        .agg(F.expr("count(*) AS ticks"), *last_values)
    )
    return (
        partial_df.repartition("coin_id")
        .groupBy("coin_id", "bucket_start")
        .agg(F.expr("sum(ticks) AS tick_count"), latest(*measures).alias("close"))
        .selectExpr("coin_id", "bucket_start", "tick_count", "close.*")
    )


def daily_closes(facts: DataFrame, *measures: str) -> DataFrame:
    """Return each coin's last fact per ``full_date``."""
    return get_closing_facts(facts, DAY, *measures).selectExpr(
        "*", "date(bucket_start) AS full_date"
    )
