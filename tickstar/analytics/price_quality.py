"""Data quality checks on price history: feed gaps, stale quotes, outliers and inconsistent reported changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.analytics.series import FACT_ORDER, PRICE_POINT_COLUMNS
from tickstar.functions.clock import DAY, HOUR, MINUTE, bucket_start
from tickstar.operators.asof import join_price_as_of
from tickstar.operators.ordered import OrderedGroups
from tickstar.operators.quantiles import with_median


def feed_gaps(facts: DataFrame, gap_threshold: timedelta = 15 * MINUTE) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between each coin's facts and flag feed-wide outages.

    Such a gap cannot fit inside a bucket of width ``gap_threshold``, so only each bucket's first and last
    timestamps are compared. A gap is an outage if and only if the whole feed, aggregated to one row per
    bucket, has the same gap.
    """
    bounds = [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]
    timestamps = facts.selectExpr(
        "coin_id", "recorded_at AS first_at", "recorded_at AS last_at"
    ).dropna()
    coin_buckets = timestamps.groupBy(
        "coin_id", bucket_start("first_at", gap_threshold).alias("bucket")
    ).agg(*bounds)

    def find_gaps(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
        gap_start = F.lag("last_at").over(Window.partitionBy(*keys).orderBy("bucket"))
        gaps = buckets.select(
            *keys, gap_start.alias("gap_start"), F.col("first_at").alias("gap_end")
        )
        return gaps.where(F.expr("gap_end - gap_start") > gap_threshold)

    outages = find_gaps(coin_buckets.groupBy("bucket").agg(*bounds), []).withColumn(
        "is_outage", F.lit(True)
    )
    return (
        find_gaps(coin_buckets, ["coin_id"])
        .join(outages, ["gap_start", "gap_end"], "left")
        .selectExpr(
            "coin_id",
            "gap_start",
            "gap_end",
            "(gap_end - gap_start) DIV INTERVAL 1 SECOND AS gap_seconds",
            "is_outage IS NOT NULL AS is_outage",
        )
    )


def stale_quote_runs(
    prices: DataFrame, min_ticks: int = 3, min_duration: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find runs in which a coin's price is unchanged for at least ``min_ticks`` facts and ``min_duration``."""
    is_stale = (
        f"row_count >= {min_ticks} AND "
        f"last_row.recorded_at - first_row.recorded_at >= INTERVAL '{min_duration.total_seconds():f}' SECOND"
    )
    runs = OrderedGroups.by(
        prices.selectExpr(*PRICE_POINT_COLUMNS), ["coin_id"], FACT_ORDER
    ).runs(["current_price"], keep=is_stale)
    return runs.selectExpr(
        "coin_id",
        "first_row.fact_id AS first_fact_id",
        "first_row.recorded_at AS run_start",
        "last_row.recorded_at AS run_end",
        "current_price AS price",
        "row_count AS tick_count",
    )


def price_outliers(
    prices: DataFrame,
    mad_multiplier: float = 6.0,
    relative_tolerance: float = 0.15,
    min_ticks: int = 5,
) -> DataFrame:
    """Return facts whose price is an outlier relative to the coin's daily median.

    An outlier deviates by more than both ``mad_multiplier`` median absolute deviations (MAD) and
    ``relative_tolerance`` times the median. Days with fewer than ``min_ticks`` facts for the coin are skipped.
    """
    points = prices.selectExpr(*PRICE_POINT_COLUMNS, "date(recorded_at) AS full_date")
    by_price = OrderedGroups.by(points, ["coin_id", "full_date"], ["current_price"])
    with_daily_median = (
        with_median(by_price, "median_price")
        .where(F.col("value_count") >= min_ticks)
        .drop("value_count")
    )
    deviations = with_daily_median.selectExpr(
        "*", "abs(current_price - median_price) AS distance"
    )
    by_deviation = by_price.reordered(deviations, ["distance"])
    tolerance = F.greatest(
        mad_multiplier * F.col("median_deviation"),
        relative_tolerance * F.col("median_price"),
    )
    outliers = with_median(by_deviation, "median_deviation").where(
        F.col("distance") > tolerance
    )
    return outliers.selectExpr(*PRICE_POINT_COLUMNS, "median_price", "median_deviation")


def reported_change_check(
    prices: DataFrame, max_age: timedelta = HOUR, tolerance: float = 1.0
) -> DataFrame:
    """Reconcile each fact's reported 24-hour change with the change computed from stored prices.

    The base price is looked up as of 24 hours earlier and may be up to ``max_age`` older than that.
    Differences of more than ``tolerance`` percentage points are flagged.
    """
    points = prices.selectExpr(
        *PRICE_POINT_COLUMNS, "price_change_24h AS reported_change"
    )
    compared = join_price_as_of(
        points, points, ["coin_id"], max_age=max_age, earlier_by=DAY
    ).selectExpr(
        "fact_id",
        "coin_id",
        "base_fact_id",
        "base_price",
        "100 * (current_price / base_price - 1) AS own_change",
        "reported_change",
    )
    return compared.withColumn(
        "disagrees", F.expr("abs(own_change - reported_change)") > tolerance
    )
