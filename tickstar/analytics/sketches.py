"""Approximate aggregates from mergeable sketches, computed in a single scan with bounded state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def approx_change_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of each coin's 24-hour change, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "price_change_24h", [pct / 100 for pct in percentiles], accuracy
    )
    by_coin = facts.where("price_change_24h IS NOT NULL").groupBy("coin_id")
    quantiles = by_coin.agg(
        F.expr("count(*) AS value_count"), estimates.alias("values")
    )
    percentile_columns = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "values")
    ).alias("pct", "change_24h")
    return quantiles.select("*", percentile_columns).select(
        "coin_id", "pct", "value_count", "change_24h"
    )


def approx_fresh_quotes(facts: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct coin and quote counts per date, per month and overall.

    Daily HyperLogLog sketches are merged for the longer periods. The default precision gives a
    standard error below one percent.
    """
    # xxhash64 skips nulls, so include a null flag to distinguish a null market cap from a null volume.
    quote_hash = (
        "xxhash64(coin_key, current_price, market_cap, market_cap IS NULL, volume)"
    )
    daily_sketches = (
        facts.where(
            "recorded_at IS NOT NULL AND coin_key IS NOT NULL AND current_price IS NOT NULL"
        )
        .groupBy(F.expr("date(recorded_at) AS date"))
        .agg(
            F.expr("count(*) AS ticks"),
            F.expr(f"hll_sketch_agg(coin_key, {precision_bits}) AS coins"),
            F.expr(f"hll_sketch_agg({quote_hash}, {precision_bits}) AS quotes"),
        )
    )
    month = "substring_index(string(date), '-', 2)"
    periods = daily_sketches.selectExpr(
        "*", f"explode(array(string(date), {month}, 'all')) AS period"
    )
    return periods.groupBy("period").agg(
        F.expr("sum(ticks) AS tick_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(coins)) AS approx_coins"),
        F.expr("hll_sketch_estimate(hll_union_agg(quotes)) AS approx_quotes"),
    )
