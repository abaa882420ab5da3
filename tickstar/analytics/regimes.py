"""K-means clustering of coins into volatility levels and of hours into market regimes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.functions.clock import HOUR, hour_sequence
from tickstar.operators.kmeans import assign_clusters
from tickstar.operators.latest import get_closing_facts
from tickstar.sources.scratch import materialize

VOLATILITY_LEVELS = ("Low", "Medium", "High")
REGIMES = ("Calm", "Turbulent")

# Clustering features as (SQL expression, weight). Price movement is weighted highest so that it defines "Turbulent".
_REGIME_SIGNALS = {
    "move": ("typical_move_pct", 2),
    "volume": ("ln(relative_volume)", 1),
    "mood": ("abs(sentiment)", 1),
}
_HOURLY_METRICS = ("typical_move_pct", "relative_volume", "sentiment")


def volatility_clusters(facts: DataFrame, min_ticks: int = 5) -> DataFrame:
    """Cluster coins into three volatility levels by the root mean square of their 1-hour and 24-hour price changes."""
    features = (
        facts.where("price_change_1h IS NOT NULL AND price_change_24h IS NOT NULL")
        .groupBy("coin_id")
        .agg(
            F.expr("count(*) AS tick_count"),
            F.expr("log1p(sqrt(avg(price_change_1h * price_change_1h))) AS move_1h"),
            F.expr("log1p(sqrt(avg(price_change_24h * price_change_24h))) AS move_24h"),
        )
        .where(F.col("tick_count") >= min_ticks)
    )
    clusters = assign_clusters(
        materialize(features),
        "coin_id",
        ["move_1h", "move_24h"],
        len(VOLATILITY_LEVELS),
    )
    level = F.get(
        F.lit(list(VOLATILITY_LEVELS)),
        F.coalesce("cluster_no", F.lit(VOLATILITY_LEVELS.index("Medium"))),
    )
    return clusters.select(
        "coin_id", "move_1h", "move_24h", level.alias("volatility_level")
    )


def market_regimes(prices: DataFrame, smoothing_hours: int = 6) -> DataFrame:
    """Label every hour of the price history as ``Calm`` or ``Turbulent``.

    The hourly features are the median absolute return across coins, the median volume relative to each
    coin's baseline, and the balance of rising and falling coins. They are averaged over the trailing
    ``smoothing_hours``, standardised and clustered. Hours without facts are forward-filled with the previous regime.
    """
    trailing_window = (
        f"ORDER BY bucket_start RANGE INTERVAL {smoothing_hours - 1} HOURS PRECEDING"
    )
    smoothed = _hourly_market_metrics(prices).selectExpr(
        "*",
        *(
            f"avg({signal}) OVER ({trailing_window}) AS {name}"
            for name, (signal, _) in _REGIME_SIGNALS.items()
        ),
    )
    standardised = {
        name: F.expr(
            f"coalesce({weight} * try_divide({name} - avg({name}) OVER (), stddev_pop({name}) OVER ()), 0)"
        )
        for name, (_, weight) in _REGIME_SIGNALS.items()
    }
    clusters = assign_clusters(
        materialize(smoothed.withColumns(standardised)),
        "bucket_start",
        [*_REGIME_SIGNALS],
        len(REGIMES),
    )
    return (
        clusters.withColumn(
            "regime", F.get(F.lit(list(REGIMES)), F.expr("coalesce(cluster_no, 0)"))
        )
        .selectExpr(
            "*", "lead(bucket_start) OVER (ORDER BY bucket_start) AS next_start"
        )
        .withColumn(
            "hour_start", F.explode(hour_sequence("bucket_start", "next_start"))
        )
        .selectExpr(
            "hour_start",
            "if(hour_start = bucket_start, coin_count, 0) AS coin_count",
            *(
                f"if(hour_start = bucket_start, {name}, NULL) AS {name}"
                for name in _HOURLY_METRICS
            ),
            "regime",
        )
    )


def _hourly_market_metrics(prices: DataFrame) -> DataFrame:
    """Aggregate market metrics for each hour that has facts, using one hourly close per coin."""
    coin_window = "OVER (PARTITION BY coin_id ORDER BY bucket_start)"
    elapsed_hours = (
        f"(bucket_start - lag(bucket_start) {coin_window}) DIV INTERVAL 1 HOUR"
    )
    coin_metrics = get_closing_facts(
        prices, HOUR, "current_price", "volume", "price_change_24h"
    ).selectExpr(
        "bucket_start",
        f"100 * abs(ln(current_price / lag(current_price) {coin_window})) / sqrt({elapsed_hours}) AS move_pct",
        "ln(volume) - avg(ln(volume)) OVER (PARTITION BY coin_id) AS log_volume",
        "price_change_24h",
    )
    return coin_metrics.groupBy("bucket_start").agg(
        F.expr("count(*) AS coin_count"),
        F.expr("median(move_pct) AS typical_move_pct"),
        F.expr("exp(median(log_volume)) AS relative_volume"),
        F.expr("100 * avg(sign(price_change_24h)) AS sentiment"),
    )
