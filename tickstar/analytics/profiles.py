"""Reports that supplement the main dashboard: calendar drill-down, session profiles and watchlist tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.functions.numbers import WIDE_INTEGER, exact_sum
from tickstar.operators.latest import daily_closes, latest
from tickstar.operators.ordered import OrderedGroups
from tickstar.operators.quantiles import median, rank_values
from tickstar.operators.watchlists import watchlist_entries
from tickstar.sources.scratch import materialize_lookup

_CALENDAR_COLUMNS = ("year", "quarter", "month", "full_date")
_GRAINS = ("all", "year", "quarter", "month", "date")


def calendar_rollup(star: DataFrame) -> DataFrame:
    """Roll up tick count, coin count, volume and mean change per market cap category at each calendar grain.

    Facts are pre-aggregated by coin and day, so only those rows are expanded across the five grouping sets.
    """
    keys = ["market_cap_category", *_CALENDAR_COLUMNS]
    daily_coin_totals = (
        star.where("coin_id IS NOT NULL")
        .groupBy(*keys, "coin_id")
        .agg(
            F.expr("count(*) AS ticks"),
            exact_sum("volume").alias("volume"),
            F.expr("sum(price_change_24h) AS change_sum"),
            F.expr("count(price_change_24h) AS changes"),
        )
    )
    grain_index = F.expr(f"{len(_CALENDAR_COLUMNS)} - bit_count(grouping_id())")
    rolled_up = daily_coin_totals.groupingSets(
        [keys[: 1 + level] for level in range(len(_GRAINS))], *keys
    ).agg(
        F.get(F.lit(list(_GRAINS)), grain_index).alias("grain"),
        F.expr("sum(ticks) AS tick_count"),
        F.expr("count(DISTINCT coin_id) AS coin_count"),
        F.expr("sum(volume) AS total_volume"),
        F.expr("try_divide(sum(change_sum), sum(changes)) AS mean_change_24h"),
    )
    measures = ["tick_count", "coin_count", "total_volume", "mean_change_24h"]
    return rolled_up.select(
        "market_cap_category", "grain", *_CALENDAR_COLUMNS, *measures
    )


def weekend_session_profile(star: DataFrame) -> DataFrame:
    """Compute the median absolute hourly change and relative volume per coin, weekend flag and trading session.

    Relative volume is the group's mean volume divided by the coin's overall mean.
    """
    keys = ["coin_id", "is_weekend", "trading_session"]
    moves = star.where("coin_id IS NOT NULL").selectExpr(
        *keys, "abs(price_change_1h) AS move", "volume", "fact_id"
    )
    session_stats = (
        rank_values(OrderedGroups.by(moves, keys, ["move"]))
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS tick_count"),
            median("move").alias("median_move_1h"),
            exact_sum("volume").alias("total"),
            F.expr("count(volume) AS known"),
        )
    )
    coin_mean_volume = "try_divide(double(sum(total) OVER (PARTITION BY coin_id)), sum(known) OVER (PARTITION BY coin_id))"
    relative_volume = f"try_divide(try_divide(double(total), known), {coin_mean_volume}) AS relative_volume"
    return session_stats.selectExpr(
        *keys, "tick_count", "median_move_1h", relative_volume
    )


def watchlist_tickers(watchlists: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each watchlist entry with its coin's latest quote and share of the watchlist's market cap."""
    quote_columns = ["current_price", "market_cap", "price_change_24h"]
    latest_quotes = (
        daily_closes(facts, *quote_columns)
        .groupBy("coin_id")
        .agg(latest(*quote_columns).alias("quote"))
    )
    entries = watchlists.select(
        "watchlist_id", F.explode(watchlist_entries()).alias("coin_id")
    )
    watchlist_market_cap = f"sum(CAST(quote.market_cap AS {WIDE_INTEGER})) OVER (PARTITION BY watchlist_id)"
    return entries.join(
        materialize_lookup(latest_quotes), "coin_id", "left"
    ).selectExpr(
        "watchlist_id",
        "coin_id",
        "quote IS NOT NULL AS has_quote",
        *(f"quote.{name}" for name in [*quote_columns, "recorded_at"]),
        f"try_divide(quote.market_cap, double({watchlist_market_cap})) AS cap_share",
    )
