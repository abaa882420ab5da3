"""Daily market-wide metrics. Facts are reduced to one close per coin and date before ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstar.functions.labels import market_cap_category
from tickstar.functions.numbers import WIDE_INTEGER
from tickstar.operators.latest import daily_closes

_COIN_WINDOW = "OVER (PARTITION BY coin_id ORDER BY full_date)"


def daily_market_ranks(facts: DataFrame) -> DataFrame:
    """Rank coins by closing market cap per date, with market share, category and day-over-day rank change."""
    ranked = daily_closes(
        facts.where("recorded_at IS NOT NULL AND market_cap > 0"), "market_cap"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY full_date ORDER BY market_cap DESC, coin_id) AS cap_rank",
        f"market_cap / double(sum(CAST(market_cap AS {WIDE_INTEGER})) OVER (PARTITION BY full_date)) AS cap_share",
    )
    previous_day_rank = f"if(lag(full_date) {_COIN_WINDOW} = full_date - 1, lag(cap_rank) {_COIN_WINDOW}, NULL)"
    return ranked.select(
        "full_date",
        "coin_id",
        "market_cap",
        "cap_rank",
        market_cap_category("cap_rank").alias("market_cap_category"),
        "cap_share",
        F.expr(f"{previous_day_rank} - cap_rank AS rank_change"),
    )


def top_movers(facts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` gainers and losers per date, by each coin's last reported 24-hour change."""
    valid_facts = facts.where(
        "recorded_at IS NOT NULL AND price_change_24h IS NOT NULL"
    )
    movers = (
        daily_closes(valid_facts, "price_change_24h", "current_price")
        .where("price_change_24h != 0")
        .selectExpr("*", "if(price_change_24h > 0, 'gainer', 'loser') AS side")
    )
    ranked = movers.selectExpr(
        "full_date",
        "side",
        "row_number() OVER (PARTITION BY full_date, side ORDER BY abs(price_change_24h) DESC, coin_id) AS mover_rank",
        "coin_id",
        "price_change_24h",
        "current_price",
    )
    return ranked.where(F.col("mover_rank") <= limit)


def market_index(prices: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute a chain-linked, cap-weighted daily index from coins with closes on consecutive index dates."""
    price_ratios = daily_closes(prices, "current_price", "market_cap").selectExpr(
        "full_date",
        f"lag(full_date) {_COIN_WINDOW} AS since",
        f"current_price / lag(current_price) {_COIN_WINDOW} AS ratio",
        f"lag(if(market_cap > 0, double(market_cap), NULL)) {_COIN_WINDOW} AS weight",
    )
    # Coins may have different previous close dates; only the latest can match the previous index date.
    daily_growth = (
        price_ratios.groupBy("full_date", "since")
        .agg(
            F.expr("count(weight) AS members"),
            F.expr("sum(weight * ratio) / sum(weight) AS growth"),
        )
        .groupBy("full_date")
        .agg(F.expr("max(struct(since, members, growth)) AS step"))
        .selectExpr(
            "full_date",
            "if(step.since = lag(full_date) OVER (ORDER BY full_date), step, NULL) AS step",
        )
        .selectExpr(
            "full_date",
            "coalesce(step.members, 0) AS member_count",
            "coalesce(step.growth, 1) AS growth",
        )
    )
    return daily_growth.withColumn(
        "index_level",
        base_level * F.product("growth").over(Window.orderBy("full_date")),
    )
