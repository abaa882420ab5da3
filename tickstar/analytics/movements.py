"""Price alerts, drawdowns, volatility and cross rates. All functions take ``star.price_history`` rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.analytics.series import FACT_ORDER, PRICE_POINT_COLUMNS
from tickstar.functions.clock import MINUTE
from tickstar.operators.asof import join_price_as_of
from tickstar.operators.latest import get_closing_facts
from tickstar.operators.ordered import OrderedGroups, RunningAggregate

ALERT_PCT = 5.0


def price_alerts(prices: DataFrame, threshold_pct: float = ALERT_PCT) -> DataFrame:
    """Return facts whose price moved at least ``threshold_pct`` percent from the coin's previous price."""
    move_pct = "100 * (current_price / previous.current_price - 1)"
    history = OrderedGroups.by(
        prices.selectExpr(*PRICE_POINT_COLUMNS), ["coin_id"], FACT_ORDER
    )
    return history.steps(
        ["recorded_at", "current_price"], keep=f"abs({move_pct}) >= {threshold_pct}D"
    ).selectExpr(
        *PRICE_POINT_COLUMNS,
        "previous.recorded_at AS previous_at",
        "previous.current_price AS previous_price",
        f"{move_pct} AS move_pct",
        f"if({move_pct} > 0, 'up', 'down') AS direction",
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Return each coin's maximum peak-to-trough drawdown, choosing the earliest on ties."""
    history = OrderedGroups.by(
        prices.selectExpr(*PRICE_POINT_COLUMNS), ["coin_id"], FACT_ORDER
    )
    drawdowns = history.running(
        peak_price=RunningAggregate("max", "current_price")
    ).selectExpr("*", "100 * (1 - current_price / peak_price) AS drawdown_pct")
    # The earliest fact in each group set the peak. min(struct) picks the largest drawdown, earliest first.
    peaks = drawdowns.groupBy("coin_id", "peak_price").agg(
        F.expr("min(recorded_at) AS peak_at"),
        F.expr(
            "min(struct(-drawdown_pct, recorded_at, fact_id, drawdown_pct, current_price)) AS trough"
        ),
    )
    max_drawdowns = peaks.groupBy("coin_id").agg(
        F.expr("min(struct(trough, peak_price, peak_at)) AS fall")
    )
    return max_drawdowns.selectExpr(
        "coin_id",
        "fall.trough.drawdown_pct",
        "fall.peak_price",
        "fall.peak_at",
        "fall.trough.current_price AS trough_price",
        "fall.trough.recorded_at AS trough_at",
    )


def daily_volatility(prices: DataFrame, bar_width: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute realised volatility per coin and date: the root sum of squared log returns between bar closes."""
    previous_close = "lag(current_price) OVER (PARTITION BY coin_id, full_date ORDER BY bucket_start)"
    returns = (
        get_closing_facts(prices, bar_width, "current_price")
        .selectExpr("*", "date(bucket_start) AS full_date")
        .selectExpr(
            "coin_id",
            "full_date",
            f"ln(current_price / {previous_close}) AS log_return",
        )
        .where("log_return IS NOT NULL")
    )
    return returns.groupBy("coin_id", "full_date").agg(
        F.expr("count(*) AS return_count"),
        F.expr("100 * sqrt(sum(log_return * log_return)) AS volatility_pct"),
    )


def cross_rates(
    prices: DataFrame, base_coin: str = "bitcoin", max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Convert all other coins' prices to units of ``base_coin`` using an as-of join to the base price."""
    points = prices.selectExpr(*PRICE_POINT_COLUMNS)
    is_base = F.col("coin_id") == base_coin
    with_base_price = join_price_as_of(
        points.where(~is_base), points.where(is_base), [], max_age
    )
    return with_base_price.selectExpr(
        "fact_id",
        "coin_id",
        "recorded_at",
        "base_fact_id",
        "base_price",
        "current_price / base_price AS rate",
    )
