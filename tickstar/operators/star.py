"""Star schema joins between facts and dimensions, used as the input to every report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickstar.operators.dimensions import DIMENSIONS
from tickstar.schemas import MEASURES

_FACT_COLUMNS = ("fact_id", "coin_id", "symbol", "name", *MEASURES, "recorded_at")
_DATE_COLUMNS = ("full_date", "year", "quarter", "month", "day_name", "is_weekend")
_TIME_COLUMNS = ("hour", "am_pm", "trading_session")
_MARKET_COLUMNS = (
    "market_cap_rank",
    "market_cap_category",
    "volatility_level",
    "trend",
)
_VIEW_COLUMNS = (*_FACT_COLUMNS, *_DATE_COLUMNS, *_TIME_COLUMNS, *_MARKET_COLUMNS)


def join_dimensions(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Inner join the facts to all four dimensions, keeping every dimension column."""
    for dimension in DIMENSIONS:
        facts = facts.join(dimensions[dimension.table], dimension.key)
    return facts


def star_view(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the denormalized reporting view, with dimension attributes in place of surrogate keys."""
    return join_dimensions(facts, dimensions).selectExpr(*_VIEW_COLUMNS)


def coin_facts(facts: DataFrame, coins: DataFrame) -> DataFrame:
    """Add ``coin_id`` from the coin dimension, dropping facts with no match or a null id."""
    return facts.join(
        coins.where("coin_id IS NOT NULL").select("coin_key", "coin_id"), "coin_key"
    )


def price_history(facts: DataFrame) -> DataFrame:
    """Filter to facts that are valid for a price series: those with a timestamp and a positive price."""
    return facts.where("recorded_at IS NOT NULL AND current_price > 0")
