"""Descriptive attributes for the date, time and market dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstar.functions.clock import format_timestamp_seconds

# The end hour (exclusive) of each trading session.
SESSION_ENDS = {"Asia Session": 12, "Europe Session": 18, "US Session": 24}

# Static ranks and constant labels for the market dimension.
MARKET_RANKS: Mapping[str, int] = {"bitcoin": 1, "ethereum": 2, "solana": 3}
UNLISTED_RANK = 99
LAST_LARGE_CAP_RANK = 2
VOLATILITY_LEVEL = "Medium"
TREND = "Bullish"


def trading_session(hour: Column) -> Column:
    """Map an hour of day to its trading session, preserving nulls."""
    return F.coalesce(
        *(F.when(hour < end, session) for session, end in SESSION_ENDS.items())
    )


def market_rank(coin_id: str, ranks: Mapping[str, int] = MARKET_RANKS) -> Column:
    """Look up a coin's rank by exact ID match, defaulting to ``UNLISTED_RANK``."""
    coin_ids = F.lit(list(ranks)).cast("array<string>")
    rank_values = F.lit(list(ranks.values())).cast("array<int>")
    return F.coalesce(
        F.try_element_at(F.map_from_arrays(coin_ids, rank_values), coin_id),
        F.lit(UNLISTED_RANK),
    )


def market_cap_category(rank: str) -> Column:
    """Return ``Large Cap`` for ranks up to ``LAST_LARGE_CAP_RANK``, otherwise ``Mid Cap``."""
    return F.expr(f"if({rank} <= {LAST_LARGE_CAP_RANK}, 'Large Cap', 'Mid Cap')")


def market_attributes(rank: str) -> dict[str, Column]:
    """Return the market dimension attributes for a rank."""
    return {
        "market_cap_category": market_cap_category(rank),
        "volatility_level": F.lit(VOLATILITY_LEVEL),
        "trend": F.lit(TREND),
    }


def calendar_attributes(date: str) -> dict[str, Column]:
    """Return the date dimension attributes, with full English day and month names."""
    return {
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "year": F.year(date),
        "quarter": F.quarter(date),
        "day_name": F.date_format(date, "EEEE"),
        "month_name": F.date_format(date, "MMMM"),
        "is_weekend": F.dayname(date).isin("Sat", "Sun"),
    }


def time_attributes(timestamp: str) -> dict[str, Column]:
    """Return the time dimension attributes for an hour, derived from its first-seen timestamp."""
    hour = F.hour(timestamp)
    return {
        "full_time": F.substring_index(format_timestamp_seconds(timestamp), " ", -1),
        "minute": F.minute(timestamp),
        "am_pm": F.when(hour < 12, "AM").otherwise("PM"),
        "trading_session": trading_session(hour),
    }
