"""Watchlists of comma-separated coin ids. Entries are matched exactly after trimming surrounding spaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The coins polled when no watchlist is configured.
DEFAULT_WATCHLIST = "bitcoin,ethereum,solana"


def watchlist_entries(coin_ids: str = "coin_ids") -> Column:
    """Parse a watchlist column into an array of distinct, non-empty ids. Null input returns null."""
    return F.expr(
        f"array_except(transform(split({coin_ids}, ','), entry -> trim(entry)), array(''))"
    )


def filter_by_watchlist(
    ticks: DataFrame, watchlist: str = DEFAULT_WATCHLIST
) -> DataFrame:
    """Filter ticks to the watchlist's coins, using an ``IN`` predicate that is pushed down to the scan."""
    coin_ids = sorted({entry.strip(" ") for entry in watchlist.split(",")} - {""})
    return ticks.where(F.col("coin_id").isin(coin_ids))
