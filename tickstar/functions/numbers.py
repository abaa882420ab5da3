"""Predicates and aggregates for numeric measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "DECIMAL(38, 0)"


def any_non_finite(*columns: str) -> Column:
    """Check whether any of the double columns is NaN or infinite, ignoring nulls."""
    # Spark orders NaN above infinity, so one comparison covers both.
    predicate = (
        " OR ".join(f"abs({column}) >= double('inf')" for column in columns) or "false"
    )
    return F.expr(f"({predicate}) IS TRUE")


def exact_sum(column: str) -> Column:
    """Sum a 64-bit integer column as a decimal to avoid overflow."""
    return F.expr(f"sum(CAST({column} AS {WIDE_INTEGER}))")
