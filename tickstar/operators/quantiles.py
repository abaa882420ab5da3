"""Exact percentiles for groups of any size. Spark's ``percentile`` holds a whole group's values in memory.

``rank_values`` adds each row's rank within its group. A percentile then reduces to a plain ``min``, which can
share a ``groupBy`` with any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.operators.ordered import OrderedGroups, RunningAggregate
from tickstar.sources.scratch import materialize_lookup


def rank_values(groups: OrderedGroups) -> DataFrame:
    """Add the rank and count used by ``percentile`` and ``median``. Requires a single order column; nulls are ignored."""
    (column,) = groups.order
    return groups.running(
        _rank=RunningAggregate("count", column),
        value_count=RunningAggregate("count", column, "all"),
    )


def percentile(column: str, percent: int) -> Column:
    """Aggregate ``rank_values`` output to the smallest value with at least ``percent`` percent of values at or below it."""
    return F.expr(_value_at_rank_sql(column, f"(value_count * {percent} + 99) DIV 100"))


def median(column: str, window: str = "") -> Column:
    """Aggregate ``rank_values`` output to the middle value, or the mean of the two middle values."""
    lower = _value_at_rank_sql(column, "(value_count + 1) DIV 2")
    upper = _value_at_rank_sql(column, "value_count DIV 2 + 1")
    return F.expr(f"{lower} {window} / 2 + {upper} {window} / 2")


def with_median(groups: OrderedGroups, output_column: str) -> DataFrame:
    """Add the group's median and ``value_count`` to every row. Group keys must not be null."""
    (column,) = groups.order
    if not groups.is_cut:
        group_window = f"OVER (PARTITION BY {', '.join(groups.keys)})"
        return (
            rank_values(groups)
            .withColumn(output_column, median(column, group_window))
            .drop("_rank")
        )
    medians = (
        rank_values(groups)
        .groupBy(*groups.keys, "value_count")
        .agg(median(column).alias(output_column))
    )
    return groups.rows.selectExpr(*groups.columns).join(
        materialize_lookup(medians), list(groups.keys)
    )


def _value_at_rank_sql(column: str, rank: str) -> str:
    return f"min(if(_rank >= {rank}, {column}, NULL))"
