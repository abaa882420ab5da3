"""Add group-level aggregates or attributes to each row, using salting to handle skewed keys."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.session import shuffle_partitions


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    **aggregates: tuple[Literal["sum", "min", "max"], str],
) -> DataFrame:
    """Add one column per aggregate, given as a function name and a SQL expression. ``key`` must not be null.

    Each group is salted by ``salt_by``, a column that varies within it. Only one partial aggregate per salt is
    shuffled by ``key`` alone, so even a heavily skewed key is distributed evenly across tasks.
    """
    salted = _with_salt(rows, salt_by)
    partial_aggs = [
        F.expr(f"{function}({expr}) AS {name}")
        for name, (function, expr) in aggregates.items()
    ]
    final_aggs = [
        f"{function}({name}) OVER (PARTITION BY {key}) AS {name}"
        for name, (function, _) in aggregates.items()
    ]
    aggregated = (
        salted.groupBy(key, "_salt")
        .agg(*partial_aggs)
        .selectExpr(key, "_salt", *final_aggs)
    )
    return salted.join(aggregated.repartition(key, "_salt"), [key, "_salt"]).select(
        *rows.columns, *aggregates
    )


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join a lookup that is unique on ``key``, replicating each of its rows only for the salts in use."""
    salted = _with_salt(rows, salt_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt",
        F.pmod(F.xxhash64(salt_by), F.lit(shuffle_partitions(rows.sparkSession))),
    )
