"""Global row numbers and prefix sums, using only the DataFrame API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstar.sources.scratch import materialize

# monotonically_increasing_id stores the per-partition row index in this many low bits, and the partition id above them.
_ROW_INDEX_BITS = 33


def numbered(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a zero-based global row number in ``order_by`` order, nulls first. Tied rows get consecutive numbers."""
    partitioned = _with_partition_offsets(
        _range_partition_and_sort(df, order_by), F.lit(1)
    )
    return partitioned.select(
        *df.columns, (F.col("_base") + F.col("_place")).alias(output_col)
    )


def with_offsets(
    df: DataFrame, order_by: Sequence[str | Column], weight: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` in ``order_by`` order."""
    partitioned = _with_partition_offsets(
        _range_partition_and_sort(df, order_by), weight
    )
    local_offset = (
        F.sum(weight).over(Window.partitionBy("_range").orderBy("_place")) - weight
    )
    return partitioned.select(
        *df.columns, (F.col("_base") + local_offset).alias(output_col)
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and sort, then materialize because Spark resamples range boundaries on every evaluation."""
    with_tiebreaker = df.withColumn("_arrival", F.monotonically_increasing_id())
    partitioned = with_tiebreaker.repartitionByRange(
        *order_by, "_arrival"
    ).sortWithinPartitions(*order_by, "_arrival")
    materialized = materialize(
        partitioned.select(*df.columns, F.monotonically_increasing_id().alias("_id"))
    )
    return materialized.selectExpr(
        "*",
        f"shiftright(_id, {_ROW_INDEX_BITS}) AS _range",
        f"_id % {1 << _ROW_INDEX_BITS}L AS _place",
    )


def _with_partition_offsets(partitioned: DataFrame, weight: Column) -> DataFrame:
    """Add each partition's start offset. The window and the broadcast hold only one row per shuffle partition."""
    totals = partitioned.groupBy("_range").agg(F.sum(weight).alias("_total"))
    offsets = totals.selectExpr(
        "_range", "sum(_total) OVER (ORDER BY _range) - _total AS _base"
    )
    return partitioned.join(F.broadcast(offsets), "_range")
