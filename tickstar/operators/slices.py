"""Split skewed groups into slices (contiguous ranges of their sort order) based on the data distribution.

A row's slice is a pure function of its values. Unlike ``repartitionByRange``, which resamples its boundaries
on every evaluation, this stays consistent across plan branches and task retries after an executor loss.
The boundaries come from a sample, but they only affect load balancing, never the results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickstar.functions.barriers import evaluate_once
from tickstar.session import shuffle_partitions

SLICE_COLUMN = "_slice"
IS_ON_BOUNDARY = f"{SLICE_COLUMN} % 2 = 1"
SMALL_GROUP_SETTING = "spark.tickstar.smallGroupRows"

_SMALL_GROUP_ROWS = 50_000
_SAMPLES_PER_SLICE = 8
_SAMPLES_PER_SMALL_GROUP = 64
_SAMPLES_PER_PARTITION = 128
_MAX_SAMPLES = 131_072
_BOUNDARY_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def small_group_rows(spark: SparkSession) -> int:
    """Return the configured row count up to which a group is small enough for a single task."""
    return int(spark.conf.get(SMALL_GROUP_SETTING, str(_SMALL_GROUP_ROWS)))


def split_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Add ``SLICE_COLUMN`` if any group of ``keys`` is large; otherwise return ``df`` unchanged.

    A group is large if it exceeds both half of an average shuffle partition and ``small_group_rows``.
    Its slice numbers increase with ``order_by``. Rows equal to a boundary get their own slice
    (``IS_ON_BOUNDARY``), so a frequent value cannot skew other slices. Small groups get a null slice.

    The sample is collected eagerly, unless ``row_count`` (an upper bound) rules out large groups.
    """
    small_group_limit = small_group_rows(df.sparkSession)
    if row_count is not None and row_count <= small_group_limit:
        return df

    num_partitions = shuffle_partitions(df.sparkSession)
    fraction = min(_SAMPLES_PER_SMALL_GROUP / small_group_limit, 1.0)
    group_hash = f"xxhash64({', '.join(keys) or 0})"
    samples = _collect_sorted_sample(
        df,
        group_hash,
        [*keys, *order_by],
        fraction,
        _SAMPLES_PER_PARTITION * num_partitions,
    )
    threshold = max(fraction * small_group_limit, len(samples) / num_partitions / 2)
    large_groups = {
        group
        for group, count in Counter(row.group for row in samples).items()
        if count > threshold
    }
    if not large_groups:
        return df

    boundaries = [row.position for row in samples if row.group in large_groups][
        ::_SAMPLES_PER_SLICE
    ]
    is_large = (
        f"{group_hash} IN ({', '.join(f'{group}L' for group in sorted(large_groups))})"
    )
    return _binary_search_boundaries(
        df.withColumn(SLICE_COLUMN, F.expr(f"if({is_large}, 0, NULL)")),
        [*keys, *order_by],
        boundaries,
    )


def _collect_sorted_sample(
    df: DataFrame, group_expr: str, columns: Sequence[str], fraction: float, size: int
) -> list[Row]:
    """Collect up to ``size`` random rows in ascending order, as ``group`` and ``position`` (the sort key in JSON)."""
    size = min(size, _MAX_SAMPLES)
    sample_expr = f"struct(struct({', '.join(columns)}) AS position, {group_expr} AS group) AS draw"
    return (
        df.sample(fraction, seed=1)
        .selectExpr(sample_expr, f"rand(20000003) * {size} AS ticket")
        .groupBy(F.floor("ticket"))
        .agg(F.expr("min_by(draw, ticket) AS draw"))
        .orderBy("draw")
        .limit(size)
        .select(
            "draw.group",
            F.to_json("draw.position", _BOUNDARY_JSON_OPTIONS).alias("position"),
        )
        .collect()
    )


def _binary_search_boundaries(
    df: DataFrame, columns: Sequence[str], boundaries: Sequence[str]
) -> DataFrame:
    """Assign slices by binary search, one projection per step. Unlike a higher-order function, this supports codegen."""
    boundaries_type = ArrayType(StructType([df.schema[name] for name in columns]))
    strides = [2**level for level in reversed(range(len(boundaries).bit_length()))]
    steps = [(">", boundaries[stride - 1 :: 2 * stride]) for stride in strides] + [
        (">=", boundaries)
    ]

    df = df.selectExpr("*", f"struct({', '.join(columns)}) AS _position")
    for comparison, candidates in steps:
        literal = F.from_json(
            F.lit(f"[{','.join(candidates)}]"), boundaries_type, _BOUNDARY_JSON_OPTIONS
        )
        next_slice = F.expr(
            f"2 * {SLICE_COLUMN} + if(_position {comparison} get(_borders, {SLICE_COLUMN}), 1, 0)"
        )
        df = df.withColumn("_borders", literal).withColumn(SLICE_COLUMN, next_slice)
    # Block predicate pushdown: a filter expression would double in size at each of these projections.
    return df.drop("_position", "_borders").withColumn(
        SLICE_COLUMN, evaluate_once(F.col(SLICE_COLUMN))
    )
