"""Bulk new-member detection and surrogate key lookup for the four insert-only dimensions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.functions import labels
from tickstar.operators.ordered import OrderedGroups
from tickstar.schemas import STAR_TABLES


@dataclass(frozen=True)
class Dimension:
    """A dimension table with surrogate ``key`` and natural key ``member``. Attributes come from a member's first tick."""

    table: str
    key: str
    member: str
    attributes: Callable[[], dict[str, Column]]


def _coin_attributes() -> dict[str, Column]:
    return {
        "symbol": F.col("first_tick.symbol"),
        "name": F.col("first_tick.name"),
        "category": F.expr("string(NULL)"),
        "founded_year": F.expr("int(NULL)"),
        "blockchain": F.expr("string(NULL)"),
    }


DIM_COIN = Dimension("dim_coin", "coin_key", "coin_id", _coin_attributes)
DIM_DATE = Dimension(
    "dim_date", "date_key", "full_date", lambda: labels.calendar_attributes("full_date")
)
DIM_TIME = Dimension(
    "dim_time",
    "time_key",
    "hour",
    lambda: labels.time_attributes("first_tick.filed_at"),
)
DIM_MARKET = Dimension(
    "dim_market",
    "market_key",
    "market_cap_rank",
    lambda: labels.market_attributes("market_cap_rank"),
)
DIMENSIONS = (DIM_COIN, DIM_DATE, DIM_TIME, DIM_MARKET)


def with_natural_keys(
    ticks: DataFrame, ranks: Mapping[str, int] = labels.MARKET_RANKS
) -> DataFrame:
    """Add the date, hour and market rank natural keys to validated ticks."""
    return ticks.withColumns(
        {
            DIM_DATE.member: F.expr("date(filed_at)"),
            DIM_TIME.member: F.expr("hour(filed_at)"),
            DIM_MARKET.member: labels.market_rank("coin_id", ranks),
        }
    )


def get_first_ticks(
    ticks: DataFrame,
    order_by: Sequence[str],
    dimensions: Collection[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Return the ``first_tick`` for each combination of natural keys, covering all dimensions in one scan."""
    first_tick = F.expr(
        f"min(struct(struct({', '.join(order_by)}) AS position, symbol, name, filed_at)) AS first_tick"
    )
    return ticks.groupBy(*(dimension.member for dimension in dimensions)).agg(
        first_tick
    )


def build_member_lookup(
    ticks: DataFrame,
    order_by: Sequence[str],
    dimension_dfs: Mapping[Dimension, DataFrame],
) -> DataFrame:
    """Return one row per ``dimension`` and ``member`` (as a string), covering existing and incoming members.

    Existing members have a ``key``, and members found in ``ticks`` have a ``first_tick``.
    """
    stack_args = ", ".join(
        f"'{dimension.table}', string({dimension.member})"
        for dimension in dimension_dfs
    )
    incoming_df = get_first_ticks(ticks, order_by, dimension_dfs).selectExpr(
        f"stack({len(dimension_dfs)}, {stack_args}) AS (dimension, member)",
        "bigint(NULL) AS key",
        "first_tick",
    )
    existing_dfs = [
        df.selectExpr(
            f"'{dimension.table}'", f"string({dimension.member})", dimension.key, "NULL"
        )
        for dimension, df in dimension_dfs.items()
    ]
    by_member = reduce(DataFrame.union, existing_dfs, incoming_df).groupBy(
        "member", "dimension"
    )
    return by_member.agg(
        F.expr("max(key) AS key"), F.expr("min(first_tick) AS first_tick")
    )


def summarize_new_members(member_lookup: DataFrame) -> DataFrame:
    """Return ``unseen_count`` and ``last_key`` (0 for an empty table) for each dimension that has new members."""
    aggregates = [
        F.expr("count_if(key IS NULL) AS unseen_count"),
        F.expr("coalesce(max(key), 0) AS last_key"),
    ]
    return member_lookup.groupBy("dimension").agg(*aggregates).where("unseen_count > 0")


def build_new_dimension_rows(
    dimension: Dimension, member_lookup: DataFrame, unseen_count: int, last_key: int
) -> DataFrame:
    """Build rows for a dimension's new members, assigning surrogate keys after ``last_key`` in first-tick order."""
    schema = STAR_TABLES[dimension.table]
    new_members = member_lookup.where(
        f"dimension = '{dimension.table}' AND key IS NULL"
    ).selectExpr(
        f"CAST(member AS {schema[dimension.member].dataType.simpleString()}) AS {dimension.member}",
        "first_tick",
    )
    keyed_df = OrderedGroups.by(new_members, [], ["first_tick"], unseen_count).numbered(
        dimension.key, last_key + 1
    )
    return keyed_df.withColumns(dimension.attributes()).selectExpr(*schema.names)


def with_surrogate_key(
    ticks: DataFrame, dimension: Dimension, dimension_df: DataFrame
) -> DataFrame:
    """Add the dimension's surrogate key. Duplicate members resolve to the lowest key to avoid join fan-out."""
    key_lookup = dimension_df.groupBy(dimension.member).agg(
        F.expr(f"min({dimension.key}) AS {dimension.key}")
    )
    return ticks.join(key_lookup, dimension.member, "left")
