"""As-of join for point-in-time price lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tickstar.functions.clock import HOUR, MICROSECOND, epoch_micros
from tickstar.operators.ordered import OrderedGroups, RunningAggregate

_BUCKET_WIDTH_FACTOR = 12


def join_price_as_of(
    facts: DataFrame,
    quotes: DataFrame,
    on: Sequence[str],
    max_age: timedelta,
    earlier_by: timedelta = timedelta(0),
) -> DataFrame:
    """Add ``base_fact_id`` and ``base_price`` from the latest quote at or before each fact's as-of time.

    The as-of time is the fact's timestamp minus ``earlier_by``. The quote must match on the join keys in ``on``
    and be at most ``max_age`` old at that time; otherwise both columns are null. Facts and quotes are unioned and
    the latest quote is forward-filled, so no fact is ever paired with more than one candidate. Time buckets are
    processed independently, since a quote that is still valid at the end of a bucket is replicated into the next.
    """
    max_age_micros = max_age // MICROSECOND
    bucket_micros = max(_BUCKET_WIDTH_FACTOR * max_age, HOUR) // MICROSECOND
    recorded_micros = epoch_micros("recorded_at")

    def bucket_start(time_expr: str) -> str:
        return f"{time_expr} - pmod({time_expr}, {bucket_micros}L)"

    bucketed_facts = facts.withColumn(
        "_moment", recorded_micros - earlier_by // MICROSECOND
    ).selectExpr("*", f"{bucket_start('_moment')} AS _block")
    bucketed_quotes = quotes.withColumn("_moment", recorded_micros).selectExpr(
        *on,
        "_moment",
        "struct(_moment, fact_id, current_price) AS _quote",
        f"explode(sequence({bucket_start('_moment')}, {bucket_start(f'_moment + {max_age_micros}L')}, {bucket_micros}L)) AS _block",
    )
    timeline = OrderedGroups.by(
        bucketed_facts.unionByName(bucketed_quotes, allowMissingColumns=True),
        ["_block", *on],
        ["_moment"],
    )
    is_recent = f"_known._moment >= _moment - {max_age_micros}L"
    return (
        timeline.running(_known=RunningAggregate("max", "_quote"))
        .where("_quote IS NULL")
        .selectExpr(
            *facts.columns,
            f"if({is_recent}, _known.fact_id, NULL) AS base_fact_id",
            f"if({is_recent}, _known.current_price, NULL) AS base_price",
        )
    )
