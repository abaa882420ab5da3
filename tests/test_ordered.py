"""Test that order-dependent operators on a sliced group match a sequential pass over the whole group."""

from __future__ import annotations

import math
import statistics
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import NOON, frame, setting, values
from tickstar.operators import quantiles
from tickstar.operators.asof import join_price_as_of
from tickstar.operators.deadband import apply_deadband
from tickstar.operators.latest import daily_closes
from tickstar.operators.ordered import OrderedGroups, RunningAggregate
from tickstar.operators.slices import SLICE_COLUMN, SMALL_GROUP_SETTING

SCHEMA = "id long, key string, time long, value double"
WINDOW_FRAMES = {
    "so_far": "ORDER BY time",
    "from_here": "ORDER BY time RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING",
    "all": "",
    "before": "ORDER BY time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    "after": "ORDER BY time, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING",
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate two large groups (one with a null key) and several small ones. A third of the rows tie on time."""
    rng = Random(3)
    return [
        (
            row_id,
            rng.choice(["hot"] * 5 + [None] * 3 + [f"rare {row_id % 11}"]),
            rng.choice([7, rng.randrange(60), rng.choice([None, rng.randrange(60)])]),
            rng.choice([None, 1.0, 1.0, 1.0, 1.0, float(rng.randrange(9))]),
        )
        for row_id in range(400)
    ]


def group_by_key(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    groups: dict[str | None, list[tuple]] = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    return groups


@pytest.mark.parametrize(
    ("order", "spans"),
    [(["time"], ["so_far", "from_here", "all"]), (["time", "id"], ["before", "after"])],
    ids=["with ties", "without ties"],
)
def test_running_aggregates_match_sql_windows(spark, cut_groups, rows, order, spans):
    df = frame(spark, SCHEMA, rows)
    cases = [
        (function, span)
        for function in ("count", "sum", "min", "max")
        for span in spans
    ]
    aggregates = {
        f"{function}_{span}": RunningAggregate(function, "value", span)
        for function, span in cases
    }
    window_exprs = [
        f"{function}(value) OVER (PARTITION BY key {WINDOW_FRAMES[span]})"
        for function, span in cases
    ]
    groups = OrderedGroups.by(df, ["key"], order)
    assert groups.is_cut
    assert values(groups.running(**aggregates), "id", *aggregates) == values(
        df, "id", *window_exprs
    )


def test_global_row_numbering(spark, cut_groups, rows):
    numbered_df = OrderedGroups.by(frame(spark, SCHEMA, rows), [], ["id"]).numbered(
        "no", 2**40
    )
    assert values(numbered_df, "id", "no") == [
        (row_id, 2**40 + row_id) for row_id in range(len(rows))
    ]


def test_steps_pair_consecutive_rows_across_slices(spark, cut_groups, rows):
    steps_df = OrderedGroups.by(frame(spark, SCHEMA, rows), ["key"], ["id"]).steps(
        ["id"], keep="id - previous.id > 1"
    )
    pairs = [
        (a[0], b[0])
        for group in group_by_key(rows).values()
        for a, b in zip(group, group[1:])
    ]
    assert values(steps_df, "previous.id", "id") == sorted(
        (a, b) for a, b in pairs if b - a > 1
    )


@pytest.mark.parametrize("shortest", [1, 3])
def test_runs_are_merged_across_slices(spark, cut_groups, rows, shortest):
    rows = [*rows, *((row_id, "hot", 0, 5.5) for row_id in range(400, 450))]
    runs_df = OrderedGroups.by(frame(spark, SCHEMA, rows), ["key"], ["id"]).runs(
        ["value"], keep=f"row_count >= {shortest}"
    )
    all_runs = [
        list(run)
        for group in group_by_key(rows).values()
        for _, run in groupby(group, key=lambda row: row[3])
    ]
    expected = sorted(
        (run[0][0], run[-1][0], len(run)) for run in all_runs if len(run) >= shortest
    )
    assert values(runs_df, "first_row.id", "last_row.id", "row_count") == expected


def test_percentiles_are_exact(spark, cut_groups, rows):
    ranked_df = quantiles.rank_values(
        OrderedGroups.by(frame(spark, SCHEMA, rows), ["key"], ["time"])
    )
    actual = (
        ranked_df.groupBy("key")
        .agg(quantiles.median("time"), quantiles.percentile("time", 95))
        .collect()
    )
    for key, median, p95 in actual:
        times = sorted(row[2] for row in group_by_key(rows)[key] if row[2] is not None)
        expected = (
            (statistics.median(times), times[math.ceil(len(times) * 95 / 100) - 1])
            if times
            else (None, None)
        )
        assert (median, p95) == expected


def test_small_groups_are_not_sliced(spark, rows):
    assert not OrderedGroups.by(frame(spark, SCHEMA, rows), ["key"], ["id"]).is_cut


@pytest.mark.parametrize("order", ["id", "7"], ids=["distinct values", "one value"])
def test_hot_key_is_distributed_across_partitions(spark, order):
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 500) AS key", f"{order} AS time"
    )
    with setting(spark, SMALL_GROUP_SETTING, "1000"), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        counts_df = OrderedGroups.by(df, ["key"], ["time"]).running(
            seen=RunningAggregate("count", "*")
        )
        actual = (
            counts_df.where("seen > 0")
            .select(F.spark_partition_id().alias("task"), "key", SLICE_COLUMN)
            .toPandas()
        )
    assert actual["task"].value_counts().max() < 0.2 * len(actual)
    assert set(actual.dropna()["key"]) == {-1}


def test_daily_closes_handle_full_bigint_id_range(spark):
    end_of_day = NOON.replace(hour=23, minute=59, second=59, microsecond=999999)
    facts = [
        ("time before id", NOON, 2**63 - 1),
        ("time before id", end_of_day, -(2**63)),
        ("high bits", end_of_day, 2**40 - 1),
        ("high bits", end_of_day, 2**40),
        ("negative", NOON, -2),
        ("negative", NOON, -1),
    ]
    closes_df = daily_closes(
        frame(spark, "coin_id string, recorded_at timestamp_ntz, fact_id long", facts)
    )
    assert values(closes_df, "coin_id", "recorded_at", "fact_id") == sorted(facts[1::2])


def test_as_of_join_matches_brute_force_search(spark, cut_groups):
    rng = Random(5)
    facts = [
        (
            i,
            rng.choice("aab"),
            NOON + timedelta(minutes=rng.choice([59, rng.randrange(200)])),
            float(i),
        )
        for i in range(150)
    ]
    df = frame(
        spark,
        "fact_id long, coin_id string, recorded_at timestamp_ntz, current_price double",
        facts,
    )
    max_age = timedelta(minutes=3)
    lag = timedelta(minutes=2)

    def find_base_fact_id(coin, time):
        candidates = [
            (ts, i)
            for i, coin_id, ts, _ in facts
            if coin_id == coin and lag <= time - ts <= lag + max_age
        ]
        return max(candidates)[1] if candidates else None

    joined_df = join_price_as_of(df, df, ["coin_id"], max_age, lag)
    assert values(joined_df, "fact_id", "base_fact_id") == [
        (i, find_base_fact_id(coin, time)) for i, coin, time, _ in facts
    ]


@pytest.mark.parametrize("small_group_rows", ["8", "100000"], ids=["cut", "whole"])
def test_deadband_matches_sequential_pass(spark, small_group_rows):
    rng = Random(9)
    prices_by_coin = {
        "noisy": [100 * math.exp(rng.gauss(0, 0.03)) for _ in range(200)],
        "rising": [100 * 1.004**i for i in range(120)],
        "falling": [100 * 0.989**i for i in range(120)],
        "flat": [100.0] * 60,
        "on the edge": [64.0, 68.0, 63.75, 67.0] * 20,
        "single": [1.0],
    }
    expected = []
    for coin, prices in prices_by_coin.items():
        anchor_price = None
        for i, price in enumerate(prices):
            moves = (
                anchor_price is None or abs(100 * (price / anchor_price - 1)) >= 6.25
            )
            if moves or i == len(prices) - 1:
                expected.append((coin, i, anchor_price, moves, i == len(prices) - 1))
            anchor_price = price if moves else anchor_price

    points = [
        (coin, i, price)
        for coin, prices in prices_by_coin.items()
        for i, price in enumerate(prices)
    ]
    df = frame(
        spark,
        "coin string, no long, current_price double",
        rng.sample(points, len(points)),
    )
    with setting(spark, SMALL_GROUP_SETTING, small_group_rows):
        moves = apply_deadband(OrderedGroups.by(df, ["coin"], ["no"]), 6.25)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert values(
            moves, "coin", "no", "anchor_price", "sets_anchor", "ends_series"
        ) == sorted(expected)
