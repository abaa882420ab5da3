"""Test physical plan properties that matter at scale but are not visible in results on small datasets."""

from __future__ import annotations

import re

import pytest
from tests.support import physical_plan, setting
from tickstar import catalog
from tickstar.operators import screening
from tickstar.plans import dashboard, ingest, prices
from tickstar.sources.tables import open_file_topic


def test_measure_query_prunes_columns_and_shuffles_once(spark, sample_dir):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = physical_plan(dashboard.session_high_low(spark, sample_dir))
    assert (
        "struct<coin_key:bigint,date_key:bigint,time_key:bigint,market_key:bigint,current_price:double>"
        in plan
    )
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("BroadcastHashJoin"),
    ) == (1, 4)


def test_candles_hash_aggregate_facts_before_sorting(spark, sample_dir):
    aggs_top_down = re.findall(
        "SortAggregate|HashAggregate",
        physical_plan(prices.price_candles(spark, sample_dir)),
    )
    assert aggs_top_down[-2:] == ["HashAggregate", "HashAggregate"]


def test_watchlist_filter_is_pushed_down(spark, sample_dir):
    assert "PushedFilters: [In(coin_id, [bitcoin,ethereum,solana])]" in physical_plan(
        ingest.watchlist_filter(spark, sample_dir)
    )


def test_filter_does_not_duplicate_json_parsing(spark, sample_dir):
    validated_df = screening.validate_messages(
        open_file_topic(spark, sample_dir).read()
    )
    plan = physical_plan(screening.filter_accepted(validated_df))
    # The second from_json runs only on ambiguous payloads. There is one regex for the timestamp and one per text field.
    assert (plan.count("from_json"), plan.count("RLIKE")) == (2, 1 + 4)


def test_consumer_lag_aggregates_both_sides_before_cross_join(spark, awkward_dir):
    lag_df = catalog.queries()["consumer_lag"](spark, awkward_dir)
    node = lag_df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.child()
    assert [node.left().nodeName(), node.right().nodeName()] == [
        "Aggregate",
        "Aggregate",
    ]
    assert (
        len(
            re.findall(
                "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(lag_df)
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "cross_rates",
        "missed_messages",
        "moving_average",
        "reported_change_check",
        "return_correlation",
    ],
)
def test_query_uses_only_equi_joins(spark, awkward_dir, cut_groups, name):
    plan = physical_plan(catalog.queries()[name](spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
