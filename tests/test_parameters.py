"""Test queries with non-default parameter values against hand-computed results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import NOON, tick, values, write_rows
from tickstar.plans import dashboard, prices

# (coin key, minutes after noon, price, 24-hour change) for fact IDs 1, 2, 3, ...
FACTS = [
    (1, 0, 100.0, -0.5),
    (2, 0, 20.0, None),
    (1, 10, 102.0, 1.0),
    (1, 20, 110.0, 2.4),
    (1, 40, 111.0, 2.5),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("parameters")
    facts = [
        {
            "fact_id": fact_id,
            "coin_key": coin_key,
            "date_key": 1,
            "time_key": 1,
            "market_key": 1,
        }
        | {
            "recorded_at": NOON + timedelta(minutes=minutes),
            "current_price": price,
            "price_change_24h": change,
        }
        for fact_id, (coin_key, minutes, price, change) in enumerate(FACTS, 1)
    ]
    write_rows(input_dir, "fact_prices", facts)
    write_rows(
        input_dir,
        "dim_coin",
        [{"coin_key": 1, "coin_id": "bitcoin"}, {"coin_key": 2, "coin_id": "tether"}],
    )
    for dimension in ("date", "time", "market"):
        write_rows(input_dir, f"dim_{dimension}", [{f"{dimension}_key": 1}])
    coins = enumerate(["tether", "bitcoin"])
    ticks = [
        tick(tick_seq=tick_seq, batch_id=0, loaded_at=NOON, coin_id=coin_id)
        for tick_seq, coin_id in coins
    ]
    write_rows(input_dir, "tick_batches", ticks)
    return str(input_dir)


def test_bin_width(spark, data_dir):
    bins_df = dashboard.returns_distribution(spark, data_dir, bin_width=2.5)
    assert values(bins_df, "bin_start", "share") == [
        (-2.5, 0.25),
        (0, 0.5),
        (2.5, 0.25),
    ]


def test_bucket_minutes(spark, data_dir):
    trend_df = dashboard.intraday_trend(spark, data_dir, bucket_minutes=15).where(
        "coin_id = 'bitcoin'"
    )
    assert values(trend_df, "minute(bucket_start)", "mean_price") == [
        (0, 101),
        (15, 110),
        (30, 111),
    ]


def test_base_coin(spark, data_dir):
    rates_df = prices.cross_rates(spark, data_dir, base_coin="tether").where(
        "fact_id = 1"
    )
    assert values(rates_df, "base_fact_id", "rate") == [(2, 5)]


def test_threshold_pct(spark, data_dir):
    assert values(
        prices.price_alerts(spark, data_dir, threshold_pct=1.5), "fact_id"
    ) == [(3,), (4,)]


def test_span_minutes(spark, data_dir):
    averages_df = prices.moving_average(spark, data_dir, span_minutes=15).where(
        "coin_id = 'bitcoin'"
    )
    assert values(averages_df, "fact_id", "mean_price") == [
        (1, 100),
        (3, 101),
        (4, 106),
        (5, 111),
    ]
