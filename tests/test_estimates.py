"""Tests that approximate results stay within their stated error bounds of the exact results."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.comparison import expected_result
from tests.support import append_source_file, make_message, setting, read_rows
from tickstar.operators.slices import SMALL_GROUP_SETTING
from tickstar.plans import market, prices
from tickstar.streaming import monitors


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    facts_pdf = (
        expected_result("coin_facts", data_dir)
        .to_pandas()
        .dropna(subset="price_change_24h")
    )
    changes_by_coin = {
        coin: np.sort(values)
        for coin, values in facts_pdf.groupby("coin_id")["price_change_24h"]
    }
    quantiles_pdf = (
        market.approx_change_quantiles(spark, data_dir).toPandas().sort_values("pct")
    )
    assert len(quantiles_pdf) == 7 * len(changes_by_coin)
    assert quantiles_pdf.groupby("coin_id")["change_24h"].is_monotonic_increasing.all()
    for coin, pct, count, change in quantiles_pdf.itertuples(index=False):
        ranks = np.flatnonzero(changes_by_coin[coin] == change) + 1
        assert count == len(changes_by_coin[coin])
        assert np.abs(ranks - count * pct / 100).min() <= 0.002 * count + 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    quotes_by_period: dict[str, list[tuple]] = {}
    for fact in read_rows(data_dir, "fact_prices"):
        if None not in (fact["recorded_at"], fact["coin_key"], fact["current_price"]):
            quote = (
                fact["coin_key"],
                fact["current_price"],
                fact["market_cap"],
                fact["volume"],
            )
            for period in (
                f"{fact['recorded_at']:%Y-%m-%d}",
                f"{fact['recorded_at']:%Y-%m}",
                "all",
            ):
                quotes_by_period.setdefault(period, []).append(quote)
    actual = market.approx_fresh_quotes(spark, data_dir).collect()
    assert sorted(row.period for row in actual) == sorted(quotes_by_period)
    for period, tick_count, coin_count, quote_count in actual:
        assert tick_count == len(quotes_by_period[period])
        assert coin_count == pytest.approx(
            len({quote[0] for quote in quotes_by_period[period]}), rel=0.05, abs=2
        )
        assert quote_count == pytest.approx(
            len(set(quotes_by_period[period])), rel=0.05, abs=2
        )


def test_hot_keys_are_tracked_across_restarts_despite_many_rare_keys(spark, tmp_path):
    rng = Random(4)
    batches = [
        [b"early"] * 130 + [b"lukewarm"] * 55 + [None, b""],
        *(
            [f"rare {rng.randrange(3000)}".encode() for _ in range(1500)]
            + [b"steady"] * 45
            for _ in range(3)
        ),
        [b"late"] * 1200,
    ]
    for keys in batches:
        append_source_file(
            tmp_path,
            "price_messages",
            [make_message(0, None, msg_key=key) for key in keys],
        )
        hot_keys_df = monitors.approx_hot_keys(spark, str(tmp_path), str(tmp_path))
    exact_counts = Counter(key.decode() for keys in batches for key in keys if key)
    rows_by_key = {row.message_key: row for row in hot_keys_df.collect()}
    assert set(rows_by_key) == {"early", "steady", "late"}
    for key, row in rows_by_key.items():
        assert row.partition_messages == exact_counts.total()
        assert row.approx_count == pytest.approx(
            exact_counts[key], abs=0.005 * exact_counts.total()
        )


def test_downsampling_stays_within_tolerance_and_drops_redundant_points(
    spark, data_dir
):
    with setting(spark, SMALL_GROUP_SETTING, "64"):
        downsampled_pdf = prices.trend_downsample(spark, data_dir).toPandas()
    history_pdf = (
        expected_result("price_history", data_dir).to_pandas().sort_values("recency")
    )
    assert (
        len(pd.merge(downsampled_pdf, history_pdf))
        == len(downsampled_pdf)
        == downsampled_pdf["fact_id"].nunique()
    )

    history_pdf["is_kept"] = history_pdf["fact_id"].isin(downsampled_pdf["fact_id"])
    daily_groups = history_pdf.assign(
        anchor=history_pdf["current_price"].where(history_pdf["is_kept"])
    ).groupby(["coin_id", "full_date"])
    is_endpoint = (daily_groups.cumcount() == 0) | (
        daily_groups.cumcount(ascending=False) == 0
    )
    anchor_price = daily_groups["anchor"].ffill().groupby(daily_groups.ngroup()).shift()
    relative_error = (history_pdf["current_price"] / anchor_price - 1).abs()
    assert history_pdf["is_kept"][is_endpoint].all()
    assert relative_error[~history_pdf["is_kept"]].max() <= 0.01
    assert relative_error[history_pdf["is_kept"] & ~is_endpoint].min() > 0.005
