"""Test models against NumPy reference results, holdout accuracy, and patterns injected into synthetic prices."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.comparison import expected_result
from tests.support import NOON, frame, setting, values
from tickstar.analytics import anomalies, forecasts, regimes
from tickstar.operators.components import connected_components
from tickstar.operators.correlation import compute_pairwise_correlations
from tickstar.operators.kmeans import NotConvergedError, assign_clusters
from tickstar.plans import market, models
from tickstar.schemas import LONG, MEASURES, STRING, TIMESTAMP, build_schema
from tickstar.sources.tables import read_table

COIN_FACTS = build_schema(
    fact_id=LONG, coin_key=LONG, coin_id=STRING, recorded_at=TIMESTAMP, **MEASURES
)


def generate_hourly_facts(volatility: np.ndarray, coins: int = 6) -> list[dict]:
    """Generate a random walk for each coin with the given hourly volatility."""
    rng, facts = np.random.default_rng(1), []
    for coin in range(coins):
        log_returns = rng.normal(0, volatility)
        for hour, (log_return, price) in enumerate(
            zip(log_returns, 10.0**coin * np.exp(log_returns.cumsum()))
        ):
            facts.append(
                {
                    "fact_id": len(facts),
                    "coin_id": f"coin {coin}",
                    "recorded_at": NOON + timedelta(hours=hour),
                    "current_price": price,
                    "market_cap": int(price * 1e6),
                    "volume": int(
                        price * 1e7 * volatility[hour] * rng.uniform(0.8, 1.2)
                    ),
                    "price_change_1h": 100 * log_return,
                    "price_change_24h": rng.normal(0, 2),
                    "price_change_7d": rng.normal(0, 5),
                }
            )
    return facts


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_market_factor_matches_leading_eigenvector(spark, data_dir):
    closes = expected_result("daily_closes", data_dir).to_pandas(date_as_object=False)
    prices = closes.pivot(
        index="full_date", columns="coin_id", values="current_price"
    ).asfreq("D")
    returns = np.log(prices / prices.shift())
    returns = returns.loc[:, (returns.count() >= 15) & (returns.nunique() > 1)]
    centred = (returns - returns.mean()).fillna(0)
    scaled = centred / np.sqrt((centred**2).sum())
    eigenvalues, eigenvectors = np.linalg.eigh(scaled.T @ scaled)

    actual = market.market_factor(spark, data_dir).toPandas().set_index("coin_id")
    assert actual["day_count"].to_dict() == returns.count().to_dict()
    leading_eigenvector = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    np.testing.assert_allclose(
        actual["loading"][returns.columns], leading_eigenvector, atol=1e-9
    )
    np.testing.assert_allclose(actual["explained_share"], eigenvalues[-1] / len(actual))


def test_volatility_clusters_are_compact_ordered_and_deterministic(spark, data_dir):
    clusters_df = models.volatility_clusters(spark, data_dir)
    coins = clusters_df.toPandas().sort_values(["move_1h", "coin_id"])
    points = coins[["move_1h", "move_24h"]].to_numpy()
    labels = coins["volatility_level"].map(regimes.VOLATILITY_LEVELS.index).to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(3)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert centroids[0, 0] < centroids[1, 0] < centroids[2, 0]
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    baseline_inertia = sum(
        ((tertile - tertile.mean(axis=0)) ** 2).sum()
        for tertile in np.array_split(points, 3)
    )
    assert distances[np.arange(len(points)), labels].sum() <= baseline_inertia
    assert values(
        models.volatility_clusters(spark, data_dir), "coin_id", "volatility_level"
    ) == values(clusters_df, "coin_id", "volatility_level")


@pytest.mark.parametrize(
    ("points", "wanted"),
    [([1.0] * 10 + [2.0, 9.0], [0] * 10 + [1, 2]), ([1.0, 1.0, 2.0, 2.0], [None] * 4)],
    ids=["equal bands", "too few points"],
)
def test_kmeans_produces_no_empty_clusters(spark, points, wanted):
    clustered_df = assign_clusters(
        frame(spark, "id long, x double", enumerate(points)), "id", ["x"], 3
    )
    assert values(clustered_df, "id", "cluster_no") == list(enumerate(wanted))


def test_trend_classifier_holdout_auc_is_competitive_with_baseline(
    spark, sample_dir, tmp_path
):
    predictions = models.trend_classifier(spark, sample_dir, str(tmp_path)).toPandas()
    scored = predictions.merge(
        expected_result("hourly_closes", sample_dir).to_pandas(),
        on=["coin_id", "hour_start"],
    )
    model_auc = area_under_roc(scored["went_up"], scored["up_probability"])
    baseline_auc = area_under_roc(
        scored["went_up"], scored["price_change_1h"].fillna(0)
    )
    assert scored["up_probability"].between(0, 1).all()
    assert model_auc > max(0.5, baseline_auc - 0.02)
    reported_metrics = spark.read.parquet(
        str(tmp_path / "trend_scores.parquet")
    ).first()
    assert tuple(reported_metrics) == pytest.approx(
        (len(scored), model_auc, baseline_auc), abs=0.002
    )


def test_predictions_have_no_lookahead_bias(spark):
    facts = generate_hourly_facts(np.full(24 * 4, 0.01), coins=2)
    last_day = NOON + timedelta(days=3, hours=12)
    altered = [fact | {"current_price": 1.0, "price_change_1h": 9.0} for fact in facts]
    scenarios = [
        facts,
        [
            new if old["recorded_at"] >= last_day else old
            for old, new in zip(facts, altered)
        ],
    ]
    original_predictions, altered_predictions = (
        forecasts.trend_classifier(frame(spark, COIN_FACTS, history), test_days=2)
        .predictions()
        .toPandas()
        for history in scenarios
    )
    joined = original_predictions.merge(
        altered_predictions, on=["coin_id", "hour_start"]
    ).query("hour_start < @last_day")
    assert len(joined) == 2 * 24
    np.testing.assert_allclose(joined["up_probability_x"], joined["up_probability_y"])


def test_injected_anomalies_score_highest_and_report_cause(spark):
    facts = generate_hourly_facts(np.full(300, 0.003))
    expected_causes = {40: "turnover", 500: "change_24h", 1000: "price", 1300: "supply"}
    facts[40]["volume"] *= 50
    facts[500]["price_change_24h"] = 60.0
    facts[1000] |= {
        name: 2 * facts[1000][name]
        for name in ("current_price", "market_cap", "volume")
    }
    facts[1300]["market_cap"] *= 3
    facts.append({"fact_id": len(facts)})

    scores = (
        anomalies.tick_anomaly_scores(frame(spark, COIN_FACTS, facts))
        .toPandas()
        .set_index("fact_id")
    )
    assert scores["anomaly_score"].count() == len(facts)
    assert (
        scores.nlargest(len(expected_causes), "anomaly_score")["main_cause"].to_dict()
        == expected_causes
    )
    assert set(scores.index[scores["is_anomaly"]]) == set(expected_causes)


def test_moderate_spikes_are_flagged_even_with_null_coin_id(spark):
    facts = generate_hourly_facts(np.full(200, 0.01), coins=3)
    for fact in facts[200:]:
        fact |= {"coin_key": int(fact["coin_id"][-1]), "coin_id": None}
    spikes = {50: 1.15, 120: 0.8, 250: 1.2, 500: 1.25}
    for fact_id, factor in spikes.items():
        facts[fact_id] |= {
            "current_price": factor * facts[fact_id]["current_price"],
            "market_cap": None,
        }
    scores_df = anomalies.tick_anomaly_scores(frame(spark, COIN_FACTS, facts))
    alerts = set(values(scores_df.where("is_anomaly"), "fact_id", "main_cause"))
    assert alerts >= {(fact_id, "price") for fact_id in spikes} and len(
        alerts
    ) < 0.01 * len(facts)


def test_anomaly_baseline_includes_intra_hour_facts(spark):
    closes = generate_hourly_facts(np.full(50, 0.003), coins=1)

    def compute_mean_close_score(change_7d: float) -> float:
        intra_hour = [
            {**fact, "fact_id": -i, "price_change_7d": change_7d}
            for i, fact in enumerate(closes * 4, 1)
        ]
        scores_df = anomalies.tick_anomaly_scores(
            frame(spark, COIN_FACTS, closes + intra_hour)
        )
        return (
            scores_df.where("fact_id >= 0").selectExpr("avg(anomaly_score)").first()[0]
        )

    assert compute_mean_close_score(80.0) > 5 * compute_mean_close_score(0.0)


def test_kmeans_converges_or_raises(spark):
    points_df = spark.range(300).selectExpr("id", "pow(id / 30, 3) AS size")
    actual = assign_clusters(points_df, "id", ["size"], 3).toPandas()
    centroids = actual.groupby("cluster_no")["size"].mean().to_numpy()
    assert (
        np.abs(actual[["size"]].to_numpy() - centroids).argmin(axis=1)
        == actual["cluster_no"]
    ).all()
    with pytest.raises(NotConvergedError):
        assign_clusters(points_df, "id", ["size"], 3, max_steps=2)


def test_all_facts_are_scored_and_anomaly_rate_is_low(spark, sample_dir, awkward_dir):
    for input_dir in (awkward_dir, sample_dir):
        scores = models.tick_anomaly_scores(spark, input_dir).toPandas()
        assert (
            scores["fact_id"].nunique()
            == len(scores)
            == read_table(spark, input_dir, "fact_prices").count()
        )
        assert np.isfinite(scores["anomaly_score"]).all()
    assert 0 < scores["is_anomaly"].mean() < 0.03


def test_regimes_detect_high_volatility_and_label_every_hour(spark):
    volatility = np.full(240, 0.004)
    volatility[100:160] = 0.03
    missing_hours = [NOON + timedelta(hours=hour) for hour in (30, 31, 130)]
    facts = [
        fact
        for fact in generate_hourly_facts(volatility)
        if fact["recorded_at"] not in missing_hours
    ]

    hourly_regimes = (
        regimes.market_regimes(frame(spark, COIN_FACTS, facts))
        .toPandas()
        .sort_values("hour_start")
    )
    assert list(hourly_regimes["hour_start"]) == [
        NOON + timedelta(hours=hour) for hour in range(240)
    ]
    assert (
        (hourly_regimes["regime"] == "Turbulent") == (volatility > 0.01)
    ).mean() > 0.95
    assert list(hourly_regimes.query("coin_count == 0")["regime"]) == [
        "Calm",
        "Calm",
        "Turbulent",
    ]


def test_connected_components_of_long_shuffled_chain(spark):
    chain = np.random.default_rng(2).permutation(30).tolist()
    edges = [*zip(chain, chain[1:]), *combinations([50, 51, 52], 2)]
    degrees = Counter(node for edge in edges for node in edge)
    for batch_size in ("2", "100"):
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_size):
            components_df = connected_components(
                frame(spark, "one long, other long", edges).coalesce(1)
            )
        assert values(components_df) == [
            (node, 0 if node < 50 else 50, degrees[node]) for node in sorted(degrees)
        ]


def test_blockwise_correlation_computes_each_pair_once(spark):
    rng = np.random.default_rng(3)
    returns = pd.DataFrame(rng.normal(size=(12, 9)), columns=list("abcdefghi")).assign(
        c=0.1
    )
    returns = returns.mask(rng.random(returns.shape) < 0.3)
    rows = [
        (coin, list(series.dropna().index), list(series.dropna()))
        for coin, series in returns.items()
    ]
    df = frame(spark, "coin_id string, days array<int>, returns array<double>", rows)

    matrix = returns.drop(columns="c").corr(min_periods=6)
    expected = {
        (a, b): matrix[a][b]
        for a, b in combinations(matrix, 2)
        if not np.isnan(matrix[a][b])
    }
    actual = compute_pairwise_correlations(df, min_days=6, block_size=2).collect()
    assert len(actual) == len(expected)
    assert {
        (row.coin_a, row.coin_b): row.correlation for row in actual
    } == pytest.approx(expected)
