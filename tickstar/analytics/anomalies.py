"""Multivariate anomaly detection that scores each fact against its coin's feature distribution."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.functions.clock import HOUR, bucket_start
from tickstar.session import register_pickle_by_value
from tickstar.sources.scratch import materialize, materialize_lookup

register_pickle_by_value(__name__)

# The epsilon makes a zero price an extreme value rather than a null.
_LOG_PRICE = "ln(abs(current_price) + 1e-18)"

# A price is anomalous only if it deviates from both neighbouring hours, so use the smaller step.
# If only one step exists, halve it to approximate the smaller of two.
_SMALLER_STEP = """CASE
    WHEN step_in IS NULL OR step_out IS NULL THEN coalesce(step_in, step_out) / 2
    WHEN abs(step_in) < abs(step_out) THEN step_in
    ELSE step_out
END"""

# Feature name -> (SQL expression, minimum scale). The minimum keeps rounding noise from counting as variation.
_FEATURES = {
    "price": (_SMALLER_STEP, 0.002),
    "supply": (f"log1p(market_cap) - {_LOG_PRICE}", 0.01),
    "turnover": ("log1p(volume) - log1p(market_cap)", 0.05),
    "change_1h": ("price_change_1h", 0.05),
    "change_24h": ("price_change_24h", 0.2),
    "change_7d": ("price_change_7d", 0.5),
}
_ID_COLUMNS = ("fact_id", "coin_id", "recorded_at")
_IQR_IN_SIGMAS = 1.349
_TRAINING_LIMIT_IN_SIGMAS = 3
_PRIOR_FACTS = 20
_QUANTILE_ACCURACY = 1000

# Score quartiles if the six features were normally distributed, i.e. those of a chi distribution.
_NORMAL_QUARTILES = (1.859, 2.800)


def tick_anomaly_scores(facts: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return each fact's ``anomaly_score``, most extreme feature (``main_cause``) and ``is_anomaly`` flag.

    The features are price relative to the neighbouring hours, market cap relative to price, volume relative
    to market cap, and the three price changes. The score is their Mahalanobis distance, using per-coin
    medians, scales and correlations; missing features are imputed with the median. The ``alert_level`` is
    ``iqr_multiplier`` interquartile ranges above the upper quartile of the coin's scores. Facts with a null
    ``coin_id`` are grouped by ``coin_key``.

    The model is fitted on all facts, with partial aggregation before each shuffle.
    """
    coin_expr = "coalesce(concat('id ', coin_id), concat('key ', coin_key), '') AS coin"
    features = materialize(_extract_features(facts.selectExpr("*", coin_expr)))
    z_scores = _robust_z_scores(features)
    scored = _score_anomalies(z_scores.join(_fit_whitening_matrices(z_scores), "coin"))
    with_thresholds = scored.join(_alert_thresholds(scored, iqr_multiplier), "coin")
    return with_thresholds.selectExpr(
        *_ID_COLUMNS,
        "anomaly_score",
        "main_cause",
        "alert_level",
        "anomaly_score > alert_level AS is_anomaly",
    )


def _extract_features(facts: DataFrame) -> DataFrame:
    """Compute the features of each fact.

    Log prices are compared with the medians of the nearest earlier and later hours. Each difference is
    divided by the square root of the time gap, since expected price drift grows at that rate.
    """
    bucketed = facts.withColumn("hour", bucket_start("recorded_at", HOUR))
    median_log_price = F.percentile_approx(
        F.ln("current_price"), 0.5, _QUANTILE_ACCURACY
    ).alias("level")
    hourly_medians = (
        bucketed.where("hour IS NOT NULL AND coin != ''")
        .groupBy("coin", "hour")
        .agg(median_log_price)
    )

    def nearest_hour_expr(direction: str) -> str:
        window_spec = f"PARTITION BY coin ORDER BY hour {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"last(if(level IS NULL, NULL, struct(hour, level)), true) OVER ({window_spec})"

    def price_step_expr(neighbour: str) -> str:
        return f"({_LOG_PRICE} - {neighbour}.level) / sqrt(abs((hour - {neighbour}.hour) DIV INTERVAL 1 HOUR))"

    neighbours = hourly_medians.selectExpr(
        "coin",
        "hour",
        f"{nearest_hour_expr('ASC')} AS before",
        f"{nearest_hour_expr('DESC')} AS after",
    )
    return (
        bucketed.join(materialize_lookup(neighbours), ["coin", "hour"], "left")
        .selectExpr(
            "*",
            f"{price_step_expr('before')} AS step_in",
            f"{price_step_expr('after')} AS step_out",
        )
        .selectExpr(
            "coin",
            *_ID_COLUMNS,
            *(f"{expr} AS {name}" for name, (expr, _) in _FEATURES.items()),
        )
    )


def _robust_z_scores(features: DataFrame) -> DataFrame:
    """Convert each feature to a robust z-score using the coin's median and interquartile range."""
    quartiles = [
        F.percentile_approx(name, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY).alias(name)
        for name in _FEATURES
    ]
    coin_quartiles = materialize_lookup(
        features.groupBy("coin").agg(F.struct(*quartiles).alias("norm"))
    )

    def z_score_expr(name: str, min_scale: float) -> str:
        scale = f"greatest((norm.{name}[2] - norm.{name}[0]) / {_IQR_IN_SIGMAS}, {min_scale})"
        return f"coalesce(({name} - norm.{name}[1]) / {scale}, 0) AS {name}"

    columns = [
        z_score_expr(name, min_scale) for name, (_, min_scale) in _FEATURES.items()
    ]
    return features.join(coin_quartiles, "coin").selectExpr(
        "coin", *_ID_COLUMNS, *columns
    )


def _fit_whitening_matrices(z_scores: DataFrame) -> DataFrame:
    """Fit a whitening matrix per coin from the summed pairwise products of its clipped z-scores."""
    limit = _TRAINING_LIMIT_IN_SIGMAS
    clipped = z_scores.withColumns(
        {
            name: F.expr(f"greatest(least({name}, {limit}), -{limit})")
            for name in _FEATURES
        }
    )
    sums = ", ".join(
        f"sum({' * '.join(sorted(pair))})" for pair in product(_FEATURES, repeat=2)
    )
    moments = clipped.groupBy("coin").agg(
        F.expr("count(*) AS facts"), F.expr(f"array({sums}) AS products")
    )
    return materialize_lookup(
        moments.mapInArrow(
            _compute_whitening_batches, "coin string, whitening array<double>"
        )
    )


def _compute_whitening_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute whitening matrices, shrinking covariances toward the identity more for coins with fewer facts."""
    num_features = len(_FEATURES)
    for batch in batches:
        fact_counts = batch["facts"].to_numpy().reshape(-1, 1, 1)
        products = (
            batch["products"]
            .flatten()
            .to_numpy()
            .reshape(-1, num_features, num_features)
        )
        prior = _PRIOR_FACTS + fact_counts / 10
        whitening = np.linalg.inv(
            np.linalg.cholesky(
                (products + prior * np.eye(num_features)) / (fact_counts + prior)
            )
        )
        yield pa.record_batch(
            {
                "coin": batch["coin"],
                "whitening": list(whitening.reshape(-1, num_features * num_features)),
            }
        )


def _score_anomalies(z_scores: DataFrame) -> DataFrame:
    whitened = [
        " + ".join(
            f"whitening[{row * len(_FEATURES) + col}] * {name}"
            for col, name in enumerate(_FEATURES)
            if col <= row
        )
        for row in range(len(_FEATURES))
    ]
    max_abs_z_score = f"greatest({', '.join(f'abs({name})' for name in _FEATURES)})"
    when_clauses = " ".join(f"WHEN abs({name}) THEN '{name}'" for name in _FEATURES)
    return z_scores.selectExpr("*", f"{max_abs_z_score} AS largest").selectExpr(
        "coin",
        *_ID_COLUMNS,
        f"sqrt({' + '.join(f'pow({term}, 2)' for term in whitened)}) AS anomaly_score",
        f"CASE largest {when_clauses} END AS main_cause",
    )


def _alert_thresholds(scored: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Compute each coin's alert threshold, raising it for small samples because they underestimate variance."""
    quartiles = F.percentile_approx("anomaly_score", [0.25, 0.75], _QUANTILE_ACCURACY)
    upper_fences = [
        F.lit(q3 + iqr_multiplier * (q3 - q1))
        for q1, q3 in ((quartiles[0], quartiles[1]), _NORMAL_QUARTILES)
    ]
    small_sample_factor = F.sqrt(1 + _PRIOR_FACTS / F.count("*"))
    return materialize_lookup(
        scored.groupBy("coin").agg(
            (small_sample_factor * F.greatest(*upper_fences)).alias("alert_level")
        )
    )
