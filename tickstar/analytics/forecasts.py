"""Forecasting models for the next hourly close. All functions take ``star.price_history`` rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.functions.clock import HOUR
from tickstar.operators.latest import get_closing_facts
from tickstar.schemas import PRICE_CHANGE_COLUMNS
from tickstar.session import run_concurrently
from tickstar.sources.scratch import materialize

_COIN_WINDOW = "OVER (PARTITION BY coin_id ORDER BY bucket_start)"
_EPSILON = 1e-12

# Trend model features. Windows end at the current close to avoid look-ahead bias; asinh compresses outliers.
_TREND_FEATURES = (
    *(f"asinh({change})" for change in PRICE_CHANGE_COLUMNS),
    f"try_divide(price_change_1h, sqrt(avg(price_change_1h * price_change_1h) {_COIN_WINDOW}))",
    "asinh(100 * log_return)",
    f"avg(int(log_return = 0)) {_COIN_WINDOW}",
)


def price_forecast(prices: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Forecast each coin's next hourly close with a least-squares AR(1) model of log returns.

    The regression is computed as an aggregation, so all coins are fitted in a single pass.
    """
    fits = (
        _hourly_returns(prices)
        .selectExpr("*", f"lag(log_return) {_COIN_WINDOW} AS earlier")
        .groupBy("coin_id")
        .agg(
            F.expr("count(earlier) AS pair_count"),
            F.expr(
                "if(min(earlier) = max(earlier), 0, regr_slope(log_return, earlier)) AS slope"
            ),
            F.expr("regr_avgx(log_return, earlier) AS mean_earlier"),
            F.expr("regr_avgy(log_return, earlier) AS mean_later"),
            F.expr("max_by(current_price, bucket_start) AS last_close"),
            F.expr("max_by(log_return, bucket_start) AS last_return"),
        )
        .where(F.col("pair_count") >= min_pairs)
        .selectExpr("*", "mean_later - slope * mean_earlier AS intercept")
    )
    coefficients = {
        name: F.expr(f"if(abs({name}) <= {_EPSILON}, 0, {name})")
        for name in ("intercept", "slope")
    }
    forecast = "last_close * exp(intercept + slope * last_return) AS forecast_price"
    return fits.withColumns(coefficients).selectExpr(
        "coin_id", "pair_count", *coefficients, "last_close", forecast
    )


@dataclass(frozen=True)
class TrendEvaluation:
    """Scored test set with the ``went_up`` label, the model's ``up_probability`` and a ``baseline`` score."""

    scored: DataFrame

    def predictions(self) -> DataFrame:
        """Return the label and predicted probability per coin and hour."""
        return self.scored.select("coin_id", "hour_start", "went_up", "up_probability")

    def scores(self) -> DataFrame:
        """Return one row with the model and baseline ROC AUC, which are null unless both classes are present."""
        spark = self.scored.sparkSession
        example_count, positive_count = self.scored.agg(
            F.count("*"), F.count_if("went_up")
        ).first()

        def compute_auc(score_column: str) -> float | None:
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol=score_column, labelCol="label"
            )
            return (
                evaluator.evaluate(self.scored)
                if 0 < positive_count < example_count
                else None
            )

        model_auc, baseline_auc = run_concurrently(
            spark,
            [lambda: compute_auc("up_probability"), lambda: compute_auc("baseline")],
        )
        return spark.sql(
            "SELECT bigint(:examples) AS example_count, double(:model) AS model_auc, double(:baseline) AS baseline_auc",
            {"examples": example_count, "model": model_auc, "baseline": baseline_auc},
        )


def trend_classifier(prices: DataFrame, test_days: int = 7) -> TrendEvaluation:
    """Train a classifier to predict whether a coin's next close, within 24 hours, is higher.

    The last ``test_days`` dates are held out and scored. To avoid leakage, training only uses closes whose
    label was known before the test period. The baseline is the reported one-hour change.
    """
    features = ", ".join(f"coalesce({feature}, 0D)" for feature in _TREND_FEATURES)
    hourly_features = materialize(
        _hourly_returns(prices, *PRICE_CHANGE_COLUMNS).selectExpr(
            "coin_id",
            "bucket_start AS hour_start",
            "recorded_at",
            f"lead(recorded_at) {_COIN_WINDOW} AS next_at",
            f"lead(current_price) {_COIN_WINDOW} > current_price AS went_up",
            "coalesce(price_change_1h, 0D) AS baseline",
            f"array({features}) AS features",
        )
    )
    latest_date = hourly_features.agg(F.expr("date(max(recorded_at))")).first()[0]
    test_start = F.date_sub(F.lit(latest_date).cast("date"), test_days - 1).cast(
        "timestamp_ntz"
    )
    examples = hourly_features.where(
        "next_at - recorded_at <= INTERVAL 24 HOURS"
    ).withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.expr("double(went_up)"),
        }
    )
    train_df = examples.where(F.col("next_at") < test_start)
    test_df = examples.where(F.col("recorded_at") >= test_start)
    if train_df.isEmpty():
        return TrendEvaluation(test_df.withColumn("up_probability", F.lit(0.5)))
    model = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(train_df)
    return TrendEvaluation(
        model.transform(test_df).withColumn(
            "up_probability", vector_to_array(F.col("probability"))[1]
        )
    )


def _hourly_returns(prices: DataFrame, *measures: str) -> DataFrame:
    log_return = f"ln(current_price / lag(current_price) {_COIN_WINDOW}) AS log_return"
    return get_closing_facts(prices, HOUR, "current_price", *measures).selectExpr(
        "*", log_return
    )
