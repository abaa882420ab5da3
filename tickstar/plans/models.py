"""Machine learning models trained on warehouse data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstar.analytics import anomalies, forecasts, regimes
from tickstar.schemas import FACT_TABLE
from tickstar.sources import files
from tickstar.sources.scratch import resolve_work_dir
from tickstar.sources.tables import (
    read_coin_facts,
    read_lookup,
    read_prices,
    read_table,
    table_path,
)


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next hourly close with a small per-coin model."""
    return forecasts.price_forecast(read_prices(spark, data_dir))


def trend_classifier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, test_days: int = 7
) -> DataFrame:
    """For each close in the last ``test_days`` days, predict the probability that the next close is higher.

    Test scores for the model and the baseline are written to ``trend_scores``.
    """
    evaluation = forecasts.trend_classifier(read_prices(spark, data_dir), test_days)
    files.write(
        evaluation.scores(),
        table_path(resolve_work_dir(spark, work_dir), "trend_scores"),
    )
    return evaluation.predictions()


def volatility_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into Low, Medium and High volatility classes."""
    return regimes.volatility_clusters(read_coin_facts(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each hour with a learned market regime, Calm or Turbulent."""
    return regimes.market_regimes(read_prices(spark, data_dir))


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fact's anomaly score relative to its coin, with an alert threshold learned from the data."""
    coins = read_lookup(spark, data_dir, "dim_coin")
    return anomalies.tick_anomaly_scores(
        read_table(spark, data_dir, FACT_TABLE).join(coins, "coin_key", "left")
    )
