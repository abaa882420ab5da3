"""Reports on each coin's stored price history. The underlying ``analytics`` functions accept more parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstar.analytics import movements, price_quality, series
from tickstar.functions.clock import MINUTE
from tickstar.sources.tables import read_coin_facts, read_prices


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC candles per coin at minute, hour and day intervals."""
    return series.price_candles(read_prices(spark, data_dir))


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each coin's prices to an hourly series, forward-filling gaps."""
    return series.hourly_price_grid(read_prices(spark, data_dir))


def moving_average(
    spark: SparkSession, data_dir: str, span_minutes: int = 60
) -> DataFrame:
    """Compute the mean, high and low price over a trailing window for each fact."""
    return series.moving_average(read_prices(spark, data_dir), span_minutes * MINUTE)


def ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each coin's hourly EMA trend as Bullish, Bearish or Neutral."""
    return series.ema_trend(read_prices(spark, data_dir))


def trend_downsample(
    spark: SparkSession, data_dir: str, tolerance_pct: float = 1.0
) -> DataFrame:
    """Downsample each coin's price series for charting, keeping the error within ``tolerance_pct``."""
    return series.trend_downsample(read_prices(spark, data_dir), tolerance_pct)


def price_alerts(
    spark: SparkSession, data_dir: str, threshold_pct: float = movements.ALERT_PCT
) -> DataFrame:
    """Detect significant price changes between a coin's consecutive facts."""
    return movements.price_alerts(read_prices(spark, data_dir), threshold_pct)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's largest peak-to-trough decline."""
    return movements.max_drawdown(read_prices(spark, data_dir))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's realised volatility per day."""
    return movements.daily_volatility(read_prices(spark, data_dir))


def cross_rates(
    spark: SparkSession, data_dir: str, base_coin: str = "bitcoin"
) -> DataFrame:
    """Convert every price to units of ``base_coin``."""
    return movements.cross_rates(read_prices(spark, data_dir), base_coin)


def feed_gaps(
    spark: SparkSession, data_dir: str, longer_than_minutes: int = 15
) -> DataFrame:
    """Find gaps in each coin's history and flag those that were feed-wide outages."""
    return price_quality.feed_gaps(
        read_coin_facts(spark, data_dir), longer_than_minutes * MINUTE
    )


def stale_quote_runs(
    spark: SparkSession, data_dir: str, min_ticks: int = 3, min_minutes: int = 10
) -> DataFrame:
    """Find runs of consecutive ticks in which a coin's price did not change."""
    return price_quality.stale_quote_runs(
        read_prices(spark, data_dir), min_ticks, min_minutes * MINUTE
    )


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    deviations: float = 6.0,
    min_relative_deviation: float = 0.15,
) -> DataFrame:
    """Detect price outliers that would distort session highs and lows."""
    return price_quality.price_outliers(
        read_prices(spark, data_dir), deviations, min_relative_deviation
    )


def reported_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the API's reported 24-hour change against the warehouse price from a day earlier."""
    return price_quality.reported_change_check(read_prices(spark, data_dir))
