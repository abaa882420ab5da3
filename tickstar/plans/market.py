"""Market-wide reports: rankings, a market index, co-movement and sketch-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstar.analytics import comovement, market, sketches
from tickstar.schemas import FACT_TABLE
from tickstar.sources.tables import read_coin_facts, read_prices, read_table


def daily_market_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coins by their actual market cap each day, and compute their market share."""
    return market.daily_market_ranks(read_coin_facts(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return each day's top gainers and losers."""
    return market.top_movers(read_coin_facts(spark, data_dir), limit)


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, cap-weighted daily index of the whole market."""
    return market.market_index(read_prices(spark, data_dir))


def return_correlation(
    spark: SparkSession, data_dir: str, min_days: int = 10
) -> DataFrame:
    """Compute the correlation matrix of the coins' daily returns."""
    return comovement.return_correlation(read_prices(spark, data_dir), min_days)


def comovement_groups(
    spark: SparkSession, data_dir: str, min_days: int = 15, min_correlation: float = 0.8
) -> DataFrame:
    """Group coins whose returns are correlated."""
    return comovement.comovement_groups(
        read_prices(spark, data_dir), min_days, min_correlation
    )


def market_factor(spark: SparkSession, data_dir: str, min_days: int = 15) -> DataFrame:
    """Estimate the common market factor and each coin's loading on it."""
    return comovement.market_factor(read_prices(spark, data_dir), min_days)


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each coin's 24-hour price change."""
    return sketches.approx_change_quantiles(read_coin_facts(spark, data_dir))


def approx_fresh_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of quotes and coins per day, per month and overall."""
    return sketches.approx_fresh_quotes(read_table(spark, data_dir, FACT_TABLE))
