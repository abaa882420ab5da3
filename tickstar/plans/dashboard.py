"""Entry points for the dashboard and other user-facing reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickstar.analytics import dashboard, profiles
from tickstar.analytics.dashboard import NAMED_COIN, summarise, summarise_by
from tickstar.functions.clock import DAY, MINUTE
from tickstar.operators import star
from tickstar.schemas import FACT_TABLE
from tickstar.session import run_concurrently
from tickstar.sources import files
from tickstar.sources.database import open_warehouse
from tickstar.sources.scratch import staged, resolve_work_dir
from tickstar.sources.tables import read_coin_facts, read_star, read_table, table_path
from tickstar.sources.warehouse import read_dimension_lookups


def dashboard_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild every dashboard table from a single scan of the facts, and return the ``page_heads`` table.

    ``data_dir`` may be a JDBC URL.
    """
    work_dir, warehouse = resolve_work_dir(spark, work_dir), open_warehouse(
        spark, data_dir
    )
    with staged(
        summarise_by(
            star.star_view(
                warehouse.read(FACT_TABLE), read_dimension_lookups(warehouse)
            )
        )
    ) as summaries:

        def write_table(name: str) -> tuple[str, DataFrame]:
            return name, files.write(
                dashboard.TABLES[name](summaries), table_path(work_dir, name)
            )

        tables = run_concurrently(
            spark, [partial(write_table, name) for name in dashboard.TABLES]
        )
    return dict(tables)["page_heads"]


def star_view(
    spark: SparkSession, data_dir: str, view_name: str = "star_view"
) -> DataFrame:
    """Return the facts joined to all four dimensions, and register the result as a temporary view."""
    view = read_star(spark, data_dir)
    view.createOrReplaceTempView(view_name)
    return view


def session_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's highest and lowest price per date and trading session."""
    return dashboard.session_high_low(summarise(read_star(spark, data_dir)))


def intraday_trend(
    spark: SparkSession, data_dir: str, bucket_minutes: int = 60
) -> DataFrame:
    """Return each coin's mean and last price per time bucket."""
    return dashboard.intraday_trend(
        summarise_by(read_star(spark, data_dir), ["coin_id"], bucket_minutes * MINUTE)
    )


def returns_distribution(
    spark: SparkSession, data_dir: str, bin_width: float = 1
) -> DataFrame:
    """Build a histogram of the reported 24-hour price change for each coin."""
    return dashboard.returns_distribution(
        summarise(read_star(spark, data_dir), bin_width)
    )


def volume_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's volume in the three trading sessions."""
    return dashboard.volume_by_session(summarise(read_star(spark, data_dir)))


def sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily sentiment index from advancing versus declining coins."""
    return dashboard.sentiment_index(
        summarise_by(read_star(spark, data_dir), ["coin_id", "full_date"], DAY)
    )


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range, latest market cap and latest volume per coin, with a market total."""
    return dashboard.market_overview(
        summarise_by(read_star(spark, data_dir), NAMED_COIN, DAY)
    )


def live_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored quote for each coin."""
    return dashboard.live_ticker(
        summarise_by(read_star(spark, data_dir), NAMED_COIN, DAY)
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the facts by day, month, quarter, year and grand total for each market category."""
    return profiles.calendar_rollup(read_star(spark, data_dir))


def weekend_session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coin's price movement and volume on weekdays and weekends, by trading session."""
    return profiles.weekend_session_profile(read_star(spark, data_dir))


def watchlist_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ticker report for each configured watchlist."""
    return profiles.watchlist_tickers(
        read_table(spark, data_dir, "watchlists"), read_coin_facts(spark, data_dir)
    )
