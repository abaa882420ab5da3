"""Quote API ingestion, upstream of the topic: fetching, pagination, watchlists and polling health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstar.analytics import ingest_health
from tickstar.operators import quotes
from tickstar.operators.watchlists import DEFAULT_WATCHLIST, filter_by_watchlist
from tickstar.schemas import INT, LONG, STRING, TICK_FIELDS, TIMESTAMP, build_schema
from tickstar.sources import files
from tickstar.sources.scratch import resolve_work_dir
from tickstar.sources.tables import read_batches_repartitioned, read_lookup, read_table

FETCHED = "fetched"
FETCHED_TICKS_SCHEMA = build_schema(
    response_id=LONG, quote_no=INT, fetched_at=TIMESTAMP, **TICK_FIELDS
)
UNUSABLE_RESPONSES_SCHEMA = build_schema(
    response_id=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    unusable_reason=STRING,
    body=STRING,
)


def write_fetched(responses: DataFrame, work_dir: str) -> None:
    """Write the ticks parsed from valid responses, and quarantine unusable responses with their status and reason."""
    parsed = quotes.normalize_quotes(quotes.parse_responses(responses))
    files.write_by_outcome(
        parsed,
        f"{work_dir}/{FETCHED}",
        F.expr("if(unusable_reason IS NULL, 'tick', 'unusable')"),
    )


def read_fetched(spark: SparkSession, work_dir: str) -> DataFrame:
    """Read the ticks written by ``write_fetched``."""
    return files.read_outcome(
        spark, f"{work_dir}/{FETCHED}", "tick", FETCHED_TICKS_SCHEMA
    )


def read_unusable(spark: SparkSession, work_dir: str) -> DataFrame:
    """Read the responses quarantined by ``write_fetched``."""
    return files.read_outcome(
        spark, f"{work_dir}/{FETCHED}", "unusable", UNUSABLE_RESPONSES_SCHEMA
    )


def fetch_ticks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten raw API responses into timestamped ticks and write them to ``fetched``."""
    work_dir = resolve_work_dir(spark, work_dir)
    write_fetched(read_table(spark, data_dir, "quote_responses"), work_dir)
    return read_fetched(spark, work_dir).drop("fetched_at")


def market_cap_page(
    spark: SparkSession, data_dir: str, page: int = 1, page_size: int = quotes.PAGE_SIZE
) -> DataFrame:
    """Rank each response's coins by market cap and return the requested page."""
    ticks = quotes.extract_ticks(read_table(spark, data_dir, "quote_responses"))
    ranked = quotes.market_cap_page(ticks, page, page_size)
    return ranked.select(
        "response_id", "cap_rank", "quote_no", "coin_id", "market_cap", "current_price"
    )


def watchlist_filter(
    spark: SparkSession, data_dir: str, watchlist: str = DEFAULT_WATCHLIST
) -> DataFrame:
    """Return the parsed ticks for the coins in a comma-separated watchlist."""
    return filter_by_watchlist(
        read_table(spark, data_dir, "tick_batches"), watchlist
    ).select("tick_seq", *TICK_FIELDS)


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed polls and coins missing from API responses, per hour."""
    responses = read_table(spark, data_dir, "quote_responses")
    return ingest_health.poll_health(
        responses, read_lookup(spark, data_dir, "watchlists")
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from tick event time to warehouse load, per hour."""
    return ingest_health.ingest_latency(read_table(spark, data_dir, "tick_batches"))


def load_clock(spark: SparkSession, data_dir: str, zone: str = "+05:30") -> DataFrame:
    """Compare each tick's load time and event time in a reporting time zone."""
    return ingest_health.load_clock(read_batches_repartitioned(spark, data_dir), zone)


def coin_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol and name changes that the insert-only coin dimension does not track."""
    batches = read_batches_repartitioned(spark, data_dir)
    return ingest_health.coin_name_history(
        batches, read_lookup(spark, data_dir, "dim_coin")
    )
