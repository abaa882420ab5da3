"""Live tables computed directly from the topic: the ticker, the intraday price line and rolling sentiment.

Each is a streaming aggregation whose map-side combine reduces a hot coin to one row per task. There is no
watermark, so late ticks are never dropped. State is kept on disk and grows only with coins and time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstar.functions.clock import HOUR, MINUTE, bucket_start
from tickstar.operators.messages import decode_priced_ticks, decode_timestamped_ticks
from tickstar.schemas import (
    DOUBLE,
    INT,
    LONG,
    MEASURES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tickstar.sources.batch_tables import KeyedTable
from tickstar.sources.scratch import resolve_work_dir
from tickstar.sources.tables import open_file_topic
from tickstar.streaming.runner import (
    CATCH_UP,
    DEFAULT_TRIGGER,
    drain,
    start_foreach_batch,
    start_stateful,
)

_TICK_ORDER = "recorded_at, msg_offset, partition_no"

_TICKER_SCHEMA = build_schema(
    coin_id=STRING,
    symbol=STRING,
    name=STRING,
    **MEASURES,
    recorded_at=TIMESTAMP,
    partition_no=INT,
    msg_offset=LONG,
)
_PRICE_LINE_SCHEMA = build_schema(
    coin_id=STRING,
    bucket_start=TIMESTAMP,
    first_price=DOUBLE,
    last_price=DOUBLE,
    mean_price=DOUBLE,
    tick_count=LONG,
)
_HOURLY_CHANGES_SCHEMA = build_schema(
    coin_id=STRING, hour_start=TIMESTAMP, change=DOUBLE
)
_SENTIMENT_SCHEMA = build_schema(
    span_end=TIMESTAMP,
    coin_count=LONG,
    up_count=LONG,
    down_count=LONG,
    sentiment=DOUBLE,
)


def ticker_table(spark: SparkSession, work_dir: str) -> KeyedTable:
    """Return the table holding the latest quote for each coin."""
    return KeyedTable(spark, f"{work_dir}/ticker", ["coin_id"], _TICKER_SCHEMA)


def price_line_table(spark: SparkSession, work_dir: str) -> KeyedTable:
    """Return the table of first, last and mean prices per coin and event-time bucket."""
    return KeyedTable(
        spark,
        f"{work_dir}/price_line",
        ["coin_id", "bucket_start"],
        _PRICE_LINE_SCHEMA,
        "bucket_start",
    )


def sentiment_table(spark: SparkSession, work_dir: str) -> KeyedTable:
    """Return the table of net sentiment (rising versus falling coins) for the window ending at each full hour."""
    return KeyedTable(
        spark,
        f"{work_dir}/rolling_sentiment",
        ["span_end"],
        _SENTIMENT_SCHEMA,
        "span_end",
    )


def start_ticker(
    messages: DataFrame, work_dir: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start a query that maintains ``ticker_table``. A late tick never overwrites a newer one."""
    quote_cols = ["symbol", "name", *MEASURES]
    latest_tick = F.expr(f"max(struct({_TICK_ORDER}, {', '.join(quote_cols)})) AS tick")
    quotes = (
        decode_priced_ticks(messages, *quote_cols)
        .groupBy("coin_id")
        .agg(latest_tick)
        .selectExpr("coin_id", "tick.*")
    )
    table = ticker_table(messages.sparkSession, work_dir)
    return start_stateful(
        quotes, table.upsert, table.has_batch, work_dir, "ticker", trigger
    )


def start_price_line(
    messages: DataFrame,
    work_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    width: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Start a query that upserts the buckets changed by each micro-batch into ``price_line_table``."""
    buckets = (
        decode_priced_ticks(messages)
        .groupBy("coin_id", bucket_start("recorded_at", width).alias("bucket_start"))
        .agg(
            F.expr(f"min_by(current_price, struct({_TICK_ORDER})) AS first_price"),
            F.expr(f"max_by(current_price, struct({_TICK_ORDER})) AS last_price"),
            F.expr("avg(current_price) AS mean_price"),
            F.expr("count(*) AS tick_count"),
        )
    )
    table = price_line_table(messages.sparkSession, work_dir)
    return start_stateful(
        buckets, table.upsert, table.has_batch, work_dir, "price_line", trigger
    )


def start_sentiment(
    messages: DataFrame,
    work_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    span_hours: int = 24,
) -> StreamingQuery:
    """Start a query that maintains ``sentiment_table`` from each coin's latest 24-hour price change per window.

    A Spark sliding window would copy each tick into every window containing it. Instead, the state holds one
    change per coin and hour, and only the windows that overlap a changed day are recomputed.
    """
    spark = messages.sparkSession
    hourly = KeyedTable(
        spark,
        f"{work_dir}/hourly_changes",
        ["coin_id", "hour_start"],
        _HOURLY_CHANGES_SCHEMA,
        "hour_start",
    )
    table = sentiment_table(spark, work_dir)

    def upsert_sentiment(batch_df: DataFrame, batch_id: int) -> None:
        if hourly.has_batch(batch_id):
            drain(batch_df)
        hourly.upsert(batch_df, batch_id)
        hours = hourly.read(hourly.changed_days).select("hour_start").distinct()
        changes_in_range = hourly.read(
            hourly.days_of(
                _explode_hour_offsets(
                    hours, 1 - span_hours, span_hours - 1, "hour_start"
                )
            )
        )
        affected_windows = _explode_hour_offsets(hours, 1, span_hours, "span_end")
        table.upsert(
            _compute_rolling_sentiment(changes_in_range, span_hours).join(
                affected_windows, "span_end", "left_semi"
            ),
            batch_id,
        )

    latest_changes = (
        decode_timestamped_ticks(messages, "price_change_24h")
        .where("abs(price_change_24h) < double('inf')")
        .groupBy("coin_id", bucket_start("recorded_at", HOUR).alias("hour_start"))
        .agg(F.expr(f"max_by(price_change_24h, struct({_TICK_ORDER})) AS change"))
    )
    return start_foreach_batch(
        latest_changes, upsert_sentiment, work_dir, "rolling_sentiment", trigger
    )


def stream_live_ticker(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume the topic and return the latest quote for each coin."""
    work_dir = resolve_work_dir(spark, work_dir)
    start_ticker(
        open_file_topic(spark, data_dir).stream(), work_dir, CATCH_UP
    ).awaitTermination()
    return ticker_table(spark, work_dir).read()


def stream_intraday_trend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume the topic and return each coin's prices in five-minute event-time buckets."""
    work_dir = resolve_work_dir(spark, work_dir)
    start_price_line(
        open_file_topic(spark, data_dir).stream(), work_dir, CATCH_UP
    ).awaitTermination()
    return price_line_table(spark, work_dir).read()


def stream_rolling_sentiment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume the topic and return market sentiment over a trailing 24-hour window that slides hourly."""
    work_dir = resolve_work_dir(spark, work_dir)
    start_sentiment(
        open_file_topic(spark, data_dir).stream(), work_dir, CATCH_UP
    ).awaitTermination()
    return sentiment_table(spark, work_dir).read()


def _explode_hour_offsets(
    df: DataFrame, first: int, last: int | str, output_col: str
) -> DataFrame:
    """Repeat each row per hour offset from ``first`` to ``last``, with the shifted ``hour_start`` in ``output_col``."""
    exploded = df.selectExpr("*", f"explode(sequence({first}, {last})) AS step")
    return exploded.withColumn(
        output_col, F.expr("hour_start + INTERVAL 1 HOUR * step")
    )


def _compute_rolling_sentiment(hourly_changes: DataFrame, span_hours: int) -> DataFrame:
    """Compute sentiment per window, forward-filling each coin's change until it is superseded or leaves the window."""
    next_hour = "lead(hour_start) OVER (PARTITION BY coin_id ORDER BY hour_start)"
    hours_until_next = f"({next_hour} - hour_start) DIV INTERVAL 1 HOUR"
    with_window_count = hourly_changes.selectExpr(
        "*", f"least({hours_until_next}, {span_hours}) AS spans"
    )
    return (
        _explode_hour_offsets(with_window_count, 1, "spans", "span_end")
        .groupBy("span_end")
        .agg(
            F.expr("count(*) AS coin_count"),
            F.expr("count_if(change > 0) AS up_count"),
            F.expr("count_if(change < 0) AS down_count"),
        )
        .selectExpr("*", "100 * (up_count - down_count) / coin_count AS sentiment")
    )
