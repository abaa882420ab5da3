"""Explicit schemas for ticks, the input tables and the star schema. Schemas are never inferred.

Amounts are in the quote currency, changes are percentages, and all timestamps are ``TIMESTAMP_NTZ`` wall-clock
times (UTC unless a job is given another time zone).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MEASURES = {
    "current_price": DOUBLE,
    "market_cap": LONG,
    "volume": LONG,
    "price_change_1h": DOUBLE,
    "price_change_24h": DOUBLE,
    "price_change_7d": DOUBLE,
}
DOUBLE_MEASURES = tuple(
    name for name, data_type in MEASURES.items() if data_type == DOUBLE
)
PRICE_CHANGE_COLUMNS = ("price_change_1h", "price_change_24h", "price_change_7d")

TICK_FIELDS = {
    "coin_id": STRING,
    "symbol": STRING,
    "name": STRING,
    **MEASURES,
    "recorded_at": STRING,
}

RESPONSES_SCHEMA = build_schema(
    response_id=LONG,
    watchlist_id=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)
MESSAGES_SCHEMA = build_schema(
    msg_key=BINARY,
    msg_value=BINARY,
    topic=STRING,
    partition_no=INT,
    msg_offset=LONG,
    msg_time=TIMESTAMP,
)
TICK_BATCHES_SCHEMA = build_schema(
    tick_seq=LONG, batch_id=LONG, loaded_at=TIMESTAMP, **TICK_FIELDS
)
WATCHLISTS_SCHEMA = build_schema(watchlist_id=LONG, coin_ids=STRING)
COMMITS_SCHEMA = build_schema(
    group_name=STRING, partition_no=INT, next_offset=LONG, committed_at=TIMESTAMP
)

FACT_TABLE = "fact_prices"
FACTS_SCHEMA = build_schema(
    fact_id=LONG,
    coin_key=LONG,
    date_key=LONG,
    time_key=LONG,
    market_key=LONG,
    **MEASURES,
    recorded_at=TIMESTAMP,
)

STAR_TABLES = {
    "dim_coin": build_schema(
        coin_key=LONG,
        coin_id=STRING,
        symbol=STRING,
        name=STRING,
        category=STRING,
        founded_year=INT,
        blockchain=STRING,
    ),
    "dim_date": build_schema(
        date_key=LONG,
        full_date=DATE,
        day=INT,
        month=INT,
        year=INT,
        quarter=INT,
        day_name=STRING,
        month_name=STRING,
        is_weekend=BOOLEAN,
    ),
    "dim_time": build_schema(
        time_key=LONG,
        full_time=STRING,
        hour=INT,
        minute=INT,
        am_pm=STRING,
        trading_session=STRING,
    ),
    "dim_market": build_schema(
        market_key=LONG,
        market_cap_rank=INT,
        market_cap_category=STRING,
        volatility_level=STRING,
        trend=STRING,
    ),
    FACT_TABLE: FACTS_SCHEMA,
}

# Maximum lengths of the star schema's text columns, in code points: a default and per-column overrides.
_DEFAULT_MAX_LENGTH = 50
_MAX_LENGTHS = {
    "am_pm": 5,
    "symbol": 10,
    "day_name": 20,
    "month_name": 20,
    "volatility_level": 20,
    "trend": 20,
    "name": 100,
}

TABLES = {
    "quote_responses": RESPONSES_SCHEMA,
    "price_messages": MESSAGES_SCHEMA,
    "tick_batches": TICK_BATCHES_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
    "consumer_commits": COMMITS_SCHEMA,
    **STAR_TABLES,
}


def max_text_length(column: str) -> int:
    """Return the maximum length of a star schema text column, in code points."""
    return _MAX_LENGTHS.get(column, _DEFAULT_MAX_LENGTH)
