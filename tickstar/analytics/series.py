"""Price series for charts: closes, OHLC candles, gap-filled grids, moving averages and downsampling.

All functions take ``star.price_history`` rows. Windows and groups keyed only by coin receive one row
per time bucket, so their size scales with the time range rather than the number of facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    bucket_start,
    epoch_micros,
    hour_sequence,
)
from tickstar.operators.deadband import apply_deadband
from tickstar.operators.latest import RECENCY_SCOPE, get_closing_facts, with_recency
from tickstar.operators.ordered import OrderedGroups, RunningAggregate
from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

FACT_ORDER = ("recorded_at", "fact_id")
PRICE_POINT_COLUMNS = ("fact_id", "coin_id", "recorded_at", "current_price")

# The aggregate function that rolls up each candle column into a wider candle.
_CANDLE_AGGREGATES = {
    "open": "min",
    "high_price": "max",
    "low_price": "min",
    "close": "max",
    "traded": "max",
    "tick_count": "sum",
}


def price_candles(
    prices: DataFrame, widths_minutes: Sequence[int] = (1, 60, 1440)
) -> DataFrame:
    """Build OHLC candles. Each width is rolled up from the previous one and must be a multiple of it."""
    if any(
        wider % narrower for narrower, wider in zip(widths_minutes, widths_minutes[1:])
    ):
        raise ValueError(
            f"Each width must be a multiple of the one before: {widths_minutes}"
        )
    agg_exprs = [
        F.expr(f"{function}({name}) AS {name}")
        for name, function in _CANDLE_AGGREGATES.items()
    ]
    bars = _partial_candles(prices, widths_minutes[0] * MINUTE).repartition("coin_id")
    bars_by_width = []
    for width in widths_minutes:
        bars = bars.groupBy(
            "coin_id", bucket_start("bar_start", width * MINUTE).alias("bar_start")
        ).agg(*agg_exprs)
        bars_by_width.append(bars.withColumn("width_minutes", F.lit(width)))
    return reduce(DataFrame.union, bars_by_width).selectExpr(
        "coin_id",
        "width_minutes",
        "bar_start",
        "open.current_price AS open_price",
        "high_price",
        "low_price",
        "close.current_price AS close_price",
        "traded.volume AS close_volume",
        "tick_count",
    )


def _partial_candles(prices: DataFrame, width: timedelta) -> DataFrame:
    """Pre-aggregate the ``_CANDLE_AGGREGATES`` columns per bar and ID block, using hash aggregation to avoid a sort."""

    def fact_struct_sql(function: str, order_by: str, measure: str) -> str:
        return f"struct({', '.join(f'{function}({name}, {order_by}) AS {name}' for name in (*FACT_ORDER, measure))})"

    agg_exprs = [
        f"{fact_struct_sql('min_by', 'recency', 'current_price')} AS open",
        "max(current_price) AS high_price",
        "min(current_price) AS low_price",
        f"{fact_struct_sql('max_by', 'recency', 'current_price')} AS close",
        f"{fact_struct_sql('max_by', 'nvl2(volume, recency, NULL)', 'volume')} AS traded",
        "count(*) AS tick_count",
    ]
    partial_bars = (
        with_recency(prices, width)
        .groupBy("coin_id", *RECENCY_SCOPE)
        .agg(*map(F.expr, agg_exprs))
    )
    return partial_bars.withColumnRenamed("bucket_start", "bar_start")


def hourly_price_grid(prices: DataFrame) -> DataFrame:
    """Resample each coin's prices hourly from its first fact to its last, forward-filling empty hours."""
    return (
        get_closing_facts(prices, HOUR, "current_price")
        .selectExpr(
            "*",
            "lead(bucket_start) OVER (PARTITION BY coin_id ORDER BY bucket_start) AS next_start",
        )
        .withColumn(
            "hour_start", F.explode(hour_sequence("bucket_start", "next_start"))
        )
        .selectExpr(
            "coin_id",
            "hour_start",
            "current_price AS price",
            "recorded_at AS priced_at",
            "if(hour_start = bucket_start, tick_count, 0) AS tick_count",
            "hour_start > bucket_start AS is_filled",
        )
    )


def moving_average(prices: DataFrame, span: timedelta = HOUR) -> DataFrame:
    """For each fact, compute the count, mean, high and low of its coin's prices over the trailing ``span``.

    Spark recomputes a sliding window frame for every row. To avoid this, time is split into blocks of length
    ``span``, so each window is a suffix of one block plus a prefix of the next. Each price is emitted twice: as
    ``new`` in its own block, and as ``old`` in the next block, at the last offset whose window still includes it.
    Running aggregates, forward over ``new`` and backward over ``old``, then give every window in linear time.
    """
    key_columns = ("fact_id", "coin_id", "recorded_at")
    span_micros = f"{span // MICROSECOND}L"
    exploded = (
        prices.select(*PRICE_POINT_COLUMNS, epoch_micros("recorded_at").alias("micros"))
        .selectExpr("*", "explode(array(0, 1)) AS age")
        .selectExpr(
            *key_columns,
            f"micros - pmod(micros, {span_micros}) + age * {span_micros} AS block",
            f"pmod(micros, {span_micros}) - age AS moment",
            "if(age = 0, current_price, NULL) AS new",
            "if(age = 1, current_price, NULL) AS old",
        )
    )
    running_aggs = {
        f"{column}_{function}": RunningAggregate(function, column, frame)
        for column, frame in (("new", "so_far"), ("old", "from_here"))
        for function in ("count", "sum", "max", "min")
    }
    return (
        OrderedGroups.by(exploded, ["coin_id", "block"], ["moment"])
        .running(**running_aggs)
        .where("new IS NOT NULL")
        .selectExpr(
            *key_columns,
            "new_count + old_count AS tick_count",
            "(new_sum + coalesce(old_sum, 0)) / (new_count + old_count) AS mean_price",
            "greatest(new_max, old_max) AS high_price",
            "least(new_min, old_min) AS low_price",
        )
    )


def ema_trend(
    prices: DataFrame, fast_span: int = 12, slow_span: int = 26, margin: float = 0.001
) -> DataFrame:
    """Label the trend per coin and hour by comparing fast and slow exponential moving averages of hourly closes."""

    def compute_ema(closes: list[float], span: int) -> pa.Array:
        return pa.array(
            accumulate(closes, lambda ema, close: ema + (close - ema) * 2 / (span + 1)),
            pa.float64(),
        )

    def add_ema_columns(table: pa.Table) -> pa.Table:
        table = table.sort_by("hour_start")
        closes = table["close_price"].to_numpy().tolist()
        with_fast_ema = table.append_column("fast_ema", compute_ema(closes, fast_span))
        return with_fast_ema.append_column("slow_ema", compute_ema(closes, slow_span))

    hourly = get_closing_facts(prices, HOUR, "current_price").selectExpr(
        "coin_id", "bucket_start AS hour_start", "current_price AS close_price"
    )
    schema = "coin_id string, hour_start timestamp_ntz, close_price double, fast_ema double, slow_ema double"
    fast, slow = F.col("fast_ema"), F.col("slow_ema")
    trend = F.when(fast > (1 + margin) * slow, "Bullish").when(
        fast < (1 - margin) * slow, "Bearish"
    )
    return (
        hourly.groupBy("coin_id")
        .applyInArrow(add_ema_columns, schema)
        .withColumn("trend", trend.otherwise("Neutral"))
    )


def trend_downsample(prices: DataFrame, tolerance_pct: float = 1.0) -> DataFrame:
    """Downsample prices per coin and day to a step series that stays within ``tolerance_pct`` of every price.

    Keeps each day's first and last fact, plus any fact outside the deadband around the last retained price.
    """
    points = prices.selectExpr(*PRICE_POINT_COLUMNS, "date(recorded_at) AS full_date")
    daily_groups = OrderedGroups.by(points, ["coin_id", "full_date"], FACT_ORDER)
    # Tighten the tolerance slightly so the bound holds despite downstream floating-point rounding.
    return apply_deadband(daily_groups, tolerance_pct * (1 - 1e-9)).selectExpr(
        *PRICE_POINT_COLUMNS
    )
