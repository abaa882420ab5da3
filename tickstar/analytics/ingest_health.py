"""Health metrics for ingestion, from the quote API to the warehouse writer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.functions.barriers import evaluate_once
from tickstar.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    bucket_start,
    event_time,
    micros_between,
    to_local_time,
)
from tickstar.functions.labels import trading_session
from tickstar.operators.ordered import OrderedGroups, RunningAggregate
from tickstar.operators.quantiles import percentile, rank_values
from tickstar.operators.quotes import parse_responses, quoted_ids
from tickstar.operators.screening import is_too_long
from tickstar.operators.watchlists import watchlist_entries
from tickstar.session import shuffle_partitions
from tickstar.sources.scratch import materialize

_TOO_MANY_REQUESTS = 429


def poll_health(responses: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Count total, failed and rate-limited polls, quotes received and missing requested coins per hour.

    Polls may be skewed toward one watchlist, so the join key is salted and each watchlist is replicated
    across the salt values of its polls.
    """
    salt = F.pmod(
        F.xxhash64("response_id"), F.lit(shuffle_partitions(responses.sparkSession))
    ).alias("salt")
    quoted = quoted_ids().alias("quoted")
    polls = parse_responses(responses).select(
        "watchlist_id", salt, "fetched_at", "http_status", quoted
    )
    requested_coins = watchlists.select(
        "watchlist_id", watchlist_entries().alias("requested")
    )
    salted_watchlists = (
        responses.select("watchlist_id", salt)
        .distinct()
        .join(requested_coins, "watchlist_id")
    )
    return (
        polls.join(salted_watchlists, ["watchlist_id", "salt"], "left")
        .groupBy(bucket_start("fetched_at", HOUR).alias("hour_start"))
        .agg(
            F.expr("count(*) AS response_count"),
            F.expr("count_if(quoted IS NULL) AS failed_count"),
            F.expr(f"count_if(http_status = {_TOO_MANY_REQUESTS}) AS limited_count"),
            F.expr("coalesce(sum(array_size(quoted)), 0) AS quote_count"),
            F.expr(
                "coalesce(sum(array_size(array_except(requested, quoted))), 0) AS missing_count"
            ),
        )
    )


def ingest_latency(batches: DataFrame, late_threshold: timedelta = MINUTE) -> DataFrame:
    """Compute exact percentiles of event-to-load latency, in microseconds, per load hour."""
    latencies = batches.withColumn("event_time", event_time()).select(
        "tick_seq",
        bucket_start("loaded_at", HOUR).alias("hour_start"),
        micros_between("event_time", "loaded_at").alias("micros"),
    )
    return (
        rank_values(OrderedGroups.by(latencies, ["hour_start"], ["micros"]))
        .groupBy("hour_start")
        .agg(
            F.expr("count(*) AS tick_count"),
            F.expr("count(micros) AS timed_count"),
            F.expr("count_if(micros < 0) AS early_count"),
            F.expr(f"count_if(micros > {late_threshold // MICROSECOND}) AS late_count"),
            *(
                percentile("micros", percent).alias(f"p{percent}_micros")
                for percent in (50, 95, 99)
            ),
            F.expr("max(micros) AS max_micros"),
        )
    )


def load_clock(batches: DataFrame, time_zone: str) -> DataFrame:
    """Return each tick's load and event time in ``time_zone``, flagging ticks where the date or hour differs."""
    local_times = batches.select(
        "tick_seq",
        to_local_time(F.col("loaded_at"), time_zone).alias("load_time"),
        to_local_time(event_time(), time_zone).alias("event_time"),
    )
    return local_times.withColumns(
        {
            "load_session": trading_session(F.hour("load_time")),
            "event_session": trading_session(F.hour("event_time")),
            "is_refiled": F.expr(
                "date(load_time) != date(event_time) OR hour(load_time) != hour(event_time)"
            ),
        }
    )


def coin_name_history(batches: DataFrame, coins: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's symbol and name, flagging versions found in the coin dimension."""
    version_columns = ["coin_id", "symbol", "name"]
    ticks = (
        batches.where(~is_too_long())
        .select(
            *version_columns,
            evaluate_once(event_time()).alias("event_time"),
            "tick_seq",
        )
        .dropna()
    )
    history = OrderedGroups.by(
        materialize(ticks), ["coin_id"], ["event_time", "tick_seq"]
    )
    runs = history.runs(["symbol", "name"]).selectExpr(
        *version_columns, "first_row", "row_count AS tick_count"
    )
    # A coin's name may change on every tick, so its versions need the same skew handling as its ticks.
    versions = history.reordered(
        materialize(runs) if history.is_cut else runs, ["first_row"]
    ).running(
        version_no=RunningAggregate("count", "*"),
        valid_to=RunningAggregate("min", "first_row.event_time", "after"),
    )
    stored_versions = coins.selectExpr(*version_columns, "true AS is_stored").distinct()
    return versions.join(stored_versions, version_columns, "left").selectExpr(
        "coin_id",
        "int(version_no) AS version_no",
        "symbol",
        "name",
        "first_row.event_time AS valid_from",
        "valid_to",
        "tick_count",
        "is_stored IS NOT NULL AS is_stored",
    )
