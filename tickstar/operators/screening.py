"""Validate ticks for loading into the warehouse and assign the timestamp they are stored under.

Validation drops no rows. It adds ``filed_at`` and a ``reject_reason`` that is null for valid ticks.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.functions.barriers import evaluate_once
from tickstar.functions.clock import event_time, utc_now, to_local_time
from tickstar.functions.numbers import any_non_finite
from tickstar.operators.messages import decode_ticks
from tickstar.schemas import DOUBLE_MEASURES, MEASURES, max_text_length

TEXT_LIMITS = {name: max_text_length(name) for name in ("coin_id", "symbol", "name")}

# Sort orders for assigning ids to facts and surrogate keys to new dimension members.
MESSAGE_ORDER = ("filed_at", "msg_offset", "partition_no")
BATCH_ORDER = ("batch_id", "tick_seq")

Clock = Literal["event", "load"]
_CLOCKS = {"event": event_time, "load": utc_now}


def is_too_long() -> Column:
    """Check whether the coin id, symbol or name exceeds its length limit in the coin dimension."""
    condition = " OR ".join(
        f"length({name}) > {limit}" for name, limit in TEXT_LIMITS.items()
    )
    return F.expr(f"({condition}) IS TRUE")


def validate_batches(batches: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Validate parsed ticks, deriving ``filed_at`` from the writer's ``loaded_at`` timestamp."""
    timestamped_df = batches.withColumn(
        "filed_at", to_local_time(F.col("loaded_at"), timezone)
    )
    return timestamped_df.withColumn("reject_reason", _reject_reason())


def validate_messages(
    messages: DataFrame, clock: Clock = "event", timezone: str = "UTC"
) -> DataFrame:
    """Decode and validate messages, deriving ``filed_at`` from event time or load time according to ``clock``.

    Only rejected messages retain their raw key and value; accepted messages are represented by the decoded tick.
    """
    timestamped_df = decode_ticks(messages).withColumn(
        "filed_at", evaluate_once(to_local_time(_CLOCKS[clock](), timezone))
    )
    reason = F.when(
        F.expr("is_damaged AND coin_id IS NULL"), "malformed_json"
    ).otherwise(_reject_reason())
    raw_columns = [
        f"if(reject_reason IS NULL, NULL, {name}) AS {name}"
        for name in ("msg_key", "msg_value")
    ]
    return timestamped_df.withColumn("reject_reason", reason).selectExpr(
        "topic",
        "partition_no",
        "msg_offset",
        "msg_time",
        *TEXT_LIMITS,
        *MEASURES,
        "filed_at",
        "reject_reason",
        *raw_columns,
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the ticks that passed validation."""
    return validated_df.where("reject_reason IS NULL")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the ticks that failed validation."""
    return validated_df.where("reject_reason IS NOT NULL")


def _reject_reason() -> Column:
    return (
        F.when(F.isnull("coin_id"), "missing_coin_id")
        .when(is_too_long(), "too_long")
        .when(any_non_finite(*DOUBLE_MEASURES), "non_finite")
        .when(F.isnull("filed_at"), "bad_timestamp")
    )
