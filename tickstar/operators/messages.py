"""Encode and decode ticks as keyed JSON messages. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.functions.barriers import evaluate_fields_once, evaluate_once
from tickstar.functions.clock import event_time
from tickstar.functions.numbers import any_non_finite
from tickstar.functions.strict_json import (
    TOKEN_MARKER,
    mark_tokens,
    may_be_respelled,
    parse_json,
    extract_single_value,
    to_json_with_nulls,
    token_number,
)
from tickstar.schemas import (
    DOUBLE_MEASURES,
    MEASURES,
    STRING,
    TICK_FIELDS,
    build_schema,
)

NO_KEY = "No Key"
MESSAGE_KEY_SQL = "string(msg_key) AS message_key"
DISPLAY_KEY_SQL = f"if(length(msg_key) > 0, string(msg_key), '{NO_KEY}') AS message_key"

_TOKENS_SCHEMA = build_schema(**{TOKEN_MARKER + name: STRING for name in TICK_FIELDS})


def message_text() -> Column:
    """Return the message value as a string, or null if it is not valid UTF-8."""
    return F.expr("try_validate_utf8(string(msg_value))")


def filter_publishable(ticks: DataFrame) -> DataFrame:
    """Drop ticks with no coin id (the message key) or with NaN or infinite measures, which JSON cannot represent."""
    return ticks.where(F.isnotnull("coin_id") & ~any_non_finite(*DOUBLE_MEASURES))


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Add UTF-8 encoded ``msg_key`` (the coin id) and ``msg_value`` (all ten fields as JSON) to publishable ticks."""
    payload = to_json_with_nulls(F.expr(f"struct({', '.join(TICK_FIELDS)})"))
    return ticks.withColumns(
        {"msg_key": F.expr("binary(coin_id)"), "msg_value": payload.cast("binary")}
    )


def decode_ticks(
    messages: DataFrame, fields: Collection[str] = tuple(TICK_FIELDS)
) -> DataFrame:
    """Add the decoded tick ``fields``, ``is_malformed`` and ``is_damaged`` to every message.

    A payload that is not a JSON object is malformed and decodes to all nulls. A measure with a type mismatch
    becomes null without affecting other fields. Both cases set ``is_damaged``. Unrequested fields are skipped,
    which is faster and means they cannot set the flag.

    Clean payloads are parsed once. The typed parse cannot distinguish type errors from syntax errors or ``"NaN"``
    from ``NaN``, and it reformats numbers in string fields, so the few ambiguous payloads are reparsed as tokens.
    """
    payload = message_text()
    tick_schema = build_schema(**{name: TICK_FIELDS[name] for name in fields})
    double_columns = [f"_tick.{name}" for name in fields if name in DOUBLE_MEASURES]
    needs_reparse = F.isnotnull("_typed.flaw") | any_non_finite(*double_columns)
    for name in (name for name in fields if name not in MEASURES):
        needs_reparse |= may_be_respelled(F.col(f"_tick.{name}"))
    tokens = F.when(needs_reparse, parse_json(mark_tokens(payload), _TOKENS_SCHEMA))

    is_malformed = "_tick IS NULL OR _tokens.flaw IS NOT NULL"
    has_type_mismatch = {name: _type_mismatch_sql(name) for name in fields}
    decoded_fields = evaluate_fields_once(
        *(
            f"if({is_malformed} OR {has_type_mismatch[name]}, NULL, {_field_value_sql(name)}) AS {name}"
            for name in fields
        ),
        f"{is_malformed} AS is_malformed",
        f"({' OR '.join([is_malformed, *has_type_mismatch.values()])}) IS TRUE AS is_damaged",
    )
    return (
        messages.withColumn("_typed", parse_json(payload, tick_schema))
        .selectExpr("*", f"{extract_single_value('_typed', tick_schema)} AS _tick")
        .withColumn("_tokens", tokens)
        .selectExpr("*", f"{extract_single_value('_tokens', _TOKENS_SCHEMA)} AS _token")
        .selectExpr(*messages.columns, decoded_fields)
    )


def decode_timestamped_ticks(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode messages that have a coin id and a valid event time (``recorded_at``), including any extra ``fields``."""
    ticks = decode_ticks(messages, dict.fromkeys(["coin_id", "recorded_at", *fields]))
    return ticks.withColumn("recorded_at", evaluate_once(event_time())).where(
        "coin_id IS NOT NULL AND recorded_at IS NOT NULL"
    )


def decode_priced_ticks(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode timestamped ticks, keeping those with a positive, finite price."""
    return decode_timestamped_ticks(messages, "current_price", *fields).where(
        "current_price > 0 AND current_price < double('inf')"
    )


def audit_messages(messages: DataFrame) -> DataFrame:
    """Return each message's partition, offset, key, coin name and price."""
    audit_fields = ["name", "current_price"]
    return decode_ticks(messages, audit_fields).selectExpr(
        "partition_no", "msg_offset", DISPLAY_KEY_SQL, *audit_fields
    )


def _field_value_sql(field: str) -> str:
    typed_value = f"_tick.{field}"
    return (
        typed_value
        if field in MEASURES
        else f"coalesce({token_number(f'_token.{TOKEN_MARKER}{field}')}, {typed_value})"
    )


def _type_mismatch_sql(field: str) -> str:
    token = f"_token.{TOKEN_MARKER}{field}"
    if field in DOUBLE_MEASURES:
        # Match JSON strings, arrays, objects and booleans by their first character.
        return f"left({token}, 1) IN ('{TOKEN_MARKER}', '[', '{{', 't', 'f')"
    if field in MEASURES:
        return f"({token} IS NOT NULL AND try_cast({token_number(token)} AS BIGINT) IS NULL)"
    return "false"
