"""Test parsing of timestamps, messages and responses. The invalid inputs are synthetic."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import NOON, frame, make_message, tick, values
from tickstar.functions import clock
from tickstar.operators import messages, quotes, screening, watchlists
from tickstar.schemas import (
    DOUBLE,
    LONG,
    MESSAGES_SCHEMA,
    RESPONSES_SCHEMA,
    STRING,
    TICK_FIELDS,
    build_schema,
)

TIMESTAMP_CASES = {
    "2024-03-10T02:30:00+00:00": datetime(2024, 3, 10, 2, 30),
    "2024-03-10T02:30:00.5Z": datetime(2024, 3, 10, 2, 30, 0, 500000),
    "2024-03-01T03:00:00.000001+05:30": datetime(2024, 2, 29, 21, 30, 0, 1),
    "1969-12-31T20:00:00-03:00": datetime(1969, 12, 31, 23),
    "2023-02-29T00:00:00+00:00": None,
    "2024-03-10T24:00:00Z": None,
    "2024-03-10T02:30:60+00:00": None,
    "2024-03-10T02:30:00.1234567Z": None,
    "2024-03-10T02:30:00.+00:00": None,
    "2024-03-10T02:30:00+0000": None,
    "2024-03-10T02:30:00": None,
    "2024-03-10 02:30:00Z": None,
    "2024-3-10T02:30:00Z": None,
    " 2024-03-10T02:30:00Z": None,
    "2024-03-10T02:30:00Z\n": None,
    "": None,
}

# Maps each payload to its expected (coin_id, current_price, market_cap, is_damaged).
VALUES = {
    '{"coin_id": "a", "current_price": 5, "market_cap": -3}': ("a", 5.0, -3, False),
    ' {\n"coin_id"\t: "\\u0061", "extra": {"market_cap": 1}} ': (
        "a",
        None,
        None,
        False,
    ),
    '{"coin_id": 7, "Current_Price": 5}': ("7", None, None, False),
    '{"coin_id": "a", "coin_id": "b", "market_cap": 1, "market_cap": null}': (
        "b",
        None,
        None,
        False,
    ),
    '{"coin_id": "a", "current_price": -Infinity}': ("a", -math.inf, None, False),
    '{"coin_id": "NaN", "current_price": "NaN", "market_cap": 2}': (
        "NaN",
        None,
        2,
        True,
    ),
    '{"coin_id": "a", "current_price": "5.5", "market_cap": 2}': ("a", None, 2, True),
    '{"current_price": {"inr": [5]}, "coin_id": "a"}': ("a", None, None, True),
    '{"coin_id": "a", "current_price": 5, "current_price": true}': (
        "a",
        None,
        None,
        True,
    ),
    '{"coin_id": "a", "current_price": "", "current_price": 5}': (
        "a",
        5.0,
        None,
        False,
    ),
    '{"coin_id": "a", "market_cap": 1.0, "current_price": 1e2}': (
        "a",
        100.0,
        None,
        True,
    ),
    '{"coin_id": "a", "market_cap": 9223372036854775808}': ("a", None, None, True),
    '{"coin_id": "a", "market_cap": 9223372036854775807}': (
        "a",
        None,
        2**63 - 1,
        False,
    ),
    json.dumps({"note": 'é"\\' * 6000, "coin_id": "a", "market_cap": "1"}): (
        "a",
        None,
        None,
        True,
    ),
    "{}": (None, None, None, False),
}
MALFORMED = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        "text",
        '"text"',
        '[{"coin_id": "a"}]',
        "{'coin_id': 'a'}",
    ),
    *(
        '{"coin_id": "a"',
        '{"coin_id": "a", "volume":',
        '{"coin_id": "a",}',
        '{"coin_id": "a"} x',
        '{"coin_id": "a"}}',
    ),
    *(
        '{"coin_id": "a"}, {"coin_id": "b"}',
        '{"coin_id": "a"}, "volume": 1',
        '{"coin_id": "a"}]',
    ),
    *(
        '{"coin_id": "a"}],"x":[1',
        '{"coin_id": "a"}],"is_closed":true} junk',
        '{"coin_id": "a"},{}],"x":[{}',
    ),
    *(
        '{"coin_id": "a"},null]}',
        '{"coin_id": 1.5, 2: 3}',
        '{"coin_id": 1.5, "volume": 01}',
    ),
    *(
        '{"coin_id": "a"}{"coin_id": "b"}',
        '{"coin_id": "a", "volume": oops, "name": "b"}',
        b'{"coin_id": "\xff"}',
    ),
]

TICKS = st.fixed_dictionaries(
    {
        name: {
            STRING: st.text(max_size=8),
            LONG: st.integers(-(2**63), 2**63 - 1),
            DOUBLE: st.floats(allow_nan=False, allow_infinity=False),
        }[data_type]
        | (st.nothing() if name == "coin_id" else st.none())
        for name, data_type in TICK_FIELDS.items()
    }
)


def create_messages_df(spark, payloads):
    return frame(
        spark,
        MESSAGES_SCHEMA,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def test_event_time_requires_valid_timestamp_with_offset(spark):
    timestamps_df = frame(
        spark, "recorded_at string", [(timestamp,) for timestamp in TIMESTAMP_CASES]
    )
    assert (
        dict(timestamps_df.select("recorded_at", clock.event_time()).collect())
        == TIMESTAMP_CASES
    )


def test_timestamp_formatting_and_bucketing_are_timezone_independent(spark):
    df = frame(
        spark,
        "at timestamp_ntz",
        [(datetime(2024, 3, 10, 2, 30, 0, 120000),), (NOON,), (None,)],
    )
    result_df = df.select(
        clock.format_iso_timestamp("at"),
        clock.format_timestamp_seconds("at"),
        clock.bucket_start("at", clock.HOUR),
    )
    assert values(result_df.toDF("iso", "second", "hour")) == [
        (None, None, None),
        (
            "2024-03-10T02:30:00.120000+00:00",
            "2024-03-10 02:30:00",
            datetime(2024, 3, 10, 2),
        ),
        ("2024-03-29T12:00:00.000000+00:00", "2024-03-29 12:00:00", NOON),
    ]


def test_to_local_time_supports_offsets_and_region_ids(spark):
    zones = {
        "UTC": (12, 0),
        "+05:30": (17, 30),
        "-00:30": (11, 30),
        "Europe/Berlin": (13, 0),
    }
    local_df = frame(spark, "at timestamp_ntz", [(NOON,)]).select(
        *(clock.to_local_time(F.col("at"), zone) for zone in zones)
    )
    assert [(time.hour, time.minute) for time in local_df.first()] == list(
        zones.values()
    )


def test_type_mismatch_nulls_only_affected_measure(spark):
    decoded_df = messages.decode_ticks(create_messages_df(spark, VALUES))
    actual = values(
        decoded_df, "msg_offset", "coin_id", "current_price", "market_cap", "is_damaged"
    )
    assert dict(zip(VALUES, (row[1:] for row in actual))) == VALUES


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    literals = ["1.50", "1e3", "12345678.9", "-0", "1E999", "true"]
    payloads = [
        json.dumps(tick(symbol="?", name="1.0E3")).replace('"?"', literal)
        for literal in literals
    ]
    validated_df = screening.validate_messages(create_messages_df(spark, payloads))
    expected = [
        (offset, literal, "1.0E3", None) for offset, literal in enumerate(literals)
    ]
    assert (
        values(validated_df, "msg_offset", "symbol", "name", "reject_reason")
        == expected
    )


def test_amounts_must_be_numeric_and_truncate_exactly_toward_zero(spark):
    amounts = {
        "4.99999999999999999999": 4,
        "-7.9": -7,
        "-0.5": 0,
        "9223372036854775807.9": 2**63 - 1,
        "9223372036854775808": None,
        "9.223372036854775807E+18": 2**63 - 1,
        "-1999e-3": -1,
        "0.0012e4": 12,
        "5e-999999999999": 0,
        "0e999999999999": 0,
        "1e999999999999": None,
        '"12"': None,
    }
    bodies = [
        f'[{{"id": 1.50, "name": ["a", 2.0], "market\\u005fcap": {amount}}}]'
        for amount in amounts
    ]
    injections = ['[{"id":"a"}]],"x":[1', '[{"id":"a"}],[{}]],"x":[[]']
    responses_df = frame(
        spark,
        RESPONSES_SCHEMA,
        [(i, 1, NOON, 200, body) for i, body in enumerate(bodies + injections)],
    )
    expected = [
        (i, "1.50", '["a",2.0]', amount) for i, amount in enumerate(amounts.values())
    ]
    assert (
        values(
            quotes.extract_ticks(responses_df),
            "response_id",
            "coin_id",
            "name",
            "market_cap",
        )
        == expected
    )


@pytest.mark.parametrize(
    "fields", [list(TICK_FIELDS), ["coin_id"]], ids=["all fields", "one field"]
)
def test_malformed_payload_decodes_to_all_nulls(spark, fields):
    decoded_df = messages.decode_ticks(create_messages_df(spark, MALFORMED), fields)
    expected = [
        (offset, True, True, *[None] * len(fields)) for offset in range(len(MALFORMED))
    ]
    assert (
        values(decoded_df, "msg_offset", "is_malformed", "is_damaged", *fields)
        == expected
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(ticks=st.lists(TICKS, min_size=15, max_size=30))
def test_encode_decode_round_trip(spark, ticks):
    input_df = frame(
        spark,
        build_schema(no=LONG, **TICK_FIELDS),
        [{"no": i, **row} for i, row in enumerate(ticks)],
    )
    decoded_df = messages.decode_ticks(
        messages.encode_ticks(input_df).select("no", "msg_key", "msg_value")
    )
    assert values(decoded_df, "no", "string(msg_key)", *TICK_FIELDS) == values(
        input_df, "no", "coin_id", *TICK_FIELDS
    )


def test_rejected_message_gets_first_matching_reason(spark):
    cases = [
        (tick(), None),
        (tick(coin_id="", symbol=None, volume=1.5, name="🌕" * 100), None),
        ("not json", "malformed_json"),
        (tick(coin_id=None, volume="1"), "malformed_json"),
        (tick(coin_id=None, symbol="x" * 11), "missing_coin_id"),
        (tick(symbol="x" * 10 + " ", current_price=math.nan), "too_long"),
        (tick(price_change_7d=math.inf, recorded_at=None), "non_finite"),
        (tick(recorded_at="pending"), "bad_timestamp"),
    ]
    messages_df = create_messages_df(spark, [payload for payload, _ in cases])
    actual = values(
        screening.validate_messages(messages_df),
        "msg_offset",
        "reject_reason",
        "msg_value IS NOT NULL",
    )
    assert actual == [
        (offset, reason, reason is not None) for offset, (_, reason) in enumerate(cases)
    ]
    assert (
        screening.rejected(
            screening.validate_messages(messages_df, clock="load")
        ).count()
        == 5
    )


def test_extracts_ticks_from_quotes(spark):
    body = """[
        {"id": "a", "market_cap": 9007199254740993.9, "total_volume": -7.9, "current_price": 1e999},
        {"id": null, "market_cap" : "12", "total_volume": 1e19, "current_price": "5", "roi": {"id": "x"}},
        {"market_cap": [1], "total_volume": 2.5e3, "current_price": 5, "id": "a"},
        {}
    ]"""
    response = {"response_id": 1, "fetched_at": NOON, "http_status": 200, "body": body}
    ticks_df = quotes.extract_ticks(
        frame(spark, RESPONSES_SCHEMA, [response, response])
    )
    assert values(
        ticks_df, "quote_no", "coin_id", "market_cap", "volume", "current_price"
    ) == [
        (1, "a", 9007199254740993, -7, None),
        (2, None, None, None, None),
        (3, "a", None, 2500, 5.0),
        (4, None, None, None, None),
    ]
    assert values(
        quotes.market_cap_page(ticks_df, page=2, page_size=2), "cap_rank", "quote_no"
    ) == [(3, 2), (4, 4)]


def test_unusable_responses_are_quarantined_with_reason(spark):
    valid = json.dumps([{"id": "a"}])
    bad_bodies = [
        None,
        "",
        '{"id": "a"}',
        "[{}, 1]",
        "[{}, []]",
        "[{}, null]",
        valid[:-1],
        f"{valid},",
        '[{"id": x}]',
    ]
    cases = [
        (None, None, "no_answer"),
        (429, valid, "http_error"),
        *((200, body, "bad_body") for body in bad_bodies),
    ]
    rows = [
        (i, 1, NOON, status, body)
        for i, (status, body, _) in enumerate([*cases, (200, " [ ] ", None)])
    ]
    normalized_df = quotes.normalize_quotes(
        quotes.parse_responses(frame(spark, RESPONSES_SCHEMA, rows))
    )
    actual = values(
        normalized_df, "response_id", "http_status", "body", "unusable_reason"
    )
    assert actual == [(i, *case) for i, case in enumerate(cases)]


def test_watchlists_match_ids_exactly(spark):
    ticks_df = frame(
        spark,
        "coin_id string",
        [("a",), ("a",), ("A",), ("a ",), ("b",), ("",), (None,)],
    )
    assert values(watchlists.filter_by_watchlist(ticks_df, " b, a,,a")) == [
        ("a",),
        ("a",),
        ("b",),
    ]
    assert values(watchlists.filter_by_watchlist(ticks_df, "")) == []
