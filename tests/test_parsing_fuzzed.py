"""Fuzz Spark parsing against Python's ``json`` and ``datetime`` with thousands of mutated synthetic inputs."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from random import Random
from typing import Any

from tests.support import NOON, frame, make_message, tick, values
from tickstar.functions.clock import event_time
from tickstar.operators.messages import decode_ticks
from tickstar.operators.quotes import parse_responses, extract_ticks
from tickstar.schemas import (
    DOUBLE_MEASURES,
    MEASURES,
    MESSAGES_SCHEMA,
    RESPONSES_SCHEMA,
)

JSON_FRAGMENTS = [
    *'{}[]":,\\ \n.-+e0',
    "null",
    "true",
    "NaN",
    "-Infinity",
    '"5"',
    "1.0",
    "[]",
    "{}",
    ',"volume":1',
    "é",
]
JSON_FRAGMENTS += ['],"x":[1', "]}", ",{}]", "1.50", "1e3", ',"symbol":12345678.9']
TEXT_FIELDS = ("coin_id", "symbol", "name", "recorded_at")


def mutate_text(text: str, fragments: list[str], count: int) -> list[str]:
    """Return ``count`` variants of ``text``, each with up to three tokens removed, inserted or replaced."""
    rng, variants = Random(11), []
    for _ in range(count):
        tokens = (
            re.findall(r'"\w+"|[\d.]+|.', text) if rng.random() < 0.7 else list(text)
        )
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            position = rng.randrange(len(tokens) + 1)
            tokens[position : position + rng.randrange(2)] = rng.choices(
                fragments, k=rng.choice([0, 1, 1])
            )
        variants.append("".join(tokens))
    return variants


def parsed(text: str, **options: Any) -> Any:
    try:
        return json.loads(text, **options)
    except ValueError:
        return None


def is_bigint(value: Any) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def test_message_decoding_matches_python_json(spark):
    texts = mutate_text(
        json.dumps(tick(extra={"volume": [1, "x"]})), JSON_FRAGMENTS, 6000
    )
    decoded_df = decode_ticks(
        frame(
            spark,
            MESSAGES_SCHEMA,
            [make_message(offset, text) for offset, text in enumerate(texts)],
        )
    )
    for offset, is_malformed, is_damaged, *measures in values(
        decoded_df, "msg_offset", "is_malformed", "is_damaged", *MEASURES
    ):
        document = parsed(texts[offset])
        fields = document if isinstance(document, dict) else {}
        expected = {
            name: float(value) if name in DOUBLE_MEASURES else value
            for name, value in fields.items()
            if (
                type(value) in (int, float)
                if name in DOUBLE_MEASURES
                else is_bigint(value)
            )
        }
        has_invalid_measure = any(
            fields.get(name) is not None and name not in expected for name in MEASURES
        )
        assert is_malformed == (document is not fields), texts[offset]
        assert is_damaged == (is_malformed or has_invalid_measure), texts[offset]
        assert repr(measures) == repr([expected.get(name) for name in MEASURES]), texts[
            offset
        ]

    for offset, *actual in values(decoded_df, "msg_offset", *TEXT_FIELDS):
        document = parsed(texts[offset], parse_float=str, parse_int=str)
        for name, text in zip(TEXT_FIELDS, actual):
            literal = document.get(name) if isinstance(document, dict) else None
            assert (
                text == literal if isinstance(literal, str | None) else text is not None
            ), texts[offset]


def test_response_parsing_matches_python_json(spark):
    quote = {
        "id": "a",
        "current_price": 1.5,
        "roi": {"market_cap": 9},
        "market_cap": 20.5,
        "total_volume": 30,
    }
    texts = mutate_text(json.dumps([quote, quote]), JSON_FRAGMENTS, 6000)
    responses_df = frame(
        spark,
        RESPONSES_SCHEMA,
        [(i, 1, NOON, 200, text) for i, text in enumerate(texts)],
    )
    documents = {
        i: parsed(text, parse_float=Decimal, parse_int=Decimal)
        for i, text in enumerate(texts)
    }
    usable = {
        i: quotes
        for i, quotes in documents.items()
        if isinstance(quotes, list) and all(isinstance(item, dict) for item in quotes)
    }
    parsed_ids = {
        i
        for (i,) in values(
            parse_responses(responses_df).where("quotes IS NOT NULL"), "response_id"
        )
    }
    assert [texts[i] for i in parsed_ids ^ set(usable)] == []

    ticks = values(
        extract_ticks(responses_df),
        "response_id",
        "quote_no",
        "current_price",
        "market_cap",
        "volume",
    )
    assert len(ticks) == sum(map(len, usable.values()))
    for i, quote_no, *measures in ticks:
        numbers = {
            name: value
            for name, value in usable[i][quote_no - 1].items()
            if isinstance(value, Decimal)
        }
        prices = {
            name: float(value)
            for name, value in numbers.items()
            if math.isfinite(value)
        }
        amounts = {
            name: int(value) for name, value in numbers.items() if is_bigint(int(value))
        }
        expected = [
            prices.get("current_price"),
            amounts.get("market_cap"),
            amounts.get("total_volume"),
        ]
        assert measures == expected, texts[i]


def test_timestamp_parsing_matches_python_datetime(spark):
    def parse_timestamp(text: str) -> datetime | None:
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)", text
        ):
            return None
        try:
            timestamp = datetime.strptime(
                text, "%Y-%m-%dT%H:%M:%S.%f%z" if "." in text else "%Y-%m-%dT%H:%M:%S%z"
            )
        except ValueError:
            return None
        is_valid_offset = abs(timestamp.utcoffset()) <= timedelta(hours=18)
        return (
            timestamp.astimezone(timezone.utc).replace(tzinfo=None)
            if is_valid_offset
            else None
        )

    seed_inputs = [
        "2024-02-29T23:59:59.123456+00:00",
        "2024-03-10T02:30:00-05:30",
        "1999-12-31T20:00:50.5Z",
    ]
    texts = {
        text
        for seed_input in seed_inputs
        for text in mutate_text(seed_input, list("0123469-+:.TZ "), 2000)
    }
    parsed_df = frame(spark, "recorded_at string", [(text,) for text in texts]).select(
        "recorded_at", event_time()
    )
    assert [
        (text, timestamp)
        for text, timestamp in parsed_df.collect()
        if timestamp != parse_timestamp(text)
    ] == []
