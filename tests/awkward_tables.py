"""Small input tables covering the edge cases their schemas allow. All data, including corrupt records, is synthetic.

The data is skewed: one coin accounts for a third of the rows, and many of those share a timestamp and price. The
date range spans a leap day and the spring DST gap in the test session's time zone.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

from tests.support import make_message, write_rows
from tickstar.operators.quotes import QUOTE_FIELDS

_START = datetime(2024, 2, 17)
_DAYS = 24
_DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
_SUBSCRIBED_AT = datetime(2025, 1, 29)

# The second "bitcoin" duplicates an id under another surrogate key; the null id yields a row with only a key.
_STORED_COINS = [
    "bitcoin",
    "ethereum",
    "Bitcoin",
    "bitcoin ",
    "",
    "émile",
    "月亮",
    "🌕",
    "ｚ",
    "bitcoin",
    None,
]
_COINS = [*_STORED_COINS, "solana", "newcomer", "x" * 50, "x" * 51]
_NON_FINITE = [math.nan, math.inf, -math.inf]
_BAD_TIMES = [
    None,
    "",
    "pending",
    "2024-02-30T10:00:00Z",
    "2024-03-01 10:00:00+00:00",
    "2024-03-01T10:00:00",
]
_BAD_VALUES = [
    None,
    b"",
    b"null",
    b"[]",
    b"{}",
    b"plain text",
    b'{"coin_id": "bitc',
    b"\xff\xfe",
    b'{"volume": "7"}',
]
_BAD_BODIES = [
    None,
    "",
    "[]",
    "null",
    "{}",
    "[1]",
    "[null]",
    '[{"id": "bitc',
    '[{"id": "bitcoin"}] and more',
    "<html>",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Generate all ten edge-case tables and write them to ``output_dir``."""
    rng = Random(seed)
    tables = {
        **_dimensions(),
        "fact_prices": _facts(rng),
        "price_messages": _messages(rng),
        "tick_batches": _batches(rng),
        "quote_responses": _responses(rng),
        "watchlists": _watchlists(),
        "consumer_commits": _commits(rng),
    }
    for name, rows in tables.items():
        if name != "price_messages":
            rng.shuffle(rows)
        write_rows(output_dir, name, rows)


def _maybe_edge_case(
    rng: Random, default: Any, *edge_cases: Any, chance: float = 0.04
) -> Any:
    return rng.choice(edge_cases) if rng.random() < chance else default


def _dimensions() -> dict[str, list[dict]]:
    coins = [
        {
            "coin_key": 2 * i + 1,
            "coin_id": coin,
            "symbol": coin and coin[:3],
            "name": coin and f"{coin} {i % 9}",
        }
        for i, coin in enumerate(_STORED_COINS)
    ]
    days = [(_START + timedelta(days=i)).date() for i in [*range(_DAYS), 3]]
    dates = [
        {
            "date_key": i + 1,
            "full_date": day,
            "year": day.year,
            "quarter": 1,
            "month": day.month if i != 5 else None,
        }
        | {"is_weekend": day.weekday() > 4 if i != 6 else None}
        for i, day in enumerate(days)
    ]
    sessions = (
        ["Asia Session"] * 12 + ["Europe Session"] * 6 + ["US Session"] * 5 + [None]
    )
    hours = [
        {"time_key": i + 1, "hour": hour, "trading_session": sessions[hour]}
        for i, hour in enumerate([*range(24), 2])
        if hour != 4
    ]
    categories = [(1, "Large Cap"), (99, "Mid Cap"), (99, "Mid Cap"), (None, None)]
    markets = [
        {
            "market_key": i + 1,
            "market_cap_rank": rank,
            "market_cap_category": label,
            "trend": "Bullish",
        }
        for i, (rank, label) in enumerate(categories)
    ]
    return {
        "dim_coin": coins,
        "dim_date": [*dates, {"date_key": 40}],
        "dim_time": hours,
        "dim_market": markets,
    }


def _measures(rng: Random, price: float) -> dict[str, Any]:
    return {
        "current_price": _maybe_edge_case(
            rng, price, None, 0.0, -1.0, 50 * price, price / 50
        ),
        "market_cap": _maybe_edge_case(rng, rng.randrange(1, 4) * 2**61, None, 0),
        "volume": _maybe_edge_case(rng, rng.randrange(2**63), None, 0),
        "price_change_1h": _maybe_edge_case(rng, rng.randrange(-40, 40) / 16, None),
        "price_change_24h": _maybe_edge_case(
            rng, rng.randrange(-20, 20) / 4, None, 0.0, -0.2, 5000.0
        ),
        "price_change_7d": _maybe_edge_case(rng, rng.uniform(-30, 30), None),
    }


def _facts(rng: Random) -> list[dict]:
    market_factors = [rng.gauss(0, 0.08) for _ in range(_DAYS)]
    facts: list[dict] = []
    for _ in range(1500):
        coin_index = 0 if rng.random() < 0.2 else rng.randrange(len(_STORED_COINS))
        day = rng.choice([i for i in range(_DAYS) if i != 9])
        event_time = _START + timedelta(
            days=day, hours=rng.choice([0, 1, 2, 4, 13, 19, 23])
        )
        event_time += timedelta(
            minutes=5 * rng.randrange(12),
            microseconds=_maybe_edge_case(rng, 0, 1, 999999),
        )
        price_level = math.exp(
            market_factors[day] * (1 - coin_index % 3) + rng.gauss(0, 0.01)
        )
        price = 80.0 if coin_index == 5 else float(f"{price_level:.3}")
        foreign_keys = {
            "coin_key": _maybe_edge_case(rng, 2 * coin_index + 1, None, 500),
            "date_key": _maybe_edge_case(rng, day + 1, None, 25, 40, 500),
            "time_key": _maybe_edge_case(rng, event_time.hour + 1, None, 25, 500),
            "market_key": _maybe_edge_case(rng, rng.randint(1, 4), None, 500),
        }
        facts.append(
            {
                **foreign_keys,
                **_measures(rng, price),
                "recorded_at": _maybe_edge_case(rng, event_time, None),
            }
        )
    hot_key = {
        "coin_key": 1,
        "date_key": 23,
        "time_key": 3,
        "market_key": 1,
        "recorded_at": _DST_GAP_TIME,
    }
    facts += [{**hot_key, **_measures(Random(1), 1.0)}] * 200 + rng.choices(facts, k=60)
    ids = rng.sample(
        [*range(-500, 500), *range(2**33 - 1000, 2**33 + 1000)], len(facts)
    )
    return [{"fact_id": fact_id, **fact} for fact_id, fact in zip(ids, facts)]


def _tick(rng: Random, sent_at: datetime) -> dict[str, Any]:
    coin = "bitcoin" if rng.random() < 0.3 else rng.choice(_COINS)
    utc = sent_at - timedelta(
        seconds=_maybe_edge_case(rng, 2, -30, 61, 600, 100000, chance=0.2)
    )
    local = utc + timedelta(hours=5, minutes=30)
    timestamp = rng.choice(
        [
            f"{utc:%Y-%m-%dT%H:%M:%S.%f}+00:00",
            f"{utc.isoformat()}Z",
            f"{local.isoformat()}+05:30",
        ]
    )
    measures = _measures(rng, float(rng.randrange(95, 108)))
    for name in ("current_price", "price_change_24h"):
        measures[name] = _maybe_edge_case(rng, measures[name], *_NON_FINITE)
    return {
        "coin_id": coin,
        "symbol": _maybe_edge_case(rng, coin and coin[:3], None, "🌕" * 10, "🌕" * 11),
        "name": _maybe_edge_case(
            rng,
            f"{coin} 0",
            None,
            "Renamed",
            'Line\nbreak "quoted" \\',
            "n" * 101,
            chance=0.2,
        ),
        **measures,
        "recorded_at": _maybe_edge_case(rng, timestamp, *_BAD_TIMES),
    }


def _messages(rng: Random) -> list[dict]:
    messages, next_offsets = [], [0, 70, 2**32]
    for i in range(600):
        start = _DST_GAP_TIME if i < 300 else _SUBSCRIBED_AT
        sent_at = start + timedelta(
            minutes=5 * (i % 300 // 6 - 25) + _maybe_edge_case(rng, 0, -20, 20)
        )
        fields = _tick(rng, sent_at)
        key = fields["coin_id"] and fields["coin_id"].encode()
        fields |= _maybe_edge_case(
            rng,
            {},
            {"volume": 1.0},
            {"current_price": "5"},
            {"extra": {"name": 1}},
            {"x": None},
        )
        fields.pop(_maybe_edge_case(rng, "", *fields), None)
        value = _maybe_edge_case(rng, fields, *_BAD_VALUES)
        if messages and rng.random() < 0.15:
            value = rng.choice(messages[:3])["msg_value"]
        partition = _maybe_edge_case(rng, len(key or "") % 3, 0, 1, 2)
        next_offsets[partition] += _maybe_edge_case(rng, 1, 2, 40, chance=0.1)
        key = _maybe_edge_case(rng, key or None, b"", b"wrong")
        messages.append(
            make_message(
                next_offsets[partition],
                value,
                msg_key=key,
                partition_no=partition,
                msg_time=sent_at,
            )
        )
    return messages


def _batches(rng: Random) -> list[dict]:
    ticks = []
    for tick_seq in rng.sample(range(5000), 500):
        batch_id = 12 if rng.random() < 0.35 else rng.randrange(40)
        loaded_at = _DST_GAP_TIME + timedelta(
            hours=2 * (batch_id - 12), microseconds=rng.randrange(3)
        )
        ticks.append(
            {
                "tick_seq": tick_seq,
                "batch_id": batch_id,
                "loaded_at": loaded_at,
                **_tick(rng, loaded_at),
            }
        )
    return [*ticks, {"tick_seq": 5000, "batch_id": 41, "loaded_at": _SUBSCRIBED_AT}]


def _responses(rng: Random) -> list[dict]:
    responses = []
    for response_id in range(60):
        fetched_at = _DST_GAP_TIME + timedelta(
            hours=response_id // 2, microseconds=rng.choice([0, 120000])
        )
        ticks = [
            _tick(rng, fetched_at)
            for _ in range(130 if response_id == 0 else rng.randrange(6))
        ]
        quotes = [
            {
                source: tick[name]
                for name, source in QUOTE_FIELDS.items()
                if tick[name] not in _NON_FINITE
            }
            | _maybe_edge_case(
                rng,
                {},
                {"market_cap": -7.9},
                {"total_volume": "12"},
                {"market_cap": 1e30},
                chance=0.2,
            )
            | _maybe_edge_case(
                rng,
                {},
                {"roi": {"id": "nested"}},
                {"current_price": "5"},
                {"id": 7},
                chance=0.2,
            )
            for tick in ticks
        ]
        body = json.dumps(quotes) if response_id < 50 else _BAD_BODIES[response_id - 50]
        status = {7: None, 8: 429, 9: 500}.get(response_id, 200)
        ids = {"response_id": response_id, "watchlist_id": rng.randrange(7)}
        responses.append(
            {**ids, "fetched_at": fetched_at, "http_status": status, "body": body}
        )
    return responses + [responses[1]] * 30 + rng.choices(responses, k=5)


def _watchlists() -> list[dict]:
    coin_lists = [
        None,
        "",
        " , ,",
        "bitcoin,ethereum,solana",
        " bitcoin , bitcoin,,BITCOIN,Bitcoin",
        "月亮,🌕,unknown",
    ]
    return [
        {"watchlist_id": i, "coin_ids": coin_ids}
        for i, coin_ids in enumerate(coin_lists)
    ]


def _commits(rng: Random) -> list[dict]:
    return [
        {
            "group_name": rng.choice(
                ["audit_reader", "Audit_Reader", "loader", "rare", "rarer"]
            ),
            "partition_no": rng.choice([0, 1, 1, 2, 7]),
            "next_offset": rng.choice([-1, 90, 200, 2**32 + 100, 2**40]),
            "committed_at": _SUBSCRIBED_AT + timedelta(minutes=rng.randrange(3)),
        }
        for _ in range(20)
    ]
