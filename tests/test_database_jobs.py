"""Tests for database migration, database reporting and warehouse key repair."""

from __future__ import annotations

import json

import pytest
from tests.support import NOON, frame, values, write_rows
from tickstar.plans import maintenance
from tickstar.plans.dashboard import dashboard_refresh
from tickstar.schemas import FACT_TABLE, STAR_TABLES
from tickstar.sources.tables import read_table

INVALID_TABLES = {
    "dim_coin": [
        {"coin_key": 1, "coin_id": "solana", "symbol": "x" * 11},
        {"coin_key": 2, "coin_id": "solana", "symbol": "🌕" * 10},
        {"coin_key": 3, "coin_id": "solana"},
        {"coin_key": 4, "coin_id": "solana "},
        {"coin_key": 5},
        {"coin_key": 6},
    ],
    "dim_time": [{"time_key": 7, "hour": 3}, {"time_key": 9, "hour": 3}],
    FACT_TABLE: [
        {
            "fact_id": 1,
            "coin_key": 2,
            "time_key": 9,
            "recorded_at": NOON.replace(microsecond=1),
        },
        {"fact_id": 2, "coin_key": 3, "recorded_at": NOON.replace(day=28, minute=5)},
        {"fact_id": 3, "coin_key": 8, "market_key": 8},
    ],
}


@pytest.fixture
def flawed_dir(tmp_path) -> str:
    for name in STAR_TABLES:
        write_rows(tmp_path / "flawed", name, INVALID_TABLES.get(name, []))
    return str(tmp_path / "flawed")


def test_repair_deduplicates_and_adds_dimension_members_idempotently(
    spark, flawed_dir, tmp_path
):
    repaired_df = maintenance.warehouse_repair(spark, flawed_dir, f"{tmp_path}/once")
    key_columns = ["fact_id", "coin_key", "date_key", "time_key", "market_key"]
    assert values(repaired_df, *key_columns) == [
        (1, 1, 2, 7, 1),
        (2, 1, 1, 10, 1),
        (3, None, None, None, None),
    ]
    dim_time_rows = values(read_table(spark, f"{tmp_path}/once", "dim_time"))
    assert dim_time_rows == [
        (7, None, 3, None, None, None),
        (10, "12:05:00", 12, 5, "PM", "Europe Session"),
    ]
    original_keys = [
        tuple(map(fact.get, key_columns)) for fact in INVALID_TABLES[FACT_TABLE]
    ]
    assert (
        values(spark.read.parquet(f"{tmp_path}/once/changed_keys.parquet"))
        == original_keys
    )
    assert (
        maintenance.warehouse_repair(spark, f"{tmp_path}/once")
        .where("is_changed")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="in place"):
        maintenance.warehouse_repair(spark, flawed_dir, f"{flawed_dir}/")
