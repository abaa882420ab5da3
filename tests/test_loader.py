"""Tests for star schema loading: keys, attributes, replays and crash recovery at each load step."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import pytest
from pyspark.sql import DataFrame
from tests.support import NOON, frame, make_message, tick, values, write_rows
from tickstar.analytics.warehouse_health import integrity_audit
from tickstar.operators.screening import MESSAGE_ORDER, validate_messages
from tickstar.plans import maintenance
from tickstar.schemas import FACT_TABLE, MESSAGES_SCHEMA, STAR_TABLES
from tickstar.sources.archive import write_archive
from tickstar.sources.tables import read_table
from tickstar.sources.warehouse import ParquetWarehouse, Warehouse

# Each tick's batch, coin, symbol and timestamp, followed by its expected coin, date, time and market keys.
TICKS = [
    (0, "bitcoin", "btc", "2024-03-29T11:59:58+00:00", (1, 1, 1, 1)),
    (0, "solana", "sol", "2024-03-29T11:59:59.600000+00:00", (2, 1, 1, 2)),
    (0, "ethereum", None, "2024-03-29T12:00:00+00:00", (3, 1, 2, 3)),
    (0, "bitcoin", "xbt", "2024-03-30T17:59:59+00:00", (1, 2, 3, 1)),
    (2, "cardano", "ada", "2024-03-31T18:00:00+00:00", (4, 3, 4, 4)),
    (2, "dogecoin", "doge", "2024-03-31T23:59:59.600000+00:00", (5, 3, 5, 4)),
    (2, "bitcoin", "xbt", "2024-04-01T00:00:00+00:00", (1, 4, 6, 1)),
    (2, "ethereum", "eth", "2024-04-01T00:00:00+00:00", (3, 4, 6, 3)),
    (2, "bitcoin", "btc", "2024-04-01T11:30:00+00:00", (1, 4, 1, 1)),
]
EXPECTED_KEYS = [(fact_id, *keys) for fact_id, (*_, keys) in enumerate(TICKS, 1)]


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@dataclass
class CrashingWarehouse:
    """Warehouse wrapper that crashes on an append to ``table`` after writing the rows matching ``stored``."""

    warehouse: Warehouse
    table: str
    stored: str

    def __getattr__(self, name: str):
        return getattr(self.warehouse, name)

    def append(self, name: str, df: DataFrame) -> None:
        if name != self.table:
            return self.warehouse.append(name, df)
        self.warehouse.append(name, df.where(self.stored))
        raise SimulatedCrash


def read_fact_keys(warehouse: Warehouse) -> list[tuple]:
    return values(
        warehouse.read(FACT_TABLE),
        "fact_id",
        "coin_key",
        "date_key",
        "time_key",
        "market_key",
    )


def test_audit_counts_duplicate_and_null_primary_keys(spark):
    fact_ids = [0, 0, 0, 1, 63, 63, 64, -1, -1, -65, 2**40, None]
    rows_by_table = {
        FACT_TABLE: [{"fact_id": fact_id, "coin_key": 1} for fact_id in fact_ids],
        "dim_coin": [(1,), (1,), (None,), (2,)],
    }
    audit_df = integrity_audit(
        {
            name: frame(spark, schema, rows_by_table.get(name, []))
            for name, schema in STAR_TABLES.items()
        }
    )
    assert values(audit_df.where("violations > 0")) == [
        ("dim_coin", "coin_key", "primary_key", 4, 1, 3),
        (FACT_TABLE, "fact_id", "primary_key", 12, 1, 8),
    ]


def test_restatement_overwrites_date_partitions_without_reusing_orphaned_keys(
    spark, tmp_path
):
    export_dir = tmp_path / "exported"
    warehouse_dir = str(tmp_path / "warehouse")
    archive_dir = str(tmp_path / "archive")
    timestamps = [NOON.replace(day=day) for day in (28, 29)]
    for name in STAR_TABLES:
        write_rows(export_dir, name, [])
    facts = [
        {"fact_id": fact_id, "coin_key": 6, "recorded_at": timestamp}
        for fact_id, timestamp in enumerate([*timestamps, None], 1)
    ]
    write_rows(export_dir, FACT_TABLE, facts)
    maintenance.import_warehouse(
        ParquetWarehouse(spark, str(export_dir)), warehouse_dir
    )
    write_archive(
        frame(
            spark,
            MESSAGES_SCHEMA,
            [make_message(0, tick()), make_message(1, tick()), make_message(2, "junk")],
        ),
        archive_dir,
    )

    for _ in range(2):
        assert maintenance.restate_from_archive(spark, archive_dir, warehouse_dir) == [
            "2024-03-29"
        ]
        stored_rows = values(
            read_table(spark, warehouse_dir, FACT_TABLE),
            "fact_id",
            "coin_key",
            "recorded_at",
        )
        assert stored_rows == [
            (1, 6, timestamps[0]),
            (3, 6, None),
            (4, 7, timestamps[1]),
            (5, 7, timestamps[1]),
        ]
        assert values(
            spark.read.parquet(f"{warehouse_dir}/rejects/restatement"), "msg_offset"
        ) == [(2,)]
