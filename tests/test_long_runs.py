"""Tests for long-running jobs: backfill/stream handoff, restarts, compaction and per-batch cost."""

from __future__ import annotations

import pytest

from tests.support import NOON, append_source_file, frame, make_message, tick, values
from tests.test_loader import SimulatedCrash
from tickstar import jobs
from tickstar.operators.screening import MESSAGE_ORDER, validate_messages
from tickstar.schemas import FACT_TABLE, FACTS_SCHEMA
from tickstar.sources import files
from tickstar.sources.tables import read_table
from tickstar.sources.warehouse import ParquetWarehouse
from tickstar.streaming import load
from tickstar.streaming.runner import CATCH_UP


def numbered(offset: int, day: int = 29) -> dict:
    """Build a message whose volume equals its offset, so it can be identified after loading."""
    return make_message(
        offset, tick(volume=offset, recorded_at=f"2024-03-{day}T12:00:00Z")
    )


def test_alternating_backfill_and_stream_loads_each_fact_exactly_once(spark, tmp_path):
    topic_path = f"{tmp_path}/price_messages.parquet"
    warehouse_dir = str(tmp_path / "warehouse")
    for offsets, job in [
        ([0, 1, 2], "backfill"),
        ([3, 4], "backfill"),
        ([], "load"),
        ([5], "load"),
        ([6], "backfill"),
    ]:
        append_source_file(tmp_path, "price_messages", map(numbered, offsets))
        if job == "load":
            jobs.load(spark, topic_path, warehouse_dir, CATCH_UP).awaitTermination()
        else:
            jobs.backfill(spark, topic_path, warehouse_dir)
        stored_rows = values(
            read_table(spark, warehouse_dir, FACT_TABLE), "fact_id", "volume"
        )
        assert stored_rows == [
            (offset + 1, offset) for offset in range(max(offsets, default=4) + 1)
        ]


def test_date_partition_recovers_from_crash_during_compaction(
    spark, tmp_path, monkeypatch
):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    original_rename = files.rename
    warehouse.append(
        FACT_TABLE, frame(spark, FACTS_SCHEMA, [{"fact_id": 1, "recorded_at": NOON}])
    )

    def rename_and_crash(*args) -> None:
        original_rename(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "rename", rename_and_crash)
        warehouse.compact_own_date("2024-03-29")
    warehouse.create(FACT_TABLE)
    assert values(warehouse.read(FACT_TABLE), "fact_id") == [(1,)]


def test_unordered_facts_are_copied_into_one_file_per_date(spark, tmp_path):
    source, target = (
        ParquetWarehouse(spark, str(tmp_path / name)) for name in ("source", "copy")
    )
    facts_df = frame(
        spark,
        FACTS_SCHEMA,
        [
            {"fact_id": fact_id, "recorded_at": NOON.replace(day=1 + fact_id % 3)}
            for fact_id in range(60)
        ],
    )
    facts_df.repartition(6).write.parquet(f"{source.path}/fact_prices.parquet")
    target.copy_table(FACT_TABLE, source)
    assert len(target.read(FACT_TABLE).inputFiles()) == 3
