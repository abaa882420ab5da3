"""Tests that streaming results are unaffected by batch boundaries, restarts and batch replays."""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from tests.support import (
    NOON,
    append_source_file,
    make_message,
    read_rows,
    tick,
    values,
    write_rows,
)
from tickstar.analytics.warehouse_health import integrity_audit
from tickstar.operators.dimensions import DIMENSIONS
from tickstar.sources.tables import read_table, open_file_topic
from tickstar.streaming import alerts, load, monitors, readers
from tickstar.streaming.runner import CATCH_UP

# Columns whose values depend on micro-batch boundaries.
BATCH_DEPENDENT_COLUMNS = {
    "stream_load": ["fact_id", *(dimension.key for dimension in DIMENSIONS)],
    "publish_ticks": ["partition_no", "msg_offset"],
}


def delete_last_commit(work_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after the write, so that Spark replays the batch."""
    last_commit = max(
        work_dir.glob("progress/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def copy_dimensions(source_dir: str, target_dir: Path) -> None:
    for dimension in DIMENSIONS:
        write_rows(target_dir, dimension.table, read_rows(source_dir, dimension.table))


def test_alert_stream_fails_on_out_of_order_tick(spark, tmp_path):
    append_source_file(
        tmp_path,
        "price_messages",
        [
            make_message(2, tick(current_price=120)),
            make_message(3, tick(current_price=121)),
        ],
    )
    alerts.stream_price_alerts(spark, str(tmp_path), str(tmp_path))
    append_source_file(
        tmp_path,
        "price_messages",
        [make_message(0, tick(current_price=100, recorded_at="2024-03-29T11:00:00Z"))],
    )
    with pytest.raises(StreamingQueryException, match="out of order"):
        alerts.stream_price_alerts(spark, str(tmp_path), str(tmp_path))
    assert alerts.alert_log(spark, str(tmp_path)).read().isEmpty()


def test_tail_skips_initial_backlog_then_resumes_from_checkpoint(spark, tmp_path):
    for offsets in ([0, 1], [2], [3, 5]):
        append_source_file(
            tmp_path,
            "price_messages",
            [make_message(offset, tick()) for offset in offsets],
        )
        readers.start_tail(
            open_file_topic(spark, str(tmp_path)), str(tmp_path), CATCH_UP
        ).awaitTermination()
    assert values(spark.read.parquet(str(tmp_path / "delivered")), "msg_offset") == [
        (2,),
        (3,),
        (5,),
    ]


def test_late_tick_merges_two_uptime_sessions(spark, tmp_path):
    def process_ticks_at(*minutes):
        timestamps = [
            f"{(NOON + timedelta(minutes=minute)).isoformat()}Z" for minute in minutes
        ]
        append_source_file(
            tmp_path,
            "price_messages",
            [
                make_message(offset, tick(recorded_at=ts))
                for offset, ts in zip(minutes, timestamps)
            ],
        )
        sessions = monitors.stream_feed_uptime(spark, str(tmp_path), str(tmp_path))
        return values(sessions, "minute(first_at)", "minute(last_at)", "tick_count")

    assert process_ticks_at(0, 20, 31) == [(0, 0, 1), (20, 20, 1), (31, 31, 1)]
    assert process_ticks_at(10) == [(0, 20, 3), (31, 31, 1)]
