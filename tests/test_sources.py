"""Tests for batch tables, the raw archive, Kafka record mapping, topics and the shared directory."""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparison import assert_same_rows
from tests.support import NOON, append_source_file, frame, make_message, tick, values
from tickstar.plans.dashboard import dashboard_refresh, star_view
from tickstar.schemas import (
    LONG,
    MESSAGES_SCHEMA,
    STRING,
    TICK_FIELDS,
    TIMESTAMP,
    build_schema,
)
from tickstar.sources import scratch
from tickstar.sources.archive import read_archive, write_archive
from tickstar.sources.batch_tables import BatchLog, KeyedTable
from tickstar.sources.tables import open_file_topic
from tickstar.sources.topic import KafkaTopic, from_kafka, to_kafka

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)


def test_incomplete_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_no in (0, 0, 3):
        log.append(frame(spark, KEY_VALUE_SCHEMA, [("first try", batch_no)]), batch_no)
    Path(log.folder(3), "_SUCCESS").unlink()

    restarted = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert values(restarted.read()) == [("first try", 0)]
    restarted.append(frame(spark, KEY_VALUE_SCHEMA, [("second try", 3)]), 3)
    assert values(restarted.read()) == [("first try", 0), ("second try", 3)]


def test_keyed_table_applies_upserts_and_expires_only_versions_it_wrote(
    spark, tmp_path
):
    changes = [
        ({"b": 2, None: 2}, ["a", "b"]),
        ({"c": 3}, []),
        ({"a": 4}, ["c"]),
        ({}, ["b"]),
    ]
    expected: dict[str | None, int] = {"a": 1, None: 1}
    KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA).upsert(
        frame(spark, KEY_VALUE_SCHEMA, expected.items()), 0
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, versions_kept=2)
    for batch_no, (upserts, replaced_keys) in enumerate(changes, 1):
        table.upsert(
            frame(spark, KEY_VALUE_SCHEMA, upserts.items()),
            batch_no,
            frame(spark, KEY_VALUE_SCHEMA, [(key, 0) for key in replaced_keys]),
        )
        reopened = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA)
        reopened.upsert(frame(spark, KEY_VALUE_SCHEMA, [("replayed", 0)]), batch_no)
        expected = {
            key: value for key, value in expected.items() if key not in replaced_keys
        } | upserts
        assert dict(reopened.read().collect()) == expected
    assert sorted(path.name for path in tmp_path.glob("batch_no=*")) == [
        "batch_no=0",
        "batch_no=3",
        "batch_no=4",
    ]


def test_archive_round_trip_is_lossless(spark, tmp_path):
    messages = [
        make_message(
            0, bytes(range(256)), msg_key=b"", msg_time=NOON.replace(microsecond=1)
        ),
        make_message(1, b"", msg_key=None, msg_time=NOON.replace(day=10, hour=2)),
        make_message(2, None),
    ]
    write_archive(frame(spark, MESSAGES_SCHEMA, messages), str(tmp_path / "archive"))
    write_archive(frame(spark, MESSAGES_SCHEMA, []), str(tmp_path / "archive"))
    assert_same_rows(
        read_archive(spark, str(tmp_path / "archive")).drop("ingest_date"),
        frame(spark, MESSAGES_SCHEMA, messages),
    )
    partition_dirs = sorted(
        path.name for path in (tmp_path / "archive").glob("ingest_date=*")
    )
    assert partition_dirs == ["ingest_date=2024-03-10", "ingest_date=2024-03-29"]


def test_star_view_is_queryable_from_sql(spark, awkward_dir):
    assert (
        star_view(spark, awkward_dir, "prices").count()
        == spark.sql("SELECT count(*) FROM prices").first()[0]
    )


def test_file_topic_rejects_second_producer(spark, tmp_path):
    ticks = frame(
        spark, build_schema(msg_time=TIMESTAMP, **TICK_FIELDS), [tick(msg_time=NOON)]
    )
    for batch_no in (0, 1, 1):
        open_file_topic(spark, str(tmp_path / "ours")).publish(
            ticks, ["msg_time"], batch_no
        )
    assert values(
        open_file_topic(spark, str(tmp_path / "ours")).read(), "msg_offset"
    ) == [(0,), (1,)]

    append_source_file(tmp_path / "theirs", "price_messages", [make_message(0, tick())])
    for topic_dir in ("ours", "theirs"):
        with pytest.raises(ValueError, match="another producer"):
            open_file_topic(spark, str(tmp_path / topic_dir)).publish(
                ticks, ["msg_time"], 0
            )


def test_kafka_reads_start_at_given_offsets(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", options={"minPartitions": "64"})
    assert topic.read_options()["startingOffsets"] == "earliest"
    options = topic.read_options({1: 70})
    assert json.loads(options.pop("startingOffsets")) == {
        "crypto_prices": {"0": -2, "1": 70, "2": -2}
    }
    assert options == {
        "kafka.bootstrap.servers": topic.servers,
        "subscribe": "crypto_prices",
        "minPartitions": "64",
    }
    assert [
        topic.stream_options(offsets)["startingOffsets"] for offsets in (None, {})
    ] == ["latest", "earliest"]
    assert topic.stream_options({1: 70}) == topic.read_options({1: 70})


def test_ticks_round_trip_through_kafka_records(spark):
    ticks = [
        {"no": 2, **tick(volume=2)},
        {"no": 1, **tick(volume=None)},
        {"no": 0, **tick(coin_id=None)},
    ]
    records = to_kafka(
        frame(spark, build_schema(no=LONG, **TICK_FIELDS), ticks), ["no"]
    )
    assert [json.loads(row.value) for row in records.collect()] == [
        tick(volume=None),
        tick(volume=2),
    ]

    metadata_exprs = [
        "'prices' AS topic",
        "1 AS partition",
        "5L AS offset",
        "TIMESTAMP '2024-03-29 12:00:00Z' AS timestamp",
    ]
    received = from_kafka(records.selectExpr("*", *metadata_exprs))
    assert received.schema.simpleString() == MESSAGES_SCHEMA.simpleString()
    assert set(values(received, "string(msg_key)", "msg_time")) == {("bitcoin", NOON)}


def test_staged_table_is_written_to_shared_dir_and_deleted_on_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert (staged_df.count(), str(staging_dir.parent)) == (
            3,
            spark.conf.get(scratch.SHARED_DIR_SETTING),
        )
    assert not staging_dir.exists()


def test_shared_dir_setting_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_DIR_SETTING):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
