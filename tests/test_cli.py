"""Tests for the command-line interface, from raw response ingestion to reporting."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows, expected_result
from tests.support import values
from tickstar import cli, jobs


@pytest.mark.parametrize(
    "command", [[], ["load"], ["query"], ["query", "price_outliers"]]
)
def test_help_is_available(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert capsys.readouterr().out.startswith("usage: tickstar")


def test_audits_and_replays_topic_from_path(spark, awkward_dir, tmp_path):
    topic_path = f"{awkward_dir}/price_messages.parquet"
    cli.main(
        ["audit", "partitions", topic_path, "--output", f"{tmp_path}/summary"], spark
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/summary"),
        expected_result("partition_summary", awkward_dir),
    )
    assert [
        jobs.replay(spark, topic_path, str(tmp_path)).count() for _ in range(2)
    ] == [600, 0]


def test_streaming_commands_use_default_trigger_intervals():
    parse = cli.build_parser().parse_args
    assert parse(["load", "topic", "warehouse"]).trigger == "5 seconds"
    assert parse(["feed", "warehouse", "work"]).trigger == "10 seconds"
    assert (
        parse(
            ["report", "jdbc:mysql://database.invalid/prices", "work"]
        ).interval_seconds
        == 10
    )


def test_parses_servers_topic_and_options_from_kafka_url(spark):
    topic = jobs.open_topic(
        spark,
        "kafka://a.invalid:9092,b.invalid:9092/prices?minPartitions=64&partitions=5",
    )
    assert (topic.servers, topic.name, topic.partition_count) == (
        "a.invalid:9092,b.invalid:9092",
        "prices",
        5,
    )
    assert topic.options == {"minPartitions": "64"}


def test_secrets_are_read_from_environment_and_hidden_from_repr(spark, monkeypatch):
    # These are dummy credentials.
    monkeypatch.setenv("TICKSTAR_JDBC_USER", "loader")
    monkeypatch.setenv("TICKSTAR_JDBC_PASSWORD", "made-up")
    database = jobs.open_warehouse(spark, "jdbc:mysql://database.invalid/prices")
    assert database.properties == {"user": "loader", "password": "made-up"}
    assert "made-up" not in repr(database)

    monkeypatch.delenv("TICKSTAR_PUSH_URL", raising=False)
    with pytest.raises(RuntimeError, match="TICKSTAR_PUSH_URL"):
        cli.main(["push", "warehouse", "work"], spark)
