"""Production warehouse jobs, configured with plain-text arguments.

A topic is a directory of message files or kafka://HOST:PORT[,HOST:PORT...]/NAME. Both forms accept Spark source
options, such as ?minPartitions=64&maxOffsetsPerTrigger=1000000, and partitions=N for the partition count (default 3).
Secrets are read from the environment: TICKSTAR_JDBC_USER, TICKSTAR_JDBC_PASSWORD and TICKSTAR_PUSH_URL.
"""

from __future__ import annotations

import itertools
import os
import time
from typing import Literal
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstar.analytics import topic_health
from tickstar.operators.feed import CHUNK_SIZE, FEED_SIZE
from tickstar.operators.messages import audit_messages
from tickstar.operators.screening import Clock
from tickstar.plans import loads, maintenance
from tickstar.plans.database import DatabaseReport, warehouse_migration
from tickstar.plans.feed import feed_refill, push_latest
from tickstar.plans.topic import catch_up
from tickstar.schemas import COMMITS_SCHEMA, RESPONSES_SCHEMA, TICK_BATCHES_SCHEMA
from tickstar.sources import files
from tickstar.sources.database import open_database, open_warehouse
from tickstar.sources.loader import Loader
from tickstar.sources.receivers import HttpReceiver
from tickstar.sources.topic import (
    PARTITION_COUNT,
    TOPIC_NAME,
    FileTopic,
    KafkaTopic,
    Topic,
)
from tickstar.streaming import alerts, dedup, live, monitors
from tickstar.streaming.facts import FactStream
from tickstar.streaming.feed import FEED_TRIGGER, start_feed
from tickstar.streaming.inspector import Inspector
from tickstar.streaming.load import STREAM, start_load
from tickstar.streaming.measures import LIVE_MEASURES, MeasureTables, start_measures
from tickstar.streaming.producer import start_producer
from tickstar.streaming.readers import start_archive
from tickstar.streaming.runner import DEFAULT_TRIGGER

_KAFKA = "kafka://"
_PUSH_URL = "TICKSTAR_PUSH_URL"

Monitor = Literal[
    "ticker",
    "price_line",
    "sentiment",
    "distinct_ticks",
    "alerts",
    "uptime",
    "hot_keys",
]
_MONITORS = {
    "ticker": live.start_ticker,
    "price_line": live.start_price_line,
    "sentiment": live.start_sentiment,
    "distinct_ticks": dedup.start_dedup,
    "alerts": alerts.start_alerts,
    "uptime": monitors.start_uptime,
    "hot_keys": monitors.start_hot_keys,
}
Audit = Literal["messages", "partitions", "gaps", "keys", "fields"]
_AUDITS = {
    "messages": audit_messages,
    "partitions": topic_health.partition_summary,
    "gaps": topic_health.offset_gaps,
    "keys": topic_health.key_placement_audit,
    "fields": topic_health.payload_field_census,
}


def produce(
    spark: SparkSession,
    responses: str,
    topic: str,
    work_dir: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Stream responses from a directory and publish their quotes as JSON ticks keyed by coin."""
    return start_producer(
        files.stream(spark, responses, RESPONSES_SCHEMA),
        open_topic(spark, topic),
        work_dir,
        trigger,
    )


def archive(
    spark: SparkSession, topic: str, work_dir: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Archive a topic's raw messages as JSON files partitioned by date."""
    return start_archive(open_topic(spark, topic).stream(), work_dir, trigger)


def load(
    spark: SparkSession,
    topic: str,
    warehouse_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    clock: Clock = "event",
    zone: str = "UTC",
    jdbc_url: str | None = None,
    source: str = STREAM,
) -> StreamingQuery:
    """Stream a topic into the star schema, resuming from the end offsets of any earlier backfill.

    With ``jdbc_url``, ``warehouse_dir`` stores only checkpoints, the ledger and rejected records.
    """
    loader = Loader(
        open_warehouse(spark, jdbc_url or warehouse_dir), warehouse_dir, source
    )
    source_topic = open_topic(spark, topic)
    return start_load(
        source_topic.stream(loader.balance.next_offsets(source_topic.name) or None),
        loader,
        trigger,
        clock,
        zone,
    )


def backfill(
    spark: SparkSession, topic: str, warehouse_dir: str, jdbc_url: str | None = None
) -> DataFrame:
    """Load all retained messages missing from the warehouse in one batch and return the ledger."""
    loader = Loader(
        open_warehouse(spark, jdbc_url or warehouse_dir), warehouse_dir, loads.BACKFILL
    )
    loads.backfill(open_topic(spark, topic).read(), loader)
    return loader.ledger()


def append(
    spark: SparkSession,
    batches: str,
    warehouse_dir: str,
    zone: str = "UTC",
    jdbc_url: str | None = None,
) -> DataFrame:
    """Load the parsed batches missing from the warehouse and return the ledger, latest batch first."""
    loader = Loader(
        open_warehouse(spark, jdbc_url or warehouse_dir), warehouse_dir, loads.BATCHES
    )
    loads.append_batches(files.read(spark, batches, TICK_BATCHES_SCHEMA), loader, zone)
    return loader.ledger().orderBy("batch_id", ascending=False)


def adopt(spark: SparkSession, source: str, warehouse_dir: str) -> None:
    """Initialise a Parquet warehouse by copying the five tables from another directory or a JDBC URL."""
    maintenance.import_warehouse(open_warehouse(spark, source), warehouse_dir)


def restate(spark: SparkSession, archive_dir: str, warehouse_dir: str) -> DataFrame:
    """Overwrite whole days of facts from the raw archive and return the restated dates."""
    dates = maintenance.restate_from_archive(spark, archive_dir, warehouse_dir)
    return spark.createDataFrame([(date,) for date in dates], "restated_date string")


def measures(
    spark: SparkSession,
    warehouse_dir: str,
    work_dir: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Update all dashboard tables as new facts arrive."""
    tables = MeasureTables(spark, work_dir, list(LIVE_MEASURES))
    return start_measures(
        FactStream(spark, warehouse_dir), warehouse_dir, work_dir, trigger, tables
    )


def feed(
    spark: SparkSession,
    warehouse_dir: str,
    work_dir: str,
    trigger: str = FEED_TRIGGER,
    limit: int = FEED_SIZE,
) -> StreamingQuery:
    """Push the latest prices to the reporting tool as new facts arrive."""
    facts = FactStream(spark, warehouse_dir)
    return start_feed(
        facts,
        open_warehouse(spark, warehouse_dir),
        _receiver(),
        work_dir,
        trigger,
        limit,
    )


def push(
    spark: SparkSession, warehouse: str, work_dir: str, limit: int = FEED_SIZE
) -> DataFrame:
    """Push the latest prices from a directory or JDBC URL to the reporting tool once and return its response."""
    return push_latest(open_warehouse(spark, warehouse), work_dir, _receiver(), limit)


def refill(
    spark: SparkSession,
    warehouse_dir: str,
    work_dir: str,
    chunk_size: int = CHUNK_SIZE,
    connections: int = 8,
) -> DataFrame:
    """Send the full history to the reporting tool and count responses by status. A rerun retries rejected chunks."""
    return (
        feed_refill(
            spark, warehouse_dir, work_dir, _receiver(), chunk_size, connections
        )
        .groupBy("status")
        .count()
    )


def monitor(
    spark: SparkSession,
    table: Monitor,
    topic: str,
    work_dir: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain one live table directly from a topic."""
    return _MONITORS[table](open_topic(spark, topic).stream(), work_dir, trigger)


def inspect(
    spark: SparkSession, topic: str, work_dir: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """List a topic's messages from the earliest offset and maintain counts by key and partition."""
    return Inspector(spark, work_dir).start(open_topic(spark, topic), trigger)


def audit(spark: SparkSession, subject: Audit, topic: str) -> DataFrame:
    """Run a one-off audit of a topic's retained messages."""
    return _AUDITS[subject](open_topic(spark, topic).read())


def replay(
    spark: SparkSession, topic: str, work_dir: str, group: str = "audit_reader"
) -> DataFrame:
    """Decode the messages published to a topic since the last replay into this directory."""
    return catch_up(
        open_topic(spark, topic),
        files.empty(spark, COMMITS_SCHEMA),
        group,
        f"{work_dir}/replay",
    )


def migrate(
    spark: SparkSession, warehouse_dir: str, jdbc_url: str, work_dir: str
) -> DataFrame:
    """Copy a warehouse into a database that enforces key constraints and count the loaded and rejected rows."""
    outcomes = warehouse_migration(
        spark, warehouse_dir, work_dir, open_database(spark, jdbc_url)
    )
    return outcomes.groupBy("table_name", "outcome").count()


def report(
    spark: SparkSession,
    jdbc_url: str,
    work_dir: str,
    interval_seconds: float = 10.0,
    refreshes: int = 0,
) -> None:
    """Refresh the feed and dashboard tables from a database ``refreshes`` times or, by default, until stopped."""
    db_report = DatabaseReport(open_database(spark, jdbc_url), work_dir, _receiver())
    next_refresh_at = time.monotonic()
    for _ in range(refreshes) or itertools.count():
        time.sleep(max(next_refresh_at - time.monotonic(), 0))
        next_refresh_at = time.monotonic() + interval_seconds
        db_report.refresh()


JOBS = (
    *(produce, archive, load, backfill, append, adopt, restate, migrate),
    *(measures, feed, push, refill, report, monitor, inspect, audit, replay),
)


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Parse an address and return the corresponding Kafka or file-backed topic."""
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    partition_count = int(options.pop("partitions", PARTITION_COUNT))
    if not location.startswith(_KAFKA):
        return FileTopic(spark, location, TOPIC_NAME, partition_count, options)
    servers, _, name = location.removeprefix(_KAFKA).partition("/")
    return KafkaTopic(spark, servers, name or TOPIC_NAME, partition_count, options)


def _receiver() -> HttpReceiver:
    if _PUSH_URL not in os.environ:
        raise RuntimeError(
            f"Set {_PUSH_URL} to the address that the reporting tool takes rows at."
        )
    return HttpReceiver(os.environ[_PUSH_URL])
