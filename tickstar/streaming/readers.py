"""Pass-through consumers that copy messages without decoding them: the raw archive and a live subscription."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstar.operators.messages import MESSAGE_KEY_SQL
from tickstar.schemas import INT, LONG, MESSAGES_SCHEMA, build_schema
from tickstar.sources import files
from tickstar.sources.archive import archive_sink, read_archive
from tickstar.sources.batch_tables import BatchLog
from tickstar.sources.scratch import resolve_work_dir
from tickstar.sources.tables import open_file_topic
from tickstar.sources.topic import (
    FileTopic,
    is_at_or_after_offsets,
    collect_offsets,
    get_end_offsets,
)
from tickstar.streaming.runner import CATCH_UP, DEFAULT_TRIGGER, start

_OFFSETS_SCHEMA = build_schema(partition_no=INT, next_offset=LONG)


def start_archive(
    messages: DataFrame, work_dir: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start a query that archives every message losslessly as JSON files in ``<work_dir>/archive``."""
    return start(
        archive_sink(messages, f"{work_dir}/archive"), work_dir, "archive", trigger
    )


def subscribe_from_latest(
    topic: FileTopic, work_dir: str, as_of: str | None = None
) -> DataFrame:
    """Return a stream that skips the topic's backlog, like Kafka's ``latest`` starting offsets.

    The backlog ends at each partition's last offset, or at the last one sent before the UTC time ``as_of``.
    The starting offsets are persisted on the first call, so a restart misses nothing that arrived in the meantime.
    """
    starting_offsets = BatchLog(
        topic.spark, f"{work_dir}/starting_offsets", _OFFSETS_SCHEMA
    )
    backlog = files.read(topic.spark, topic.path, MESSAGES_SCHEMA)
    if as_of is not None:
        backlog = backlog.where(F.col("msg_time") < F.lit(as_of).cast("timestamp_ntz"))
    starting_offsets.append(get_end_offsets(backlog), 0)
    return topic.stream().where(
        is_at_or_after_offsets(collect_offsets(starting_offsets.read()))
    )


def start_tail(
    topic: FileTopic,
    work_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    as_of: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each message arriving after its first start to ``delivered``, exactly once."""
    writer = subscribe_from_latest(topic, work_dir, as_of).writeStream.format("parquet")
    return start(
        writer.option("path", f"{work_dir}/delivered"), work_dir, "tail", trigger
    )


def raw_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the topic and return each archived message with the length and SHA-256 digest of its value."""
    work_dir = resolve_work_dir(spark, work_dir)
    start_archive(
        open_file_topic(spark, data_dir).stream(), work_dir, CATCH_UP
    ).awaitTermination()
    return read_archive(spark, f"{work_dir}/archive").selectExpr(
        "partition_no",
        "msg_offset",
        "topic",
        "msg_time",
        "ingest_date",
        MESSAGE_KEY_SQL,
        "length(msg_value) AS value_bytes",
        "sha2(msg_value, 256) AS value_sha256",
    )


def topic_tail(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: str = "2025-01-29 00:00:00",
) -> DataFrame:
    """Return the messages delivered to a consumer that first subscribed at the UTC time ``as_of``."""
    work_dir = resolve_work_dir(spark, work_dir)
    start_tail(
        open_file_topic(spark, data_dir), work_dir, CATCH_UP, as_of
    ).awaitTermination()
    return files.read(spark, f"{work_dir}/delivered", MESSAGES_SCHEMA).selectExpr(
        "partition_no",
        "msg_offset",
        "msg_time",
        MESSAGE_KEY_SQL,
        "length(msg_value) AS value_bytes",
    )
