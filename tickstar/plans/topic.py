"""Batch jobs on the message topic: bulk publishing, decoding, replay and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstar.analytics import topic_health
from tickstar.functions.clock import MICROSECOND, event_time, utc_now
from tickstar.operators import messages, screening
from tickstar.schemas import (
    BINARY,
    COMMITS_SCHEMA,
    INT,
    LONG,
    STRING,
    TICK_FIELDS,
    TIMESTAMP,
    build_schema,
)
from tickstar.sources import files
from tickstar.sources.batch_tables import BatchLog
from tickstar.sources.scratch import materialize_lookup, staged, resolve_work_dir
from tickstar.sources.tables import (
    read_batches_repartitioned,
    read_table,
    table_path,
    open_file_topic,
)
from tickstar.sources.topic import Topic, collect_offsets, get_end_offsets

TICKS_WITH_OFFSETS_SCHEMA = build_schema(
    partition_no=INT, msg_offset=LONG, msg_time=TIMESTAMP, **TICK_FIELDS
)
REJECTS_SCHEMA = build_schema(
    partition_no=INT,
    msg_offset=LONG,
    reject_reason=STRING,
    coin_id=STRING,
    msg_value=BINARY,
)


def publish_in_time_order(batches: DataFrame, topic: Topic, batch_no: int = 0) -> None:
    """Publish stored ticks ordered by coin, then by event time with nulls last."""
    with staged(batches.withColumn("event_time", event_time())) as timestamped:
        ticks = timestamped.selectExpr(
            "*", "loaded_at AS msg_time", "event_time IS NULL AS is_untimed"
        )
        topic.publish(
            ticks, ["coin_id", "is_untimed", "event_time", "tick_seq"], batch_no
        )


def catch_up(topic: Topic, commits: DataFrame, group: str, path: str) -> DataFrame:
    """Decode a consumer group's unread messages into ``<path>/ticks`` and commit its offsets to ``<path>/commits``.

    Returns this run's ticks. The next run on the same ``path`` resumes from the committed offsets.
    """
    tick_log = BatchLog(
        commits.sparkSession, f"{path}/ticks", TICKS_WITH_OFFSETS_SCHEMA
    )
    commit_log = BatchLog(commits.sparkSession, f"{path}/commits", COMMITS_SCHEMA)
    group_commits = commits.unionByName(commit_log.read()).where(
        F.col("group_name") == group
    )
    batch_no = commit_log.next_batch
    unread = topic.read(collect_offsets(topic_health.latest_commits(group_commits)))
    tick_log.append(messages.decode_ticks(unread), batch_no)

    new_ticks = tick_log.read([batch_no])
    # Keep this commit later than all existing ones, even with clock skew between machines.
    committed_at = F.greatest(
        utc_now(), group_commits.agg(F.max("committed_at")).scalar() + MICROSECOND
    )
    commit_metadata = {"group_name": F.lit(group), "committed_at": committed_at}
    commit_log.append(get_end_offsets(new_ticks).withColumns(commit_metadata), batch_no)
    return new_ticks


def keyed_order(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the parsed ticks to a new topic as keyed messages, and return them with a per-key sequence number."""
    work_dir = resolve_work_dir(spark, work_dir)
    files.check_inputs_unchanged(spark, work_dir, table_path(data_dir, "tick_batches"))
    topic = open_file_topic(spark, work_dir)
    publish_in_time_order(read_batches_repartitioned(spark, data_dir), topic)
    published = topic.read()
    # Each key's offsets are contiguous, so sequence numbers can be derived from its first offset.
    first_offsets = materialize_lookup(
        published.groupBy("msg_key").agg(F.expr("min(msg_offset) AS first_offset"))
    )
    return messages.decode_ticks(published.join(first_offsets, "msg_key")).selectExpr(
        messages.MESSAGE_KEY_SQL,
        "msg_offset - first_offset + 1 AS key_no",
        "partition_no",
        "msg_offset",
        *TICK_FIELDS,
    )


def topic_replay(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    group: str = "audit_reader",
) -> DataFrame:
    """Replay the topic from a consumer group's committed offsets, or from the earliest offset where it has none."""
    commits = read_table(spark, data_dir, "consumer_commits")
    ticks = catch_up(
        open_file_topic(spark, data_dir),
        commits,
        group,
        f"{resolve_work_dir(spark, work_dir)}/replay",
    )
    return ticks.selectExpr(
        "partition_no", "msg_offset", "msg_time", "coin_id", "market_cap", "recorded_at"
    )


def quarantine_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the topic's messages, write accepted and rejected rows under ``screened``, and return the rejects."""
    path = f"{resolve_work_dir(spark, work_dir)}/screened"
    validated = screening.validate_messages(open_file_topic(spark, data_dir).read())
    files.write_by_outcome(
        validated, path, F.expr("if(reject_reason IS NULL, 'accepted', 'rejected')")
    )
    rejects = files.read_outcome(spark, path, "rejected", REJECTS_SCHEMA)
    return rejects.withColumn("value_bytes", F.length("msg_value")).drop("msg_value")


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into the ten tick fields, flagging malformed payloads."""
    decoded = messages.decode_ticks(open_file_topic(spark, data_dir).read())
    return decoded.selectExpr("partition_no", "msg_offset", *TICK_FIELDS, "is_damaged")


def message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition, offset, key, coin name and price of every message."""
    return messages.audit_messages(open_file_topic(spark, data_dir).read())


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, offset range and key distribution of each partition."""
    return topic_health.partition_summary(read_table(spark, data_dir, "price_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return topic_health.consumer_lag(
        commits, read_table(spark, data_dir, "price_messages")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic's retained messages."""
    return topic_health.offset_gaps(read_table(spark, data_dir, "price_messages"))


def key_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each key maps to one partition, matches its payload and arrives in time order."""
    return topic_health.key_placement_audit(open_file_topic(spark, data_dir).read())


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the JSON fields seen each day, and the values lost when parsing with the tick schema."""
    return topic_health.payload_field_census(open_file_topic(spark, data_dir).read())
