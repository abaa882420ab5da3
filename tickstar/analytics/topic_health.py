"""Topic health reports covering partitions, offsets, keys, consumer groups and payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tickstar.functions.clock import event_time
from tickstar.functions.strict_json import parse_json, extract_single_value
from tickstar.operators.messages import MESSAGE_KEY_SQL, decode_ticks, message_text
from tickstar.operators.ordered import OrderedGroups, RunningAggregate
from tickstar.schemas import MEASURES, STRING, TICK_FIELDS
from tickstar.sources.scratch import materialize, materialize_lookup


def partition_summary(messages: DataFrame) -> DataFrame:
    """Return the message count, offset range, time range and key counts for each partition."""
    normalised = messages.withColumn("msg_key", F.expr("nullif(msg_key, X'')"))
    return normalised.groupBy("partition_no").agg(
        F.expr("count(*) AS message_count"),
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) AS last_offset"),
        F.expr("min(msg_time) AS first_time"),
        F.expr("max(msg_time) AS last_time"),
        F.expr("count_if(msg_key IS NULL) AS keyless_count"),
        F.expr("count(DISTINCT msg_key) AS key_count"),
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewinds the offset."""
    latest = F.expr("max(struct(committed_at, next_offset)) AS commit")
    return (
        commits.groupBy("group_name", "partition_no")
        .agg(latest)
        .select("group_name", "partition_no", "commit.*")
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the unread message count and oldest unread timestamp per consumer group and partition.

    Committed offsets split each partition into a few segments. The topic is scanned once and aggregated to those
    segments, at most one per group and partition. Each group's lag is the sum of the segments from its offset onward.
    The report needs a row for every group and partition, so the two small tables are cross joined.
    """
    offsets = latest_commits(commits)
    boundaries = materialize_lookup(
        offsets.groupBy("partition_no").agg(F.expr("collect_set(next_offset) AS cuts"))
    )
    segments = (
        messages.join(boundaries, "partition_no", "left")
        .groupBy(
            "partition_no",
            F.expr("array_max(filter(cuts, cut -> cut <= msg_offset)) AS cut"),
        )
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(msg_time) AS oldest"),
            F.expr("max(msg_offset) AS last_offset"),
        )
    )
    consumer_groups = offsets.groupBy("group_name").agg(
        F.expr(
            "map_from_entries(collect_list(struct(partition_no, next_offset))) AS position"
        )
    )
    is_unread = "position[partition_no] IS NULL OR cut >= position[partition_no]"
    return (
        consumer_groups.crossJoin(segments)
        .groupBy("group_name", "partition_no")
        .agg(
            F.expr("max(position[partition_no]) AS next_offset"),
            F.expr("max(last_offset) + 1 AS end_offset"),
            F.expr(f"sum(if({is_unread}, size, 0)) AS unread_count"),
            F.expr(f"min(oldest) FILTER (WHERE {is_unread}) AS oldest_unread"),
        )
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the message timestamps before and after each gap."""
    ordered = OrderedGroups.by(
        messages.selectExpr("partition_no", "msg_offset", "msg_time"),
        ["partition_no"],
        ["msg_offset"],
    )
    return ordered.steps(
        ["msg_offset", "msg_time"], keep="msg_offset - 1 > previous.msg_offset"
    ).selectExpr(
        "partition_no",
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - previous.msg_offset - 1 AS missing_count",
        "previous.msg_time AS time_before",
        "msg_time AS time_after",
    )


def key_placement_audit(messages: DataFrame) -> DataFrame:
    """Count the partitions, ``coin_id`` mismatches and out-of-order events for each message key."""
    ticks = decode_ticks(
        messages.where("length(msg_key) > 0"), ["coin_id", "recorded_at"]
    )
    keyed = ticks.withColumn("event_time", event_time()).selectExpr(
        MESSAGE_KEY_SQL,
        "partition_no",
        "msg_offset",
        "event_time",
        "coin_id != string(msg_key) AS is_mismatch",
    )
    return (
        OrderedGroups.by(
            materialize(keyed), ["message_key", "partition_no"], ["msg_offset"]
        )
        .running(newest=RunningAggregate("max", "event_time", "before"))
        .groupBy("message_key")
        .agg(
            F.expr("count(*) AS message_count"),
            F.expr("int(count(DISTINCT partition_no)) AS partition_count"),
            F.expr("count_if(is_mismatch) AS mismatch_count"),
            F.expr("count_if(event_time < newest) AS out_of_order_count"),
        )
    )


def payload_field_census(messages: DataFrame) -> DataFrame:
    """Count how often each top-level JSON field is present, null, absent or dropped by the tick schema, per day.

    Nearly all messages share a few payload schemas, so they are counted by schema before the fields are exploded.
    """
    schema_counts = materialize(_count_payload_schemas(messages))
    is_known = f"field_name IN {tuple(TICK_FIELDS)}"
    field_counts = (
        schema_counts.selectExpr("*", "explode(array_distinct(names)) AS field_name")
        # Use the last occurrence of a duplicate field.
        .selectExpr(
            "*",
            "element_at(nulls, -int(array_position(reverse(names), field_name))) AS is_null",
        )
        .selectExpr(
            "*",
            f"NOT is_null AND (NOT {is_known} OR array_contains(unread, field_name)) AS is_lost",
        )
        .groupBy("ingest_date", "field_name")
        .agg(
            F.expr("sum(count) AS present_count"),
            F.expr("sum(if(is_null, count, 0)) AS null_count"),
            F.expr("sum(if(is_lost, count, 0)) AS lost_count"),
        )
    )
    daily_totals = schema_counts.groupBy("ingest_date").agg(
        F.expr("sum(count) AS message_count")
    )
    return field_counts.join(daily_totals, "ingest_date").selectExpr(
        "ingest_date",
        "field_name",
        f"{is_known} AS is_known",
        "present_count",
        "null_count",
        "message_count - present_count AS absent_count",
        "lost_count",
    )


def _count_payload_schemas(messages: DataFrame) -> DataFrame:
    """Count well-formed messages by day, field ``names``, null flags (``nulls``) and unparsed measures (``unread``)."""
    well_formed = decode_ticks(messages, MEASURES).where("NOT is_malformed")
    unparsed_measures = ", ".join(
        f"if({name} IS NULL, '{name}', '')" for name in MEASURES
    )
    map_type = MapType(STRING, STRING)
    parsed = well_formed.withColumn("parsed", parse_json(message_text(), map_type))
    payload_schemas = parsed.selectExpr(
        "*", f"{extract_single_value('parsed', map_type)} AS fields"
    ).selectExpr(
        "date(msg_time) AS ingest_date",
        "map_keys(fields) AS names",
        "transform(map_values(fields), value -> value IS NULL) AS nulls",
        f"array({unparsed_measures}) AS unread",
    )
    return payload_schemas.groupBy(*payload_schemas.columns).count()
