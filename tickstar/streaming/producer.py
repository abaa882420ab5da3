"""Producer that publishes landed quote responses as keyed JSON ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstar.operators import messages, quotes
from tickstar.schemas import INT, LONG, STRING, TICK_FIELDS, build_schema
from tickstar.sources.batch_tables import BatchLog
from tickstar.sources.scratch import staged, resolve_work_dir
from tickstar.sources.tables import stream_table, open_file_topic
from tickstar.sources.topic import Topic
from tickstar.streaming.runner import CATCH_UP, DEFAULT_TRIGGER, start_stateful

_UNPUBLISHED_SCHEMA = build_schema(
    response_id=LONG,
    quote_no=INT,
    reason=STRING,
    http_status=INT,
    body=STRING,
    **TICK_FIELDS,
)


def unpublished_log(spark: SparkSession, work_dir: str) -> BatchLog:
    """Return the dead-letter log of unusable responses and quotes without a coin ID, each with its ``reason``."""
    return BatchLog(spark, f"{work_dir}/unpublished", _UNPUBLISHED_SCHEMA)


def start_producer(
    responses: DataFrame, topic: Topic, work_dir: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start a query that publishes quotes keyed by coin ID, dropping duplicate responses however late they arrive."""
    dead_letter_log = unpublished_log(responses.sparkSession, work_dir)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            topic.publish(
                quotes.with_message_time(staged_df), quotes.FETCH_ORDER, batch_id
            )
            reason_expr = "coalesce(unusable_reason, 'missing_coin_id') AS reason"
            dead_letter_log.append(
                staged_df.where("coin_id IS NULL").selectExpr("*", reason_expr),
                batch_id,
            )

    ticks = quotes.normalize_quotes(quotes.parse_responses(responses))
    return start_stateful(
        ticks, publish_batch, dead_letter_log.has_batch, work_dir, "producer", trigger
    )


def publish_ticks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish all landed quotes to a topic in ``work_dir`` and return its decoded messages."""
    work_dir = resolve_work_dir(spark, work_dir)
    topic = open_file_topic(spark, work_dir).create()
    start_producer(
        stream_table(spark, data_dir, "quote_responses"), topic, work_dir, CATCH_UP
    ).awaitTermination()
    return messages.decode_ticks(topic.read()).selectExpr(
        "partition_no",
        "msg_offset",
        messages.MESSAGE_KEY_SQL,
        "size(json_object_keys(string(msg_value))) AS field_count",
        *TICK_FIELDS,
    )
