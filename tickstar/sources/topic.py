"""Kafka-backed and file-backed message topics. Both return rows matching ``schemas.MESSAGES_SCHEMA``."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstar.functions.clock import utc_time
from tickstar.operators.messages import encode_ticks, filter_publishable
from tickstar.operators.ordered import OrderedGroups
from tickstar.schemas import MESSAGES_SCHEMA, TICK_FIELDS
from tickstar.sources import files
from tickstar.sources.batch_tables import BATCH_NO, BatchLog

# Name and partition count of the tick topic.
TOPIC_NAME = "crypto_prices"
PARTITION_COUNT = 3

_KAFKA_EARLIEST = -2

PartitionOffsets = Mapping[int, int]


class Topic(Protocol):
    """A partitioned log of keyed messages."""

    name: str
    partition_count: int

    def read(self, positions: PartitionOffsets | None = None) -> DataFrame:
        """Read retained messages from the given starting offsets. Partitions without one are read in full."""

    def stream(self, positions: PartitionOffsets | None = None) -> DataFrame:
        """Stream the messages. If ``positions`` is given, a new stream starts at or before those offsets."""

    def publish(self, ticks: DataFrame, order_by: Sequence[str], batch_no: int) -> None:
        """Append one message per publishable tick, with ``msg_time`` as its send time.

        Messages for the same coin go to the same partition, sorted by ``order_by``.
        """


def is_at_or_after_offsets(positions: PartitionOffsets) -> Column:
    """Match messages at or after their partition's offset, using simple comparisons to allow file skipping."""
    predicates = [
        f"(partition_no != {partition} OR msg_offset >= {offset}L)"
        for partition, offset in positions.items()
    ]
    return F.expr(" AND ".join(predicates) or "true")


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's end offset (its last offset plus one) as ``next_offset``."""
    return messages.groupBy("partition_no").agg(
        F.expr("max(msg_offset) + 1 AS next_offset")
    )


def collect_offsets(offsets: DataFrame) -> dict[int, int]:
    """Collect a DataFrame with one ``next_offset`` per partition into a dict."""
    return dict(offsets.select("partition_no", "next_offset").collect())


@dataclass
class FileTopic:
    """A Parquet-backed topic with stable partition assignment and contiguous offsets.

    It supports a single producer, and republishing the last batch is a no-op. ``options`` are passed to the
    streaming file source. Streams always start at the oldest file and read in modification time order, so
    limiting the files per batch may deliver a partition's offsets out of order.
    """

    spark: SparkSession
    path: str
    name: str = TOPIC_NAME
    partition_count: int = PARTITION_COUNT
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> FileTopic:
        """Create the topic directory so it can be read before anything is published."""
        files.ensure_directory(self.spark, self.path)
        return self

    def read(self, positions: PartitionOffsets | None = None) -> DataFrame:
        messages = files.read(self.spark, self.path, MESSAGES_SCHEMA).where(
            is_at_or_after_offsets(positions or {})
        )
        return files.repartition_for_parallelism(messages, self.path, "msg_offset")

    def stream(self, positions: PartitionOffsets | None = None) -> DataFrame:
        return files.repartition_for_parallelism(
            files.stream(self.spark, self.path, MESSAGES_SCHEMA, **self.options),
            self.path,
            "msg_offset",
        )

    def publish(self, ticks: DataFrame, order_by: Sequence[str], batch_no: int) -> None:
        if self._log.has_batch(batch_no + 1):
            raise ValueError(
                f"{self.path} is past batch {batch_no}, so it belongs to another producer."
            )
        if self._log.has_batch(batch_no):
            return
        partitioned_ticks = filter_publishable(ticks).selectExpr(
            *dict.fromkeys([*TICK_FIELDS, "msg_time", *order_by]),
            f"pmod(hash(coin_id), {self.partition_count}) AS partition_no",
        )
        numbered_ticks = OrderedGroups.by(
            partitioned_ticks, ["partition_no"], order_by
        ).numbered("_place", 0)
        start_offsets = self._next_offsets()
        metadata_columns = {
            "topic": F.lit(self.name),
            "msg_offset": F.get(F.lit(start_offsets), "partition_no") + F.col("_place"),
        }
        self._log.append(
            encode_ticks(numbered_ticks).withColumns(metadata_columns),
            batch_no,
            note=start_offsets,
        )

    @cached_property
    def _log(self) -> BatchLog:
        if not files.is_partitioned_by(self.spark, self.path, BATCH_NO):
            raise ValueError(f"{self.path} holds messages of another producer.")
        return BatchLog(self.spark, self.path, MESSAGES_SCHEMA)

    def _next_offsets(self) -> list[int]:
        """Return each partition's end offset in the last batch, or its start offset if it received no messages."""
        start_offsets = self._log.last_note()
        if start_offsets is None:
            return [0] * self.partition_count
        end_offsets = collect_offsets(get_end_offsets(self._log.read_last()))
        return [
            end_offsets.get(partition, start_offset)
            for partition, start_offset in enumerate(start_offsets)
        ]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector; replayed batches are republished (at-least-once).

    ``options`` are passed to the connector, for example ``kafka.security.protocol``, ``minPartitions`` (to read
    with more tasks than the topic has partitions) and ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    partition_count: int = PARTITION_COUNT
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, positions: PartitionOffsets | None = None) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.read_options(positions))
            .load()
        )

    def stream(self, positions: PartitionOffsets | None = None) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.stream_options(positions))
            .load()
        )

    def publish(self, ticks: DataFrame, order_by: Sequence[str], batch_no: int) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka(ticks, order_by).write.format("kafka").options(**options).save()

    def stream_options(
        self, positions: PartitionOffsets | None = None
    ) -> dict[str, str]:
        """Return streaming options. New streams default to the latest offsets; restarts resume from the checkpoint."""
        offset_options = {"startingOffsets": "latest"} if positions is None else {}
        return {**self.read_options(positions), **offset_options, **self.options}

    def read_options(self, positions: PartitionOffsets | None = None) -> dict[str, str]:
        """Return connector options for a batch read starting at ``positions``."""
        starting_offsets = "earliest"
        if positions:
            offsets = {
                str(partition): positions.get(partition, _KAFKA_EARLIEST)
                for partition in range(self.partition_count)
            }
            starting_offsets = json.dumps({self.name: offsets})
        subscription = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        return {**self.options, **subscription}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to ``MESSAGES_SCHEMA``."""
    return records.select(
        "key", "value", "topic", "partition", "offset", utc_time("timestamp")
    ).toDF(*MESSAGES_SCHEMA.names)


def to_kafka(ticks: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Encode ticks as key/value records for the Kafka sink.

    Kafka preserves per-key ordering only for a single producer, so this is the only place where all of a
    coin's rows in a batch go through one task.
    """
    sorted_ticks = (
        filter_publishable(ticks).repartition("coin_id").sortWithinPartitions(*order_by)
    )
    return encode_ticks(sorted_ticks).selectExpr("msg_key AS key", "msg_value AS value")
