"""Raw message archive, stored unparsed as JSON Lines and partitioned by ingest date.

Keys and values are Base64-encoded, so line breaks and binary data round-trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from tickstar.schemas import DATE, MESSAGES_SCHEMA
from tickstar.sources import files

ARCHIVE_SCHEMA = StructType([*MESSAGES_SCHEMA.fields, StructField("ingest_date", DATE)])

# The default timestamp format truncates to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_archive(messages: DataFrame, path: str) -> None:
    """Create an archive from a batch of messages. Do nothing if ``path`` already exists."""
    spark = messages.sparkSession
    if not files.exists(spark, path):
        writer = (
            _with_ingest_date(messages)
            .write.format("json")
            .options(**_JSON_OPTIONS)
            .partitionBy("ingest_date")
        )
        files.create_table_atomically(spark, writer, path)


def archive_sink(messages: DataFrame, path: str) -> DataStreamWriter:
    """Return a streaming writer for the archive. The file sink's metadata log gives exactly-once output."""
    return (
        _with_ingest_date(messages)
        .writeStream.format("json")
        .options(path=path, **_JSON_OPTIONS)
        .partitionBy("ingest_date")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived messages with their ``ingest_date``. Fail on malformed records to avoid silent data loss."""
    return (
        spark.read.schema(ARCHIVE_SCHEMA)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(path)
    )


def _with_ingest_date(messages: DataFrame) -> DataFrame:
    return messages.select(
        *MESSAGES_SCHEMA.names, F.expr("CAST(msg_time AS DATE) AS ingest_date")
    )
