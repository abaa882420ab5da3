"""Document key helpers, and joins that apply an operator's results back to its input rows.

A document table has an integer ``doc_id`` and a ``text`` column. Other columns may have any name: operators either
drop them or pack them into a single struct, so they never collide with intermediate columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.functions.barriers import evaluate_once
from tickstar.sources.scratch import materialize_lookup

ROW_KEY = "row_key struct<doc_id: long, text_hash: long>"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at 2 MiB unless it is already configured, and return ``df`` unchanged.

    Spark's default allows text batches of up to 64 MiB, and the JVM and the Python worker each hold several
    off-heap copies of a batch.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, str(2 << 20)))
    return df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Return a non-null document key that distinguishes different texts even when ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, and limit the Arrow batch size for downstream Python UDFs."""
    return limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and a non-null ``text``, and limit the Arrow batch size for downstream Python UDFs."""
    return limit_arrow_batch_size(docs).select(
        row_key().alias("row_key"), text_or_empty().alias("text")
    )


def row_hash(row: Column) -> Column:
    """Hash a struct with fields of any type, for use as a deterministic tiebreaker."""
    return F.xxhash64(row.cast("string"))


def deduplicate_by(docs: DataFrame, group_key: Column) -> DataFrame:
    """Keep the row with the largest ``doc_id`` per non-null key. Null ids sort lowest, and a row hash breaks ties."""
    packed = (
        docs.select(evaluate_once(group_key), F.struct("*"))
        .toDF("group", "row")
        .where("group IS NOT NULL")
    )
    sort_key = F.struct("row.doc_id", row_hash(F.col("row")))
    return (
        packed.groupBy("group")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``keys`` on ``row_key``. Texts are shuffled only if ``keys`` is too big to broadcast."""
    return _filter_by_keys(docs, keys, "left_anti")


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``row_key`` is in ``keys``, the complement of ``without``."""
    return _filter_by_keys(docs, keys, "left_semi")


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    packed = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    return packed.join(
        materialize_lookup(keys.select("row_key")), "row_key", how
    ).select("row.*")
