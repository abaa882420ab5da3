"""Readers for the named tables in a data directory, including warehouses written by this library."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstar.operators import star
from tickstar.operators.dimensions import DIMENSIONS
from tickstar.schemas import FACT_TABLE, TABLES, TICK_BATCHES_SCHEMA
from tickstar.sources import files
from tickstar.sources.topic import FileTopic


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return files.read(spark, table_path(data_dir, name), TABLES[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Stream a table's existing and newly appended rows."""
    return files.stream(spark, table_path(data_dir, name), TABLES[name], **options)


def read_batches_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed ticks, repartitioning them if needed for expensive per-row processing."""
    path = table_path(data_dir, "tick_batches")
    return files.repartition_for_parallelism(
        files.read(spark, path, TICK_BATCHES_SCHEMA), path, "tick_seq"
    )


def open_file_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """Open the ``price_messages`` table as a topic."""
    return FileTopic(spark, table_path(data_dir, "price_messages"))


def read_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a lookup table, with a broadcast hint if it is small enough."""
    return files.read_lookup(spark, table_path(data_dir, name), TABLES[name])


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all four dimensions, keyed by table name."""
    return {
        dimension.table: read_lookup(spark, data_dir, dimension.table)
        for dimension in DIMENSIONS
    }


def read_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table joined to all four dimensions."""
    return star.star_view(
        read_table(spark, data_dir, FACT_TABLE), read_dimensions(spark, data_dir)
    )


def read_coin_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the facts for identified coins."""
    return star.coin_facts(
        read_table(spark, data_dir, FACT_TABLE),
        read_lookup(spark, data_dir, "dim_coin"),
    )


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the facts that have an identified coin, a timestamp and a positive price."""
    return star.price_history(read_coin_facts(spark, data_dir))
