"""The star schema storage interface used by the loader, and its Parquet implementations."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tickstar.schemas import FACT_TABLE, FACTS_SCHEMA, STAR_TABLES
from tickstar.sources import files
from tickstar.sources.tables import read_lookup, read_table, table_path

FACT_PARTITION = "recorded_on"

_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Prefix of the backup directory, hidden from readers, used while swapping a partition for its compacted copy.
_COMPACTION_BACKUP_PREFIX = f".uncompacted_{FACT_PARTITION}"


class Warehouse(Protocol):
    """Storage interface for the five tables of the star schema."""

    spark: SparkSession

    def create(self, name: str) -> None:
        """Create a table with its declared schema if it does not exist."""

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table."""

    def lookup(self, name: str) -> DataFrame:
        """Read a dimension for a join, with a broadcast hint if it is small enough."""

    def last_fact_id(self) -> int:
        """Return the maximum stored fact ID, or 0 if there are no facts."""

    def last_date_facts(self) -> DataFrame | None:
        """Return the facts for the latest date, or None if they are not available without a full scan."""

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""


@dataclass(frozen=True)
class ParquetWarehouse:
    """A warehouse of plain Parquet tables under one root directory.

    Reads support any layout. Facts are written partitioned by the date of ``recorded_at``, so a fact table
    with a different layout must be migrated with ``copy_table`` before it can be appended to.
    """

    spark: SparkSession
    path: str

    def create(self, name: str) -> None:
        if name == FACT_TABLE:
            files.ensure_directory(self.spark, self._folder(name))
            if not files.is_partitioned_by(
                self.spark, self._folder(name), FACT_PARTITION
            ):
                raise ValueError(
                    f"{self._folder(name)} is not partitioned by {FACT_PARTITION}. Adopt it first."
                )
            for date in (
                set(
                    files.partition_values(
                        self.spark, self._folder(name), _COMPACTION_BACKUP_PREFIX
                    )
                )
                - self.dates()
            ):
                files.rename(
                    self.spark,
                    self._date_folder(date, _COMPACTION_BACKUP_PREFIX),
                    self._date_folder(date),
                )
        elif not files.exists(self.spark, self._folder(name)):
            self.append(name, files.empty(self.spark, STAR_TABLES[name]))

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    def lookup(self, name: str) -> DataFrame:
        return read_lookup(self.spark, self.path, name)

    def last_fact_id(self) -> int:
        return self.read(FACT_TABLE).agg(F.max("fact_id")).collect()[0][0] or 0

    def last_date_facts(self) -> DataFrame | None:
        return self.facts_on([max(dates)]) if (dates := self.dates()) else None

    def append(self, name: str, df: DataFrame) -> None:
        files.append(_build_writer(name, df), self._folder(name))

    def copy_table(self, name: str, source: Warehouse) -> None:
        """Copy a table from ``source``, regardless of its layout, unless it already exists in this warehouse."""
        if not files.exists(self.spark, self._folder(name)):
            files.create_table_atomically(
                self.spark,
                _build_writer(name, source.read(name), gather=True),
                self._folder(name),
            )

    def write_table(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, which does not need to be sorted."""
        writer = _build_writer(name, df, gather=True).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").save(self._folder(name))

    def dates(self) -> set[str]:
        """Return the fact table's non-null partition dates."""
        return set(
            files.partition_values(self.spark, self._folder(FACT_TABLE), FACT_PARTITION)
        ) - {_NULL_DATE_PARTITION}

    def facts_on(self, dates: Sequence[str]) -> DataFrame:
        """Read the facts for ``dates`` without listing or reading files in other partitions."""
        return files.read_all(
            self.spark,
            list(map(self._date_folder, self.dates() & set(dates))),
            FACTS_SCHEMA,
        )

    def replace_dates(self, facts: DataFrame) -> None:
        """Overwrite the date partitions present in ``facts``, leaving the others unchanged."""
        writer = _build_writer(FACT_TABLE, facts).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self._folder(FACT_TABLE))

    def compact_own_date(self, date: str) -> None:
        """Compact a date partition written by the current run. ``create`` recovers from an interrupted swap."""
        staging_path = self._date_folder(uuid.uuid4().hex, ".draft")
        backup_path = self._date_folder(date, _COMPACTION_BACKUP_PREFIX)
        self.facts_on([date]).hint("rebalance").sortWithinPartitions(
            "fact_id"
        ).write.parquet(staging_path)
        files.rename(self.spark, self._date_folder(date), backup_path)
        files.rename(self.spark, staging_path, self._date_folder(date))
        files.delete_created_paths(self.spark, backup_path)

    def _date_folder(self, date: str, prefix: str = FACT_PARTITION) -> str:
        return f"{self._folder(FACT_TABLE)}/{prefix}={date}"

    def _folder(self, name: str) -> str:
        return table_path(self.path, name)


@dataclass(frozen=True)
class ShallowClone(ParquetWarehouse):
    """A writable clone that leaves the ``original`` warehouse unchanged.

    Dimensions are copied. Loads never modify existing facts, so those are read in place, and the cost of
    cloning is independent of the length of the history.
    """

    original: Warehouse

    def create(self, name: str) -> None:
        if name == FACT_TABLE:
            super().create(name)
        else:
            self.copy_table(name, self.original)

    def read(self, name: str) -> DataFrame:
        clone_df = super().read(name)
        return (
            self.original.read(name).union(clone_df) if name == FACT_TABLE else clone_df
        )

    def last_date_facts(self) -> None:
        return None


def read_dimension_lookups(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read all four dimensions as lookup tables, keyed by table name."""
    return {name: warehouse.lookup(name) for name in STAR_TABLES if name != FACT_TABLE}


def _build_writer(name: str, df: DataFrame, gather: bool = False) -> DataFrameWriter:
    """Build a Parquet writer, partitioned by date for the fact table.

    Facts from a load are already clustered by time, so each task writes to few dates without another shuffle.
    Other facts must be rebalanced with ``gather``: a small partition then gets one file, and a large one is
    split across many tasks.
    """
    if name != FACT_TABLE:
        return df.write.format("parquet")
    facts_with_date = df.withColumn(FACT_PARTITION, F.expr("date(recorded_at)"))
    output_df = (
        facts_with_date.hint("rebalance", FACT_PARTITION) if gather else facts_with_date
    )
    return output_df.write.format("parquet").partitionBy(FACT_PARTITION)
