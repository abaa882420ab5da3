"""Idempotent Parquet sinks for ``foreachBatch``.

Spark may deliver the same batch twice. Each batch is therefore written to its own directory, which is
considered committed only once the write completes and is immutable after that.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstar.sources import files
from tickstar.sources.scratch import staged

BATCH_NO = "batch_no"

_DAY_COLUMN = "day"
_RETAINED_VERSIONS = 20


class BatchLog:
    """An append-only, single-writer table, written one batch at a time in ascending batch order.

    The cost of opening it is independent of the number of batches. A batch may include a small metadata ``note``
    with running totals, so a restarted job does not need to read earlier batches either.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        try:
            latest_batches = files.read_json(spark, f"{path}/_newest.json")
        except (ValueError, Py4JJavaError):
            # The pointer file is being rewritten, or its writer was killed mid-write.
            latest_batches = None
        committed_batches = (
            batch_no
            for batch_no in reversed(latest_batches or self._listed())
            if self._is_complete(batch_no)
        )
        self.last_batch: int | None = next(committed_batches, None)

    @property
    def next_batch(self) -> int:
        """The batch number that follows the last committed batch."""
        return 0 if self.last_batch is None else self.last_batch + 1

    def has_batch(self, batch_no: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_no < self.next_batch

    def folder(self, batch_no: int) -> str:
        """Return the path of a batch's data directory."""
        return f"{self.path}/{BATCH_NO}={batch_no}"

    def note_file(self, batch_no: int) -> str:
        """Return the path of a batch's metadata file."""
        return f"{self.path}/_notes/{batch_no}.json"

    def append(
        self,
        df: DataFrame,
        batch_no: int,
        note: Any = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a batch unless it has already been committed."""
        if self.has_batch(batch_no):
            return
        if self.last_batch is not None:
            files.write_json(
                self.spark, f"{self.path}/_newest.json", [self.last_batch, batch_no]
            )
        if note is not None:
            files.write_json(self.spark, self.note_file(batch_no), note)
        writer = df.selectExpr(*self.schema.names, *partition_by).write.partitionBy(
            *partition_by
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.folder(batch_no)
        )
        self.last_batch = batch_no

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_numbers = (
            filter(self.has_batch, self._listed()) if batches is None else batches
        )
        return files.read_all(
            self.spark, list(map(self.folder, batch_numbers)), self.schema
        )

    def read_last(self) -> DataFrame:
        """Read the last committed batch."""
        return self.read([] if self.last_batch is None else [self.last_batch])

    def last_note(self) -> Any:
        """Return the metadata of the last committed batch, if any."""
        return (
            None
            if self.last_batch is None
            else files.read_json(self.spark, self.note_file(self.last_batch))
        )

    def _listed(self) -> list[int]:
        return sorted(map(int, files.partition_values(self.spark, self.path, BATCH_NO)))

    def _is_complete(self, batch_no: int) -> bool:
        return files.is_write_complete(self.spark, self.folder(batch_no))


class KeyedTable:
    """A copy-on-write table that supports upserts and deletes by key, one batch at a time.

    Rows are partitioned by the day of the ``dated_by`` column; without one, all rows go to ``undated``. A batch
    reads and rewrites only the partitions it changes, so its cost does not grow with the history. Versions
    written by this instance are deleted once they have been superseded for ``versions_kept`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        dated_by: str | None = None,
        versions_kept: int = _RETAINED_VERSIONS,
    ):
        self.keys = list(keys)
        self.schema = schema
        self._spark = spark
        self._log = BatchLog(spark, path, schema)
        self._day = F.expr(f"coalesce(string(date({dated_by or 'NULL'})), 'undated')")
        self._written: set[int] = set()
        self._recently_used: deque[set[int]] = deque(maxlen=versions_kept)
        self._locate_days(self._log.last_note() or {})

    @property
    def days(self) -> list[str]:
        """The day partitions that contain rows."""
        return sorted(self._batch_of_day)

    @property
    def changed_days(self) -> list[str]:
        """The day partitions written by the last batch."""
        return [
            day for day in self.days if self._batch_of_day[day] == self._log.last_batch
        ]

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct day partitions that the rows of ``df`` belong to."""
        return [day for (day,) in df.select(self._day).distinct().collect()]

    def has_batch(self, batch_no: int) -> bool:
        """Return whether a batch has already been applied to the table."""
        return self._log.has_batch(batch_no)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``days``."""
        selected_days = (
            self.days if days is None else sorted(self._batch_of_day.keys() & days)
        )
        partition_paths = [
            f"{self._log.folder(self._batch_of_day[day])}/{_DAY_COLUMN}={day}"
            for day in selected_days
        ]
        return files.read_all(self._spark, partition_paths, self.schema)

    def upsert(
        self, df: DataFrame, batch_no: int, replaced: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` (one row per key) and delete the keys in ``replaced`` that are not in ``df``."""
        if self.has_batch(batch_no) or not self.days:
            return self.replace_days(df, [], batch_no)
        with staged(df.selectExpr(*self.schema.names)) as updates:
            changes = (
                updates
                if replaced is None
                else updates.union(replaced.selectExpr(*self.schema.names))
            )
            days = self.days_of(changes)
            changed_keys = changes.selectExpr(
                *(f"{key} AS _old_{key}" for key in self.keys)
            )
            join_condition = F.expr(
                " AND ".join(f"{key} <=> _old_{key}" for key in self.keys)
            )
            self.replace_days(
                self.read(days)
                .join(changed_keys, join_condition, "left_anti")
                .union(updates),
                days,
                batch_no,
            )

    def replace_days(self, df: DataFrame, days: Sequence[str], batch_no: int) -> None:
        """Overwrite the ``days`` partitions with ``df``, along with any other partitions it has rows for."""
        if self.has_batch(batch_no):
            return
        unchanged_partitions = {
            day: batch for day, batch in self._batch_of_day.items() if day not in days
        }
        # One task per day is enough: a day has one row per key (such as coin and time bucket), not per tick.
        self._log.append(
            df.withColumn(_DAY_COLUMN, self._day).repartition(_DAY_COLUMN),
            batch_no,
            unchanged_partitions or None,
            [_DAY_COLUMN],
        )
        self._locate_days(unchanged_partitions)
        self._written.add(batch_no)
        self._recently_used.append({batch_no, *unchanged_partitions.values()})
        for expired_batch in self._written.difference(*self._recently_used):
            files.delete_created_paths(
                self._spark,
                self._log.folder(expired_batch),
                self._log.note_file(expired_batch),
            )
            self._written.remove(expired_batch)

    def _locate_days(self, unchanged_partitions: dict[str, int]) -> None:
        last_batch = self._log.last_batch
        written_days = (
            []
            if last_batch is None
            else files.partition_values(
                self._spark, self._log.folder(last_batch), _DAY_COLUMN
            )
        )
        self._batch_of_day = unchanged_partitions | dict.fromkeys(
            written_days, last_batch
        )
