"""Shared scratch storage, used to truncate lineage and as the default location for job output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickstar.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder on storage that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickstar-"))
    return sc.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if given, otherwise a unique job output path under the shared directory."""
    return work_dir or f"{get_shared_dir(spark)}/tickstar-job-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch table that survives executor loss and is deleted on application exit."""
    return files.read(rows.sparkSession, _ScratchTable(rows).path, rows.schema)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table, so the broadcast decision uses its actual size rather than an estimate."""
    return files.read_lookup(rows.sparkSession, _ScratchTable(rows).path, rows.schema)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, so long-running jobs do not leak scratch files."""
    table = _ScratchTable(rows)
    try:
        yield files.read(rows.sparkSession, table.path, rows.schema)
    finally:
        table.remove()


@contextmanager
def staged_lookups(tables: Mapping[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
    """Like ``materialize_lookup``, but for several tables and scoped to a ``with`` block."""
    with ExitStack() as stack:
        lookups = {}
        for name, df in tables.items():
            table = _ScratchTable(df)
            stack.callback(table.remove)
            lookups[name] = files.read_lookup(df.sparkSession, table.path, df.schema)
        yield lookups


class _ScratchTable:
    """A temporary Parquet table in a new, randomly named directory, so deleting it cannot affect other data."""

    def __init__(self, rows: DataFrame):
        self.path = (
            f"{get_shared_dir(rows.sparkSession)}/tickstar-scratch-{uuid.uuid4().hex}"
        )
        rows.write.mode("errorifexists").parquet(self.path)
        self._file_system, self._made_here = files.resolve_hadoop_path(
            rows.sparkSession, self.path
        )
        self._file_system.deleteOnExit(self._made_here)

    def remove(self) -> None:
        self._file_system.delete(self._made_here, True)
        self._file_system.cancelDeleteOnExit(self._made_here)
