"""Parquet I/O for any Hadoop file system. Reads always use an explicit schema."""

from __future__ import annotations

import json
import secrets
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import islice
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BROADCAST_LIMIT_SETTING = "spark.tickstar.maxLookupBytes"

_BROADCAST_LIMIT = 32 << 20
_ROW_GROUP_BYTES = 128 << 20
_MIN_REPARTITION_BYTES = 1 << 20
_CONSECUTIVE_ROWS_PER_BLOCK = 512


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    first, second = (
        fs.makeQualified(hadoop_path)
        for fs, hadoop_path in (
            resolve_hadoop_path(spark, one),
            resolve_hadoop_path(spark, other),
        )
    )
    return first.equals(second)


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist. With an explicit schema, it reads as an empty table."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of a table's ``column=value`` partitions, or an empty list if the table is missing."""
    return [
        name.partition("=")[2]
        for name in _list_directory(spark, path)
        if name.startswith(f"{column}=")
    ]


def is_partitioned_by(spark: SparkSession, path: str, column: str) -> bool:
    """Return whether all data is in ``column=value`` directories. Spark would ignore files alongside them."""
    return all(
        name.startswith((f"{column}=", "_", "."))
        for name in _list_directory(spark, path)
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from unions and joins."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS {schema.simpleString()}) AS row) WHERE false"
    )


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, selecting only the columns in ``schema``."""
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in schema.names]
    return spark.read.schema(schema).parquet(path).selectExpr(*quoted_columns)


def read_all(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet directories into one DataFrame."""
    return spark.read.schema(schema).parquet(*paths) if paths else empty(spark, schema)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    return read(spark, path, schema) if exists(spark, path) else empty(spark, schema)


def read_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lookup table for the small side of a join.

    The table is broadcast if its size on disk is within the broadcast limit. A larger table is shuffled, and
    adaptive query execution handles skewed keys on the other side.
    """
    broadcast_limit = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_BROADCAST_LIMIT))
    )
    df, (size_bytes, _) = read(spark, path, schema), _size_and_file_count(spark, path)
    # A single partition also allows aggregating before the join without a shuffle.
    return F.broadcast(df.coalesce(1)) if size_bytes <= broadcast_limit else df


def stream(
    spark: SparkSession, path: str, schema: StructType, **options: str | int
) -> DataFrame:
    """Read a file or directory as a stream. Use ``options`` such as ``maxFilesPerTrigger`` to rate-limit it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file source accepts a directory or a glob pattern, but not a plain file name.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )


def repartition_for_parallelism(rows: DataFrame, path: str, sequence: str) -> DataFrame:
    """Repartition the rows read from ``path`` across all cores if the scan may use fewer than half of them.

    Row groups are not splittable, so a table with few files is read by few tasks. The shuffle pays off when
    processing a row costs far more than moving it. Blocks of consecutive ``sequence`` values stay co-located.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    file_sizes = list(
        islice(_iter_file_sizes(*resolve_hadoop_path(rows.sparkSession, path)), cores)
    )
    if (
        sum(file_sizes) < _MIN_REPARTITION_BYTES
        or 2 * max(len(file_sizes), sum(file_sizes) // _ROW_GROUP_BYTES) >= cores
    ):
        return rows
    return rows.repartition(
        cores, F.expr(f"{sequence} DIV {_CONSECUTIVE_ROWS_PER_BLOCK}")
    )


def write(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite an output table owned by the calling job and read it back."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return read(rows.sparkSession, path, rows.schema)


def create_table_atomically(
    spark: SparkSession, writer: DataFrameWriter, path: str
) -> None:
    """Write a new table to a staging directory and rename it, so a partial table is never visible."""
    staging_path = f"{resolve_hadoop_path(spark, path)[1].getParent().toString()}/_draft-{uuid.uuid4().hex}"
    writer.save(staging_path)
    rename(spark, staging_path, path)


def append(writer: DataFrameWriter, path: str) -> None:
    """Append rows to a table using a staging directory unique to this write.

    By default, Hadoop stages all writes to a table in the same directory, so an append would also commit the
    output of completed tasks from an earlier job that was killed.
    """
    writer.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(30) + 1
    ).mode("append").save(path)


def write_by_outcome(rows: DataFrame, path: str, outcome: Column) -> None:
    """Write rows partitioned by outcome in a single pass, to avoid parsing them twice."""
    write(rows.withColumn("outcome", outcome), path, "outcome")


def read_outcome(
    spark: SparkSession, path: str, outcome: str, schema: StructType
) -> DataFrame:
    """Read one outcome partition written by ``write_by_outcome``."""
    return read_or_empty(spark, f"{path}/outcome={outcome}", schema)


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        return json.loads(bytes(file.readAllBytes()))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value as JSON without triggering a Spark job."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(bytearray(json.dumps(value).encode()))


def check_inputs_unchanged(spark: SparkSession, work_dir: str, *inputs: str) -> None:
    """Raise if the size or file count of a resumable job's inputs has changed since its first run."""
    path = f"{work_dir}/_inputs.json"
    current_stats = [
        list(_size_and_file_count(spark, input_path)) for input_path in inputs
    ]
    if (initial_stats := read_json(spark, path)) is None:
        write_json(spark, path, current_stats)
    elif initial_stats != current_stats:
        raise ValueError(f"{work_dir} holds a run on other input. Choose a new folder.")


def delete_created_paths(spark: SparkSession, *paths: str) -> None:
    """Recursively delete files or directories that the caller created during this run."""
    for fs, hadoop_path in (resolve_hadoop_path(spark, path) for path in paths):
        fs.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    fs, destination = resolve_hadoop_path(spark, new_path)
    if fs.exists(destination) or not fs.rename(
        resolve_hadoop_path(spark, path)[1], destination
    ):
        raise FileExistsError(new_path)


def _iter_file_sizes(fs: JavaObject, hadoop_path: JavaObject) -> Iterator[int]:
    """Yield the sizes of a table's data files, listing directories lazily."""
    for status in fs.listStatus(hadoop_path):
        if not status.getPath().getName().startswith(("_", ".")):
            yield from (
                _iter_file_sizes(fs, status.getPath())
                if status.isDirectory()
                else [status.getLen()]
            )


def _size_and_file_count(
    spark: SparkSession, path: str, retries: int = 3
) -> tuple[int, int]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        summary = fs.getContentSummary(hadoop_path)
    except Py4JJavaError:
        # Staging files from a concurrent append can disappear while they are being counted.
        if not retries:
            raise
        return _size_and_file_count(spark, path, retries - 1)
    return summary.getLength(), summary.getFileCount()


def _list_directory(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
