"""Helpers for building small test inputs and inspecting results. All test coins, prices and messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickstar.schemas import TABLES

NOON = datetime(2024, 3, 29, 12)

Fields = Mapping[str, Any]


def tick(**overrides: Any) -> dict[str, Any]:
    """Build a valid tick with optional field overrides."""
    return {
        "coin_id": "bitcoin",
        "symbol": "btc",
        "name": "Bitcoin",
        "current_price": 100.5,
        "market_cap": 2000,
        "volume": 300,
        "price_change_1h": 0.25,
        "price_change_24h": -1.5,
        "price_change_7d": 4.0,
        "recorded_at": "2024-03-29T12:00:00.000000+00:00",
        **overrides,
    }


def make_message(
    offset: int, value: Fields | str | bytes | None, **overrides: Any
) -> dict[str, Any]:
    """Build a message whose payload is a JSON-serialized tick, raw text or raw bytes."""
    payload = json.dumps(value) if isinstance(value, Mapping) else value
    return {
        "msg_key": b"bitcoin",
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        "topic": "crypto_prices",
        "partition_no": 0,
        "msg_offset": offset,
        "msg_time": NOON,
        **overrides,
    }


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Fields | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_rows(data_dir: Path, table: str, rows: Iterable[Fields]) -> None:
    """Write a table to the data directory as a single Parquet file."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table])),
        data_dir / f"{table}.parquet",
    )


def append_source_file(data_dir: Path, table: str, rows: Iterable[Fields]) -> None:
    """Atomically add a part file to a table, simulating new input for a streaming source."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    staging_path = table_dir / "_draft"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table])), staging_path
    )
    staging_path.rename(part_path)


def read_rows(data_dir: str, table: str) -> list[dict[str, Any]]:
    """Read a table from the data directory without Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.selectExpr(
        *(f"{column} AS column_{i}" for i, column in enumerate(columns or df.columns))
    )
    return [
        tuple(row)
        for row in selected_df.repartition(1)
        .sortWithinPartitions(*selected_df.columns)
        .collect()
    ]


def list_files_recursive(directory: Path) -> set[Path]:
    """Return all files in a directory and its subdirectories."""
    return {path for path in directory.rglob("*") if path.is_file()}


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config. It is unset on exit, so use only for configs left at their default."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def run_selected(
    request: pytest.FixtureRequest, job: Callable[[str], Any]
) -> dict[str, Future]:
    """Run ``job`` concurrently for the ``name`` parameter of each selected test that uses the calling fixture.

    Small Spark jobs mostly wait, so concurrency speeds up the suite. Each failure surfaces in its own test.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in dependent_tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(job, name) for name in names}
