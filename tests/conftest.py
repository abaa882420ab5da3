"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.support import setting, write_rows
from tickstar.operators.slices import SMALL_GROUP_SETTING
from tickstar.schemas import TABLES
from tickstar.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in a time zone that observes DST. Results must not depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tickstar tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cut_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the small-group threshold so that small inputs exercise the hot-key code path."""
    with setting(spark, SMALL_GROUP_SETTING, "8"):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory: a month of generated quotes at every stage, from responses to warehouse."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with nulls, ties, duplicates and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing an empty version of every table."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_rows(data_dir, name, [])
    return str(data_dir)
