"""Fixtures tuned for the small tables used in the corpus tests."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import setting


@pytest.fixture
def spark(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the shared session with three shuffle partitions and AQE coalescing off, so groups are actually split."""
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            yield spark


@pytest.fixture(scope="session")
def small_dir(sample_dir: str) -> str:
    """Return the directory of the smallest sample dataset, which keeps brute-force checks fast."""
    return str(Path(sample_dir).with_name("sf0.001"))
