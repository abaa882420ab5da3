"""Tests for the Feistel permutation and shard assignment."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    row_multiset,
    documents,
    kept,
    edge_case_documents,
    random_text,
)
from tickstar.llm import queries
from tickstar.llm.ordering import with_offsets
from tickstar.llm.sharding import Permutation, assign_shards, write_shards

ROWS = [
    *((doc_id, random_text(doc_id, 3)) for doc_id in range(100)),
    *[(7, "a hot row")] * 50,
    *edge_case_documents(),
]


def shuffled_positions(spark, size, seed=0):
    permutation = Permutation(size, seed)
    permuted_df = spark.range(size).select(
        "id", permutation.position_of(F.col("id")).alias("position")
    )
    rows = sorted(
        permuted_df.withColumn(
            "back", permutation.number_at(F.col("position"))
        ).collect()
    )
    assert all(row.back == row.id for row in rows)
    return [row.position for row in rows]


@pytest.mark.parametrize("size", [1, 2, 3, 64, 65])
def test_permutation_is_bijective_and_round_trips(spark, size):
    assert sorted(shuffled_positions(spark, size)) == list(range(size))


def test_permutation_is_uncorrelated_with_input_order_and_across_seeds(spark):
    correlations = np.corrcoef(
        [
            range(5000),
            shuffled_positions(spark, 5000, seed=1),
            shuffled_positions(spark, 5000, seed=2),
        ]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.05


def test_shards_are_balanced_gapless_and_independent_of_partitioning(spark):
    sharded_df = assign_shards(
        documents(spark, ROWS).withColumn("slot", F.lit("old")), shards=7
    )
    assert kept(sharded_df.drop("shard", "slot")) == row_multiset(ROWS)
    assert row_multiset(sharded_df.select("slot", "shard")) == row_multiset(
        divmod(position, 7) for position in range(len(ROWS))
    )
    resharded_df = assign_shards(
        documents(spark, ROWS[::-1]).withColumn("slot", F.lit("old")).repartition(5),
        shards=7,
    )
    assert row_multiset(
        resharded_df.select("doc_id", "text", "shard", "slot")
    ) == row_multiset(sharded_df.select("doc_id", "text", "shard", "slot"))


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(documents(spark, ROWS), shards=2), f"{tmp_path}/shards")
    for shard in range(2):
        paths = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(len(ROWS) // 2))


def test_offsets_are_prefix_sums(spark):
    offsets_df = with_offsets(
        spark.range(50).repartition(4), ["id"], F.col("id"), "before"
    )
    assert sorted(offsets_df.collect()) == [(i, sum(range(i))) for i in range(50)]


def test_handles_empty_table(spark):
    assert assign_shards(documents(spark, []), shards=3).collect() == []


def test_query_reports_sizes_and_checksums_without_python_udfs(spark, sample_dir):
    sharded_df = queries.sharding(spark, sample_dir)
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], len(row["text"].encode()) + 8, zlib.crc32(row["text"].encode()))
        for row in rows
    ]
    assert row_multiset(
        sharded_df.select("doc_id", "size", "text_crc32")
    ) == row_multiset(expected)
    assert not any(
        keyword in str(sharded_df._jdf.queryExecution().executedPlan())
        for keyword in ("Python", "Arrow", "Pandas")
    )
