"""Tests for exact deduplication against a simple group-by reference."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import duckdb
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    row_multiset,
    documents,
    kept,
    edge_case_documents,
    random_text,
)
from tickstar.llm import exact_dedup, queries
from tickstar.llm.exact_dedup import (
    MAX_FILTER_BYTES,
    drop_exact_duplicates,
    exact_duplicates,
)

ROWS = [
    *((doc_id, random_text(doc_id, 5)) for doc_id in range(200)),
    *((doc_id, "A third of ALL rows") for doc_id in range(200, 300)),
    (300, "a THIRD of all rows"),
    (301, "École"),
    (302, "école"),
    *edge_case_documents(),
]


def groups() -> dict[str, list]:
    rows_by_digest = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: (row[0] is not None, row[0])):
        rows_by_digest[
            hashlib.sha256((row[1] or "").encode().lower()).hexdigest()
        ].append(row)
    return rows_by_digest


@pytest.mark.parametrize("max_filter_bytes", [MAX_FILTER_BYTES, 8])
def test_keeps_largest_id_per_text_regardless_of_filter_saturation(
    spark, max_filter_bytes
):
    expected = [
        (doc_id, rows[-1][0], len(rows), row_number == len(rows), digest)
        for digest, rows in groups().items()
        for row_number, (doc_id, _) in enumerate(rows, 1)
    ]
    assert row_multiset(
        exact_duplicates(documents(spark, ROWS), max_filter_bytes)
    ) == row_multiset(expected)


def test_drop_keeps_one_complete_row_per_text(spark):
    assert kept(drop_exact_duplicates(documents(spark, ROWS))) == row_multiset(
        rows[-1] for rows in groups().values()
    )


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr(
        "id < 2000 AS repeats", "if(id < 2000, id % 1000, id) AS value"
    )
    hashes_df = hashes_df.selectExpr(
        "repeats", "unhex(sha2(string(value), 256)) AS digest"
    )
    candidates = row_multiset(
        hashes_df.where(
            exact_dedup._build_duplicate_filter(hashes_df, MAX_FILTER_BYTES)("digest")
        ).select("repeats")
    )
    assert candidates[True,] == 2000 and candidates[False,] < 180


def test_handles_empty_input(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = conn.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_dedup(spark, sample_dir), expected)
