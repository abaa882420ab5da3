"""Tests for suffix sorting and substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    row_multiset,
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)
from tickstar.llm import queries
from tickstar.llm.repeats import remove_duplicate_substrings
from tickstar.llm.suffix_order import sort_suffixes


def brute_force(rows: list, length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                doc_id,
                len(text),
                tuple(map(tuple, spans)),
                np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list, length: int, skew_threshold: int
) -> None:
    actual = remove_duplicate_substrings(
        documents(spark, rows), length, skew_threshold
    ).collect()
    assert row_multiset(
        (*row[:2], tuple(row.spans), bytes(row.kept)) for row in actual
    ) == row_multiset(brute_force(rows, length))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"banana" * 4])
        | st.binary(max_size=3),
        max_size=40,
    ),
    st.integers(1, 10),
    st.integers(1, 16),
)
def test_sort_suffixes_matches_naive_suffix_array(parts, window, modulus):
    text = b"".join(parts) + b"a"
    suffix_array = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text)), window, modulus
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("crowded_from", [1024, 2])
def test_deduplicates_shared_passages_copies_and_periodic_text(spark, crowded_from):
    passage = random_text(1, 60)
    min_length_passage = random_text(2, 60).encode("ascii", "ignore").decode()[:200]
    rows = [
        *(
            (i, f"{random_text(i + 10, 20)} {passage} {random_text(i + 50, 20)}")
            for i in range(20)
        ),
        *(
            (100 + i, replace_random_words(random_text(3, 300), i, 4))
            for i in range(10)
        ),
        *[
            (150, random_text(5, 100)),
            (151, random_text(5, 100)),
            (152, random_text(5, 60)),
            (153, "too short"),
            (154, "too short"),
        ],
        *[
            (200, f"<{min_length_passage}>"),
            (201, f"[{min_length_passage}]"),
            (202, f"({min_length_passage[:199]})"),
            (203, min_length_passage[:100]),
            (204, min_length_passage[100:]),
        ],
        *[
            (300, "x" * 200),
            (301, "y" * 201),
            (302, "abc" * 2000),
            (303, f"{random_text(4, 40)} and {random_text(4, 40)}"),
        ],
        *edge_case_documents(),
    ]
    assert_matches_brute_force(spark, rows, 200, crowded_from)


@pytest.mark.parametrize("length, crowded_from", [(1, 1024), (13, 40)])
def test_deduplicates_short_strings_over_binary_alphabet(spark, length, crowded_from):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))) + chr(200 + doc_id))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(spark, rows, length, crowded_from)


def test_handles_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, []), 200).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(
            list(zip(table["doc_id"], table["text"])), 200
        )
    ]
    assert row_multiset(queries.repeated_passages(spark, small_dir)) == row_multiset(
        expected
    )
