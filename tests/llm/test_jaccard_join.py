"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    row_multiset,
    documents,
    replace_random_words,
    kept,
    edge_case_documents,
    random_text,
)
from tickstar.llm import queries
from tickstar.llm.arrays import lengths_to_offsets, mix64
from tickstar.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tickstar.llm.pigeonhole import Partitioning
from tickstar.llm.shingles import compute_shingle_sets

FRAGMENTS = [*"aAbÉé\0\xa0   \t\x0b\r", "longword" * 2]


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(left: set, right: set, threshold: str) -> bool:
    return bool(left & right) and Fraction(
        len(left & right), len(left | right)
    ) >= Fraction(threshold)


def brute_force(rows: list, width: int, threshold: str) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    sets = [reference_shingles(text, width) for _, text in rows]
    groups = np.arange(len(rows))
    for i, j in combinations(range(len(rows)), 2):
        if is_similar(sets[i], sets[j], threshold):
            groups[np.isin(groups, groups[[i, j]])] = groups[[i, j]].min()
    return [
        (row[0], len(shingles), rows[group][0])
        for row, shingles, group in zip(rows, sets, groups)
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=2, max_size=4)
)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    hashes, offsets = compute_shingle_sets(pa.array(texts), 3)
    hashed = list(map(set, np.split(hashes, offsets[1:-1])))
    expected = [reference_shingles(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert len(hashed[0] & hashed[1]) == len(expected[0] & expected[1])


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.85", "1"])
def test_candidates_include_all_similar_pairs(threshold):
    rng, sets = random.Random(1), []
    for size in [*range(1, 30), 60, 93, 140] * 5:
        noise = rng.sample(range(size + size // 6 + 1), rng.randint(0, size // 6 + 1))
        sets.append(set(range(size)) ^ set(noise) or {0})
    sets.sort(key=len)
    elements = np.concatenate(
        [np.sort(mix64(np.array(list(members), np.uint64) + 1)) for members in sets]
    )
    candidates = Partitioning(float(threshold)).candidates(
        elements, lengths_to_offsets(list(map(len, sets)))
    )
    candidate_pairs = {(j, i) for i, neighbors in candidates for j in neighbors}
    all_pairs = combinations(range(len(sets)), 2)
    similar_pairs = {
        (i, j) for i, j in all_pairs if is_similar(sets[i], sets[j], threshold)
    }
    assert similar_pairs and similar_pairs <= candidate_pairs


def test_groups_spanning_multiple_blocks_match_brute_force(spark):
    edit_chain = [random_text(1, 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    texts = [
        *edit_chain,
        *(
            replace_random_words(random_text(2, 100), seed, seed % 4)
            for seed in range(60)
        ),
        *(f"{random_text(3, 30)} {random_text(seed, seed % 9)}" for seed in range(40)),
        *(random_text(4, num_words) for num_words in (20, 23, 24, 40)),
        *["one two", "ONE\ttwo", "two one", "one two three"],
    ]
    ids = random.Random(1).sample(range(1000), len(texts))
    rows = [*zip(ids, texts), *edge_case_documents()]
    groups_df = near_duplicate_groups(
        documents(spark, rows), shingle_words=4, threshold=0.85, block_shingles=2048
    )
    assert row_multiset(groups_df) == row_multiset(brute_force(rows, 4, "0.85"))


def test_drop_keeps_one_row_per_group_and_all_blank_documents(spark):
    near_duplicates = [
        (doc_id, replace_random_words(random_text(1, 200), doc_id, 1))
        for doc_id in (5, 3, 8)
    ]
    rows = [
        *near_duplicates,
        near_duplicates[0],
        (9, replace_random_words(random_text(9004, 30_000), 1, 300)),
        *edge_case_documents(),
    ]
    expected = {row for row in rows if row[0] not in (5, 8, 9004)}
    assert kept(drop_near_duplicates(documents(spark, rows))) == row_multiset(expected)


def test_query_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = brute_force(list(zip(table["doc_id"], table["text"])), 4, "0.85")
    assert row_multiset(queries.jaccard_join(spark, small_dir)) == row_multiset(
        expected
    )
