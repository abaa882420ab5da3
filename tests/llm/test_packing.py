"""Tests that sequence packing preserves all tokens, respects capacity and improves on best-fit decreasing."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import row_multiset, documents, edge_case_documents, random_text
from tests.llm.test_tokens import BYTE_BPE, reference_token_ids
from tickstar.llm import queries
from tickstar.llm.bin_search import best_fit_decreasing, improve_packing
from tickstar.llm.packing import pack_documents
from tickstar.llm.tokens import resolve_tokenizer_path


def expected_pieces(text: str | None, capacity: int) -> list[np.ndarray]:
    ids = np.array([*reference_token_ids(BYTE_BPE, text), 2], "<u4")
    return np.split(ids, range(len(ids) % capacity or capacity, len(ids), capacity))


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_local_search_preserves_items_and_never_worsens_packing(sizes):
    initial_bins = best_fit_decreasing(sizes, 40)
    improved_bins = improve_packing([list(items) for items in initial_bins], 40)
    assert sorted(chain(*improved_bins)) == sorted(sizes) and all(
        0 < sum(items) <= 40 for items in improved_bins
    )
    assert sum(sum(items) ** 2 for items in improved_bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


def test_swaps_reduce_bin_count_below_best_fit():
    initial_bins = best_fit_decreasing([5, 4, 4, 3, 2, 2], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, improve_packing(initial_bins, 10))) == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_local_search_is_near_optimal_on_triplets():
    rng, sizes = random.Random(1), []
    for _ in range(300):
        first_size = rng.randint(380, 490)
        second_size = rng.randint(250, 260)
        sizes += [first_size, second_size, 1000 - first_size - second_size]
    initial_bins = best_fit_decreasing(sizes, 1000)
    assert len(initial_bins) > 340 and len(improve_packing(initial_bins, 1000)) < 325


def test_sequences_contain_every_piece_at_its_recorded_offset(spark):
    rows = [
        *((doc_id, random_text(doc_id, doc_id % 90)) for doc_id in range(120)),
        (200, " the" * 255),
        *edge_case_documents(),
    ]
    packed = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(BYTE_BPE),
        capacity=128,
        end_id=2,
        group_pieces=50,
    )
    actual = []
    for sequence in packed.sequences().collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sum(part.length for part in sequence.parts) <= 128
        actual += [
            (part.doc_id, part.piece, *ids[part.offset : part.offset + part.length])
            for part in sequence.parts
        ]
    expected = [
        (doc_id, i, *ids)
        for doc_id, text in rows
        for i, ids in enumerate(expected_pieces(text, 128))
    ]
    assert row_multiset(actual) == row_multiset(expected)


def test_handles_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), resolve_tokenizer_path(BYTE_BPE), 128, 2)
        .sequences()
        .collect()
        == []
    )


def test_query_matches_tokenizer_and_achieves_high_fill_rate(spark, small_dir):
    expected = []
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        pieces = expected_pieces(row["text"], 1024)
        for i, ids in enumerate(pieces):
            expected.append(
                (row["doc_id"], i, sum(map(len, pieces[:i])), len(ids), zlib.crc32(ids))
            )
    placements = queries.packing(spark, small_dir).collect()
    seq_lengths = defaultdict(int)
    assert row_multiset(row[:5] for row in placements) == row_multiset(expected)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) == 1024 and sum(
        seq_lengths.values()
    ) > 0.98 * 1024 * len(seq_lengths)
