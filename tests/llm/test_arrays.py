"""Tests that rebatching a task's Arrow batches preserves all rows and their order."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickstar.llm.arrays import split_batches_by_bytes, rebatch_by_group


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.binary(max_size=150), max_size=8), max_size=5))
def test_chunks_are_size_bounded_and_independent_of_input_batching(batches):
    def split_chunks(row_lists: list[list[bytes]]) -> list[list[bytes]]:
        input_batches = [
            pa.record_batch({"text": pa.array(rows, pa.binary())}) for rows in row_lists
        ]
        return [
            chunk["text"].to_pylist()
            for chunk in split_batches_by_bytes(input_batches, "text", 100)
        ]

    rows = sum(batches, [])
    assert (
        split_chunks(batches) == split_chunks([rows])
        and sum(split_chunks(batches), []) == rows
    )
    assert all(
        chunk and sum(map(len, chunk[:-1])) < 100 for chunk in split_chunks(batches)
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 9), max_size=40).map(sorted), st.integers(1, 10))
def test_rebatch_splits_only_oversized_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    chunks = [chunk["key"].to_pylist() for chunk in rebatch_by_group(batches, "key", 5)]
    assert sum(chunks, []) == keys and all(0 < len(chunk) <= 5 for chunk in chunks)
    assert all(
        sum(key in chunk for chunk in chunks) == 1
        for key in keys
        if keys.count(key) <= 5
    )
