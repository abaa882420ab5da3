"""Sets of word shingles, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickstar.llm.arrays import (
    binary_buffers,
    uint64_windows,
    prefix_byte_masks,
    lengths_to_offsets,
    is_run_start,
    lengths_to_group_ids,
    mix64,
    spans,
)
from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

# An odd number near 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each non-null text as a flat array and per-text offsets.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    yields one shingle, and a text with no words yields none.
    """
    data, offsets = binary_buffers(pc.ascii_lower(texts))
    starts, ends = _find_word_ranges(data, offsets)
    word_counts = np.diff(np.searchsorted(starts, offsets))

    # Zero padding after each text fills out short texts and keeps shingles from crossing text boundaries.
    padded_offsets = lengths_to_offsets(word_counts + width)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[spans(padded_offsets[:-1], word_counts)] = _hash_words(
        data, starts, ends - starts
    )
    window_hashes = word_hashes.copy()
    for shift in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes[:-shift] += word_hashes[shift:]
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = mix64(window_hashes[spans(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def _find_word_ranges(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in 8-byte chunks, mixing each chunk with the number of bytes remaining in its word."""
    windows = uint64_windows(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[positions] & prefix_byte_masks(remaining))
            + remaining.astype(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_words] - 1) // 8
    word_idx = long_words[lengths_to_group_ids(extra_chunk_counts)]
    chunk_offsets = 8 * spans(1, extra_chunk_counts)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return hashes
