"""Suffix sorting by prefix-free parsing (Boucher et al., "Prefix-free parsing for building big BWTs").

The text is split into phrases wherever the rolling hash of a short window is a multiple of a modulus, and adjacent
phrases overlap by that window. Repetitive text yields few distinct phrases. No phrase suffix longer than the window
is a prefix of another, so text suffixes can be compared by their phrase suffixes, with ties broken by the sequences
of phrases that follow. Only the dictionary and the parse need sorting, not the text.
"""

from __future__ import annotations

import numpy as np

from tickstar.llm.arrays import (
    binary_array,
    binary_buffers,
    uint64_windows,
    prefix_byte_masks,
    lengths_to_offsets,
    is_run_start,
    lengths_to_group_ids,
    rolling_hashes,
    spans,
)
from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

_KEY_BYTES = 7


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, window: int = 4, modulus: int = 16
) -> np.ndarray:
    """Return the indices that sort the suffixes at ``starts`` ascending. ``text`` must be under 2**31 bytes."""
    triggers = np.flatnonzero(rolling_hashes(text, window)[1:] % modulus == 0) + 1
    phrase_starts = np.append(0, triggers)
    lengths = np.append(triggers + window, len(text)) - phrase_starts
    phrases = binary_array(
        text[spans(phrase_starts, lengths)], lengths_to_offsets(lengths)
    ).dictionary_encode()

    dictionary, offsets = binary_buffers(phrases.dictionary)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(dictionary)
    )
    key_lengths = np.minimum(suffix_lengths, _KEY_BYTES)
    keys = (
        uint64_windows(dictionary) & prefix_byte_masks(key_lengths)
    ).byteswap() | key_lengths.astype(np.uint64)
    dictionary_ranks = _compute_suffix_ranks(keys, _KEY_BYTES, suffix_lengths)

    entry_offsets = offsets[phrases.indices.to_numpy()]
    parse_ranks = _compute_suffix_ranks(
        dictionary_ranks[entry_offsets], 1, np.arange(len(entry_offsets), 0, -1)
    )

    phrase_idx = lengths_to_group_ids(np.diff(phrase_starts, append=len(text)))[starts]
    phrase_suffix_ranks = dictionary_ranks[
        starts + (entry_offsets - phrase_starts)[phrase_idx]
    ]
    return np.argsort(phrase_suffix_ranks << 32 | parse_ranks[phrase_idx + 1])


def prefix_matches_next(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return whether each pair of consecutive suffixes in ``starts`` shares its first ``length`` bytes."""
    windows = uint64_windows(text) & prefix_byte_masks(length)
    step = min(length, 8)
    candidates = np.arange(len(starts) - 1)
    left_starts = starts[:-1]
    right_starts = starts[1:]
    for offset in (length - step, *range(0, length - step, step)):
        is_equal = windows[offset:].take(left_starts) == windows[offset:].take(
            right_starts
        )
        if not is_equal.all():
            candidates = candidates[is_equal]
            left_starts = left_starts[is_equal]
            right_starts = right_starts[is_equal]
    return np.bincount(candidates, minlength=len(starts) - 1) > 0


def _compute_suffix_ranks(
    keys: np.ndarray, depth: int, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Compute the inverse suffix array of concatenated strings by prefix doubling.

    ``keys`` order the suffixes by their first ``depth`` symbols. Ranks start at 1, equal suffixes share a rank, and
    a trailing 0 represents the empty suffix. Each pass sorts only the suffixes that are still tied.
    """
    end = len(keys)
    ranks = np.zeros(end + 1, np.int64)
    tied = np.arange(end)
    sorted_positions = np.arange(1, end + 1)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_first = is_run_start(keys[order])
        ranks[tied] = np.maximum.accumulate(sorted_positions * is_first)
        unresolved = np.flatnonzero(
            ~(is_first & np.append(is_first[1:], True))
            & (suffix_lengths[tied] >= depth)
        )
        tied = tied[unresolved]
        sorted_positions = sorted_positions[unresolved]
        keys = (
            ranks[tied] << 32
            | ranks[np.where(suffix_lengths[tied] > depth, tied + depth, end)]
        )
        depth *= 2
    return ranks
