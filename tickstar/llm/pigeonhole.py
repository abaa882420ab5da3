"""Exact set similarity search by partitioning the element universe (Deng et al., "An Efficient Partition Based
Method for Exact Set Similarity Joins").

Two sets that meet a Jaccard threshold have a bounded symmetric difference. If the hash range is split into more
segments than that bound, some segments must match exactly (the pigeonhole principle). A set missed by an exact probe
of a segment differs there by at least one element; one also missed by the 1-deletion probe differs by at least two.
Each set can choose its cheapest probes, as long as together they imply more differences than the bound allows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tickstar.llm.arrays import (
    lengths_to_offsets,
    lengths_to_group_ids,
    mix64,
    spans,
    range_sums,
)
from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BAND_GROWTH = Fraction(3, 2)
# Extra segments beyond the required minimum let a set skip its empty and most frequent segments.
_SPARE_SHARE, _SPARE_SEGMENTS = 0.15, 2


@dataclass(frozen=True)
class Segments:
    """Sets segmented once per *placement*: in their own size band, then in the next if it could hold a similar set."""

    placements: np.ndarray
    """Number of placements per set."""
    counts: np.ndarray
    """Number of segments per placement."""
    must_share: np.ndarray
    """Minimum number of segments a similar set must match, per placement."""
    signatures: np.ndarray
    """Signature of each segment: a hash of its band and index, plus the sum of its elements."""
    starts: np.ndarray
    """Index of each segment's first element."""
    sizes: np.ndarray
    """Number of elements per segment."""


class Partitioning:
    """Size bands and segment counts for a Jaccard threshold. Each pair is compared in the larger set's band."""

    def __init__(self, threshold: float):
        ratio = Fraction(threshold).limit_denominator(10_000)
        if not 0 < ratio <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._parts, self._whole = ratio.as_integer_ratio()
        band_edges = [1]
        while band_edges[-1] < (1 << 31) / ratio:
            band_edges.append(math.ceil(band_edges[-1] * max(_BAND_GROWTH, 1 / ratio)))
        self._tops = np.array(band_edges[1:]) - 1
        max_diff = self._max_difference(self._tops, self._tops)
        self._counts = (
            (max_diff * (1 + _SPARE_SHARE)).astype(np.int64) + 1 + _SPARE_SEGMENTS
        )

    def cut(self, elements: np.ndarray, offsets: np.ndarray) -> Segments:
        """Split the sorted sets delimited by ``offsets`` into segments. Empty sets have no placements."""
        sizes = np.diff(offsets)
        max_match_size = sizes * self._whole // self._parts
        primary_band = np.searchsorted(self._tops, sizes)
        placements = (sizes > 0) * (1 + (max_match_size > self._tops[primary_band]))
        set_ids = lengths_to_group_ids(placements)
        bands = spans(primary_band, placements)
        counts = self._counts[bands]
        max_diff = self._max_difference(
            sizes[set_ids], np.minimum(max_match_size[set_ids], self._tops[bands])
        )

        segment_offsets = lengths_to_offsets(counts)
        lower_bounds = spans(0, counts).astype(np.uint64) * np.repeat(
            ~np.uint64(0) // counts.astype(np.uint64), counts
        )
        starts = np.repeat(offsets[set_ids], counts)
        for lo, hi, seg_lo, seg_hi in zip(
            offsets[set_ids],
            offsets[set_ids + 1],
            segment_offsets[:-1],
            segment_offsets[1:],
        ):
            starts[seg_lo:seg_hi] += elements[lo:hi].searchsorted(
                lower_bounds[seg_lo:seg_hi]
            )
        ends = np.roll(starts, -1)
        ends[segment_offsets[1:] - 1] = offsets[set_ids + 1]
        segment_id_hashes = mix64(spans(bands << 32, counts).astype(np.uint64))
        signatures = segment_id_hashes + range_sums(elements, starts, ends)
        return Segments(
            placements, counts, counts - max_diff, signatures, starts, ends - starts
        )

    def candidates(
        self, elements: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index and its candidates among earlier sets. Sets must be non-empty and ascending in size."""
        sizes = np.diff(offsets)
        segments = self.cut(elements, offsets)
        set_ids = np.repeat(lengths_to_group_ids(segments.placements), segments.counts)
        segment_ids = lengths_to_group_ids(segments.sizes)
        deletion_offsets = lengths_to_offsets(segments.sizes)
        deletions = (
            segments.signatures[segment_ids]
            - elements[spans(segments.starts, segments.sizes)]
        )
        exact_index = _InvertedIndex(segments.signatures, set_ids)
        deletion_index = _InvertedIndex(deletions, set_ids[segment_ids])

        exact_hits = exact_index.look_up(segments.signatures)
        subset_hits = exact_index.look_up(deletions)
        superset_hits = deletion_index.look_up(segments.signatures)
        deletion_cost = superset_hits[1] + range_sums(
            subset_hits[1], deletion_offsets[:-1], deletion_offsets[1:]
        )
        # Clamp the 1-deletion probe's cost to at least the exact probe's, so it is never selected on its own.
        costs = np.stack(
            [exact_hits[1] - 1, np.maximum(exact_hits[1] - 1, deletion_cost)]
        )

        primary_idx = lengths_to_offsets(segments.placements)[:-1]
        segment_offsets = lengths_to_offsets(segments.counts)
        probes_needed = self._max_difference(sizes, sizes) + 1
        min_candidate_id = np.searchsorted(sizes * self._whole, sizes * self._parts)
        for set_id, (start, count) in enumerate(
            zip(segment_offsets[primary_idx], segments.counts[primary_idx])
        ):
            cheapest = np.argsort(
                costs[:, start : start + count], axis=None, kind="stable"
            )[: probes_needed[set_id]]
            exact_probes = start + cheapest[cheapest < count]
            deletion_probes = start + cheapest[cheapest >= count] - count
            is_candidate = np.zeros(len(sizes), bool)
            is_candidate[exact_index.sets(exact_hits[:, exact_probes])] = True
            is_candidate[deletion_index.sets(superset_hits[:, deletion_probes])] = True
            is_candidate[
                exact_index.sets(
                    subset_hits[
                        :,
                        spans(
                            deletion_offsets[deletion_probes],
                            segments.sizes[deletion_probes],
                        ),
                    ]
                )
            ] = True
            yield set_id, min_candidate_id[set_id] + np.flatnonzero(
                is_candidate[min_candidate_id[set_id] : set_id]
            )

    def is_similar(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each intersection size meets the Jaccard threshold, using exact integer arithmetic."""
        return overlap * self._whole >= (size + other_sizes - overlap) * self._parts

    def _max_difference(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        return (
            (sizes + other_sizes)
            * (self._whole - self._parts)
            // (self._whole + self._parts)
        )


class _InvertedIndex:
    """Inverted index from signatures to set ids."""

    def __init__(self, signatures: np.ndarray, set_ids: np.ndarray):
        order = np.argsort(signatures)
        self._signatures = signatures[order]
        self._sets = set_ids[order]

    def look_up(self, signatures: np.ndarray) -> np.ndarray:
        """Return a (2, n) array with the start offset and length of each signature's posting list."""
        order = np.argsort(signatures)
        posting_ranges = np.empty((2, len(signatures)), np.int64)
        starts, ends = (
            np.searchsorted(self._signatures, signatures[order], side)
            for side in ("left", "right")
        )
        posting_ranges[:, order] = starts, ends - starts
        return posting_ranges

    def sets(self, posting_ranges: np.ndarray) -> np.ndarray:
        """Return the set ids in the given posting lists."""
        return self._sets[spans(*posting_ranges)]
