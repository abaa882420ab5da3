"""Bin packing within a single task: best-fit decreasing followed by a swap-based local search.

A bin is a list of item sizes. The search accepts only moves that increase the sum of squared bin loads, which
shifts load from lighter bins to fuller ones and guarantees termination.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins, bins_by_space = [], _SizeIndex()
    for size in sorted(sizes, reverse=True):
        free_space = bins_by_space.lowest_from(size)
        if free_space is None:
            bins.append([])
        free_space, items = (
            (capacity, bins[-1])
            if free_space is None
            else (free_space, bins_by_space.take(free_space))
        )
        items.append(size)
        bins_by_space.put(free_space - size, items)
    return bins


def improve_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Move and swap items between underfull bins until no move helps or the bin count reaches its lower bound."""
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_exchange_pass(
        [items for items in bins if sum(items) < capacity], capacity
    ):
        bins = [items for items in bins if items]
    return bins


def _run_exchange_pass(bins: list[list[int]], capacity: int) -> bool:
    """Fill each bin, fullest first, from the bins not yet processed. Return whether any bin changed.

    The source bin is never fuller than the target, so every feasible exchange increases the sum of squared loads.
    """
    candidates = _SizeIndex()
    heap = []
    versions = [0] * len(bins)
    changed = False

    def enqueue_bin(bin_id: int) -> None:
        heapq.heappush(heap, (-sum(bins[bin_id]), bin_id, versions[bin_id]))
        for candidate in _exchange_candidates(bins[bin_id]):
            candidates.put(sum(candidate), (bin_id, versions[bin_id], candidate))

    for bin_id in sorted(range(len(bins)), key=lambda bin_id: -sum(bins[bin_id])):
        enqueue_bin(bin_id)
    while heap:
        _, target, version = heapq.heappop(heap)
        if version != versions[target] or not bins[target]:
            continue
        versions[target] += 1
        while exchange := _best_exchange(bins[target], candidates, capacity):
            size, outgoing = exchange
            source, version, incoming = candidates.take(size)
            if version == versions[source]:
                _swap_items(bins[target], outgoing, incoming)
                _swap_items(bins[source], incoming, outgoing)
                versions[source] += 1
                enqueue_bin(source)
                changed = True
    return changed


def _best_exchange(
    items: list[int], candidates: _SizeIndex, capacity: int
) -> tuple[int, tuple[int, ...]] | None:
    """Return the incoming size and the outgoing items (up to two) that increase this bin's load most, or None."""
    free_space = capacity - sum(items)
    best = None
    best_gain = 0
    for outgoing in [(), *_exchange_candidates(items)] if free_space else []:
        size = candidates.highest_up_to(sum(outgoing) + free_space)
        if size - sum(outgoing) > best_gain:
            best = (size, outgoing)
            best_gain = size - sum(outgoing)
    return best


def _exchange_candidates(items: list[int]) -> list[tuple[int, ...]]:
    """Return the distinct single items and item pairs in a bin."""
    counts = Counter(items)
    same_size_pairs = [(size, size) for size, count in counts.items() if count > 1]
    return [*zip(counts), *combinations(counts, 2), *same_size_pairs]


def _swap_items(
    items: list[int], outgoing: tuple[int, ...], incoming: tuple[int, ...]
) -> None:
    for size in outgoing:
        items.remove(size)
    items.extend(incoming)


class _SizeIndex:
    """Stacks keyed by size, with a bitset of the non-empty stacks for fast nearest-size lookups."""

    def __init__(self) -> None:
        self._stacks, self._in_use = defaultdict(list), 0

    def put(self, size: int, value: object) -> None:
        self._stacks[size].append(value)
        self._in_use |= 1 << size

    def take(self, size: int) -> object:
        if len(self._stacks[size]) == 1:
            self._in_use ^= 1 << size
        return self._stacks[size].pop()

    def lowest_from(self, size: int) -> int | None:
        upper_bits = self._in_use >> size
        return (
            size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )

    def highest_up_to(self, size: int) -> int:
        return (self._in_use & ((2 << size) - 1)).bit_length() - 1
