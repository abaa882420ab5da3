"""NumPy and Arrow building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ROW_BYTES = 16
# The multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in portions of about ``limit`` bytes of a text or binary column; at most that plus one row."""
    waiting, total = [], 0
    for batch in batches:
        offsets = total + lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        portion_of, total = offsets // limit, offsets[-1]
        for first, end in pairwise(run_offsets(portion_of[:-1])):
            waiting.append(batch[first:end])
            if portion_of[end] > portion_of[first]:
                yield pa.concat_batches(waiting)
                waiting = []
    if waiting:
        yield pa.concat_batches(waiting)
    # A worker serves many tasks, and its allocators would hold on to the peak memory of each.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Batches sorted by an integer column, cut anew into at most ``rows`` rows. Only a larger group is split."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        while len(held) > rows:
            cut = run_offsets(held[column][: rows + 1].to_numpy())[-2] or rows
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held:
        yield held


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary array without nulls, not copied, and the borders of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    borders = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[borders[0] : borders[-1]],
        borders - borders[0],
    )


def binary_array(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The memory of ``values`` as one binary value between each two borders."""
    offsets = borders.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, borders: np.ndarray) -> pa.ListArray:
    """One list between each two borders."""
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), values)


def pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row of lists per ``bucket``. Many small values cross a shuffle far cheaper this way than as rows."""
    order = pc.sort_indices(bucket).to_numpy()
    borders = run_offsets(bucket[order])
    lists = {
        name: list_array(values[order], borders) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[borders[:-1]]].astype(np.int64), **lists}
    )


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The values of all lists, one after another."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Prefix sums from 0 to the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length - 1``, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_group_ids(lengths: np.ndarray) -> np.ndarray:
    """For consecutive groups of these lengths, the group of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The start of every run of equal values, and the end of the last."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each range of 64-bit values, wrapping around; 0 for an empty one."""
    running = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=running[1:])
    return running[ends] - running[starts]


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as a little-endian number, with zeros beyond the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def prefix_byte_masks(counts: np.ndarray | int) -> np.ndarray:
    """Masks that keep so many of ``eight_bytes``, at least one and at most all."""
    return ~np.uint64(0) >> (64 - 8 * np.minimum(counts, 8)).astype(np.uint64)


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at every position that has so many, built by doubling the window."""
    covered = min(length, 8)
    hashes = mix64(
        uint64_windows(data)[: max(len(data) - covered + 1, 0)]
        & prefix_byte_masks(covered)
    )
    while covered < length:
        step = min(covered, length - covered)
        hashes = hashes[:-step] * (_MIX_FIRST + np.uint64(2 * covered)) + hashes[step:]
        covered += step
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit values in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values
