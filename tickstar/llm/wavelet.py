"""Token shard file format: a wavelet matrix with block-compressed bit planes.

Plane 0 holds the most significant bit of every token. The tokens are then stably sorted by that bit, plane 1 holds
their next bit, and so on (Claude, Navarro and Ordóñez, "The Wavelet Matrix"). The number of set bits before each
block is precomputed, so accessing or counting a token reads one or two blocks per plane, regardless of shard size.

File layout (everything before the blocks is stored as little-endian 64-bit integers):

    magic, token count, plane count, document count
    document ids, their validity flags, and document offsets into the tokens (documents + 1)
    per plane, the number of set bits before each block (blocks + 1)
    the byte offsets of all blocks (planes * blocks + 1)
    the blocks, each a Zstandard frame of ``BLOCK_BITS`` bits
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard

from tickstar.llm.arrays import lengths_to_offsets
from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BITS = 1 << 16

_MAGIC = int.from_bytes(b"WAVELET1", "little")


def encode_shard(tokens: np.ndarray, doc_ids: pa.Array, offsets: np.ndarray) -> bytes:
    """Serialize documents to the shard format. ``offsets`` gives the document boundaries in ``tokens``."""
    max_token = int(tokens.max(initial=1))
    values = tokens.astype(np.min_scalar_type(max_token))
    block_ranks = []
    blocks = []
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    for shift in reversed(range(max_token.bit_length())):
        bits = (values & (1 << shift)) != 0
        packed = np.packbits(bits)
        starts = np.arange(0, len(packed), BLOCK_BITS // 8)
        block_ranks.append(
            lengths_to_offsets(
                np.add.reduceat(np.bitwise_count(packed), starts, dtype=np.int64)
            )
        )
        blocks += [
            compressor.compress(packed[start : start + BLOCK_BITS // 8])
            for start in starts
        ]
        values = np.concatenate([values.compress(~bits), values.compress(bits)])
    preamble = [_MAGIC, len(tokens), len(block_ranks), len(doc_ids)]
    header = [
        preamble,
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
        offsets,
        *block_ranks,
        lengths_to_offsets(list(map(len, blocks))),
    ]
    return b"".join(
        [*(np.asarray(section).astype("<i8").tobytes() for section in header), *blocks]
    )


class Shard:
    """Access, rank and select queries on an open shard file. Each query reads only the blocks it needs."""

    def __init__(self, file: pa.NativeFile):
        def read_int64s(count: int) -> np.ndarray:
            return np.frombuffer(file.read(8 * count), "<i8")

        magic, self.size, plane_count, doc_count = read_int64s(4).tolist()
        if magic != _MAGIC:
            raise ValueError("This is not a token shard.")
        self._blocks = -(-self.size // BLOCK_BITS)
        self.doc_ids = pa.array(
            read_int64s(doc_count), mask=read_int64s(doc_count) == 0
        )
        self.borders = read_int64s(doc_count + 1)
        self._ones = read_int64s(plane_count * (self._blocks + 1)).reshape(
            plane_count, -1
        )
        self._zeros = self.size - self._ones[:, -1]
        self._offsets = read_int64s(plane_count * self._blocks + 1) + file.tell()
        self._file = file
        self._planes = range(plane_count)
        self._decompressor = zstandard.ZstdDecompressor()

    def tokens(self) -> np.ndarray:
        """Decode all tokens by inverting the stable sorts, from the last plane to the first."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self._planes)) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = self._bits(plane, range(self._blocks))
            zero_count = self._zeros[plane]
            unsorted = np.empty_like(values)
            unsorted[np.flatnonzero(~bits)] = values[:zero_count]
            unsorted[np.flatnonzero(bits)] = values[zero_count:] | (1 << shift)
            values = unsorted
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        tokens = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            ranks, next_ranks = self._rank(plane, np.stack([positions, positions + 1]))
            tokens = 2 * tokens + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return tokens

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count a token's occurrences in ``[start, end)``, which defaults to the whole shard."""
        lower, upper = self._descend(token, start, self.size if end is None else end)
        return int(upper - lower)

    def find(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        positions = np.arange(*self._descend(token, 0, self.size))
        for shift, plane in enumerate(reversed(self._planes)):
            bit = bool(token >> shift & 1)
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def _descend(self, token: int, start: int, end: int) -> np.ndarray:
        """Map a token's occurrences in ``[start, end)`` to the range they occupy after the last plane's sort."""
        bounds = np.array(
            [start, end] if 0 <= token < 1 << len(self._planes) else [0, 0]
        )
        for plane, shift in enumerate(reversed(self._planes)):
            ranks = self._rank(plane, bounds)
            bounds = (
                self._zeros[plane] + ranks if token >> shift & 1 else bounds - ranks
            )
        return bounds

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        ranks = self._ones[plane, blocks]
        for block in np.unique(blocks[bit_offsets > 0]):
            in_block = blocks == block
            ranks[in_block] += lengths_to_offsets(self._bits(plane, [block]))[
                bit_offsets[in_block]
            ]
        return ranks

    def _select(self, plane: int, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (zero-based) occurrence of ``bit`` for each k in ``ranks``."""
        block_ranks = (
            self._ones[plane, :-1]
            if bit
            else np.arange(self._blocks) * BLOCK_BITS - self._ones[plane, :-1]
        )
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        positions = blocks * BLOCK_BITS
        for block in np.unique(blocks):
            in_block = blocks == block
            positions[in_block] += np.flatnonzero(self._bits(plane, [block]) == bit)[
                ranks[in_block] - block_ranks[block]
            ]
        return positions

    def _bits(self, plane: int, blocks: Iterable[int]) -> np.ndarray:
        offsets = self._offsets[plane * self._blocks :]
        bits = [np.empty(0, np.uint8)]
        for block in blocks:
            frame = self._file.read_at(
                offsets[block + 1] - offsets[block], offsets[block]
            )
            packed = np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            bits.append(np.unpackbits(packed)[: self.size - block * BLOCK_BITS])
        return np.concatenate(bits).view(bool)
