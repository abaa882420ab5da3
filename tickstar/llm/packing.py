"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

Token ids are materialized once; only piece lengths are shuffled. Pieces shorter than a full sequence are sorted by
length and assigned to groups round-robin, so every group has a similar length distribution and packs nearly as
well as the whole corpus would. Each group is then bin-packed by a single task (see ``bin_search``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.arrays import (
    binary_array,
    split_batches_by_bytes,
    lengths_to_offsets,
    lengths_to_group_ids,
    spans,
)
from tickstar.llm.bin_search import best_fit_decreasing, improve_packing
from tickstar.llm.documents import ROW_KEY, select_keyed_texts
from tickstar.llm.ordering import numbered
from tickstar.llm.tokens import Vocabulary
from tickstar.session import register_pickle_by_value
from tickstar.sources.scratch import materialize

register_pickle_by_value(__name__)

# Packing usually runs last in a pipeline, when the executor JVMs have grown and leave little memory for Python.
_CHUNK_BYTES = 1 << 20
_CACHE_BYTES = 12 << 20


@dataclass(frozen=True)
class PackingResult:
    """Document pieces and their sequence assignments, with ``piece_id`` as the join key.

    ``pieces`` has ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    ``places`` has ``sequence_id`` and the ``offset`` in that sequence.
    """

    pieces: DataFrame
    places: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per sequence with its ``ids`` and ``parts`` (``offset``, ``length``, ``doc_id``, ``piece``)."""
        joined = self.pieces.join(self.places, "piece_id")
        return joined.groupBy("sequence_id").agg(
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
            F.expr(
                "sort_array(collect_list(struct(offset, length, doc_id, piece))) AS parts"
            ),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    group_pieces: int = 8192,
) -> PackingResult:
    """Tokenize each text, append ``end_id``, and pack the results into sequences of at most ``capacity`` tokens.

    Longer documents are split into pieces of ``capacity`` tokens; only the first may be shorter. A task packs at most
    ``group_pieces`` pieces at a time. A null or empty text yields only ``end_id``. Every row is packed, including
    those with null or duplicate ids; ties in length are broken by id and text. Other columns are ignored, and empty
    input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path, _CACHE_BYTES)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
            ids, offsets = vocabulary.encoder().encode(chunk["text"])
            yield _split_into_pieces(
                chunk["row_key"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )

    tokenized = select_keyed_texts(docs).mapInArrow(
        tokenize_and_split, f"{ROW_KEY}, piece int, start long, length long, ids binary"
    )
    pieces = materialize(
        tokenized.withColumn("piece_id", F.monotonically_increasing_id())
    )
    ranked = numbered(
        pieces.select("length", "row_key", "piece", "piece_id"),
        ["length", "row_key", "piece"],
        "rank",
    )
    short_pieces = ranked.where(F.col("length") < capacity)
    num_groups = max(-(-short_pieces.count() // group_pieces), 1)

    def sort_and_pack(group: pa.Table) -> pa.Table:
        return _pack_group(group.sort_by("rank"), capacity)

    partitioned = short_pieces.selectExpr(
        "piece_id", "length", "rank", f"rank % {num_groups} AS hand"
    ).repartition(num_groups, "hand")
    short_placements = partitioned.groupBy("hand").applyInArrow(
        sort_and_pack, "piece_id long, sequence_id long, offset long"
    )
    full_placements = ranked.where(F.col("length") == capacity).selectExpr(
        "piece_id", "rank", "0L"
    )
    output_pieces = pieces.select(
        "piece_id", "row_key.doc_id", "piece", "start", "length", "ids"
    )
    return PackingResult(output_pieces, short_placements.union(full_placements))


def _split_into_pieces(
    row_keys: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    row_idx = lengths_to_group_ids(piece_counts)
    piece_idx = spans(0, piece_counts)
    ends = doc_lengths[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "row_key": row_keys.take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": binary_array(
                ids.astype("<i4", copy=False), lengths_to_offsets(lengths)
            ),
        }
    )


def _pack_group(sorted_pieces: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one length-sorted group. A sequence's id is the rank of its first piece, so it is globally unique."""
    bins = improve_packing(
        best_fit_decreasing(sorted_pieces["length"].to_pylist(), capacity), capacity
    )
    piece_counts = np.array(list(map(len, bins)))
    lengths = np.fromiter(chain(*bins), np.int64)
    row_idx = np.argsort(np.argsort(lengths, kind="stable"))
    bin_starts = np.repeat(lengths_to_offsets(piece_counts)[:-1], piece_counts)
    offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "piece_id": sorted_pieces["piece_id"].take(row_idx),
            "sequence_id": sorted_pieces["rank"].take(row_idx[bin_starts]),
            "offset": offsets[:-1] - offsets[bin_starts],
        }
    )
