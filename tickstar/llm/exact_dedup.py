"""Exact deduplication with a two-pass Bloom filter, so that only candidate duplicates are shuffled.

Texts are compared by SHA-256 after lower-casing A-Z; null is treated as an empty string.

The first pass sets each hash's bits in a filter with two bit planes, ``seen`` and ``twice``. Each task builds partial
filters, which are merged by bucket on the executors, so no single node holds the full filter. Only the words
of ``twice`` that can match a hash are folded into a second filter of bounded size, which is broadcast. In the second
pass, a row that does not match it is guaranteed to be unique and skips the shuffle. False positives, which become more
frequent once the size limit is reached, increase shuffle volume but never change the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.llm.arrays import binary_buffers, pack_by_bucket, flat
from tickstar.llm.documents import limit_arrow_batch_size, deduplicate_by, text_or_empty
from tickstar.operators.totals import with_group_aggregates
from tickstar.session import register_pickle_by_value, shuffle_partitions
from tickstar.sources.scratch import materialize

register_pickle_by_value(__name__)

MAX_FILTER_BYTES = 64 << 20

_HASHES_PER_WORD = 4
_WORDS_PER_BUCKET = 1 << 18
_BATCHES_PER_FILTER = 64


def exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Among duplicates, the row with the largest id is kept; null ids sort lowest. Exactly one row per group
    is marked ``kept``, even if that id is repeated. Texts are hashed in full regardless of length, other columns
    are ignored, and empty input returns no rows.
    """
    row_no = F.monotonically_increasing_id().alias("row_no")
    hashes = materialize(
        limit_arrow_batch_size(docs).select("doc_id", _digest().alias("digest"), row_no)
    )
    is_candidate = _build_duplicate_filter(hashes, max_filter_bytes)("digest")
    sort_key = "struct(doc_id, row_no)"
    unique = hashes.where(~is_candidate).selectExpr(
        "*", f"{sort_key} AS winner", "1L AS group_size"
    )
    candidates = materialize(hashes.where(is_candidate))
    grouped = with_group_aggregates(
        candidates,
        "digest",
        "row_no",
        winner=("max", sort_key),
        group_size=("sum", "1L"),
    )
    return unique.unionByName(grouped).selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "row_no = winner.row_no AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all columns. A row hash breaks ties between equal ids."""
    hashes = materialize(limit_arrow_batch_size(docs).select(_digest().alias("digest")))
    is_candidate = _build_duplicate_filter(hashes, max_filter_bytes)(_digest())
    return docs.where(~is_candidate).union(
        deduplicate_by(docs, F.when(is_candidate, _digest()))
    )


def _digest() -> Column:
    return F.arrow_udf(_sha256, "binary")(text_or_empty())


def _sha256(texts: pa.Array) -> pa.Array:
    data, offsets = binary_buffers(pc.ascii_lower(texts))
    return pa.array(
        [hashlib.sha256(data[start:end]).digest() for start, end in pairwise(offsets)],
        pa.binary(),
    )


def _build_duplicate_filter(
    hashes: DataFrame, max_bytes: int
) -> Callable[[Column | str], Column]:
    """Build a Bloom filter UDF that matches every duplicated ``digest``, with few false positives."""
    spark = hashes.sparkSession
    num_words = 1 << (hashes.count() // _HASHES_PER_WORD).bit_length()
    num_buckets = max(shuffle_partitions(spark), num_words // _WORDS_PER_BUCKET)
    partial_filters = hashes.select("digest").mapInArrow(
        partial(_build_partial_filter, words=num_words, buckets=num_buckets),
        "bucket long, word array<long>, seen array<long>, twice array<long>",
    )
    duplicate_words = materialize(
        partial_filters.groupBy("bucket").applyInArrow(
            _duplicate_filter_words, "word long, bits long"
        )
    )

    # Both sizes are powers of two, so a modulo lookup still finds a hash's bits after folding.
    folded_size = 1 << min(
        duplicate_words.count().bit_length(), max(max_bytes // 8, 1).bit_length() - 1
    )
    folded = (
        duplicate_words.groupBy(F.expr(f"word % {folded_size} AS word"))
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(folded_size, np.int64)
    bits[folded["word"].to_numpy()] = folded["bits"].to_numpy()
    broadcast_filter = spark.sparkContext.broadcast(bits)

    def might_be_duplicate(digests: pa.Array) -> pa.Array:
        word_indices, masks = _bloom_positions(digests, min(folded_size, num_words))
        return pa.array(broadcast_filter.value[word_indices] & masks == masks)

    return F.arrow_udf(might_be_duplicate, "boolean")


def _bloom_positions(digests: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each hash's 64-bit word and its bitmask, which has one bit set per byte."""
    digest_bytes = binary_buffers(digests)[0].reshape(-1, 32)
    return (
        digest_bytes[:, :8].copy().view(np.int64).ravel() % words,
        (1 << (digest_bytes[:, 8:16] % 8)).view(np.int64).ravel(),
    )


def _build_partial_filter(
    batches: Iterator[pa.RecordBatch], words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero words of a task's partial filters, grouped by bucket."""
    for chunk in batched(batches, _BATCHES_PER_FILTER):
        word_indices, masks = _bloom_positions(
            pa.concat_arrays([batch["digest"] for batch in chunk]), words
        )
        word_indices, seen, twice = _merge_filter_words(
            word_indices, masks, np.zeros_like(masks)
        )
        yield pack_by_bucket(
            word_indices % buckets, word=word_indices, seen=seen, twice=twice
        )


def _duplicate_filter_words(planes: pa.Table) -> pa.Table:
    word_indices, _, twice = _merge_filter_words(
        flat(planes["word"]), flat(planes["seen"]), flat(planes["twice"])
    )
    can_match = twice.view(np.uint8).reshape(-1, 8).all(axis=1)
    return pa.table({"word": word_indices[can_match], "bits": twice[can_match]})


def _merge_filter_words(
    word_indices: np.ndarray, seen: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge entries by word index. Bits set in ``seen`` by two or more entries are also set in ``twice``."""
    order = np.argsort(word_indices)
    unique_indices, starts = np.unique(word_indices[order], return_index=True)
    seen = seen[order]
    twice = np.bitwise_or.reduceat(twice[order], starts)
    for bit in range(64):
        twice |= (np.add.reduceat((seen >> bit) & 1, starts) > 1).astype(
            np.int64
        ) << bit
    return unique_indices, np.bitwise_or.reduceat(seen, starts), twice
