"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

Equal substrings are adjacent in suffix order, so only suffixes that may share a prefix need to be sorted together.

1. The *minimizer* of a position (column ``anchor``) is the smallest rolling hash in the window starting there, so
   equal windows have equal minimizers. Consecutive positions with the same minimizer form a *segment*.
2. Segments whose minimizer occurs only once cannot contain duplicates and are filtered out. The rest are shuffled
   by minimizer, which makes each task's input highly repetitive. Identical documents are removed in full, and only
   one copy's segments are shuffled.
3. Each task sorts its suffixes by prefix-free parsing (``suffix_order``) and compares adjacent ones byte by byte.
4. A skewed minimizer is salted across several tasks. These tasks also emit one fingerprint per distinct
   substring, and counting the fingerprints finds duplicates across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.arrays import (
    binary_buffers,
    split_batches_by_bytes,
    rebatch_by_group,
    list_array,
    lengths_to_offsets,
    is_run_start,
    lengths_to_group_ids,
    rolling_hashes,
    run_offsets,
    spans,
)
from tickstar.llm.documents import ROW_KEY, select_keyed_texts
from tickstar.llm.suffix_order import prefix_matches_next, sort_suffixes
from tickstar.operators.totals import with_group_aggregates
from tickstar.session import register_pickle_by_value
from tickstar.sources.scratch import materialize

register_pickle_by_value(__name__)

_MINIMIZER_BYTES = 32
_SEGMENT_POSITIONS = 512
_SEGMENTS_PER_SORT = 2048
_SCAN_BYTES = 1 << 15
_CHUNK_BYTES = 4 << 20
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int, crowded_from: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Returns, per input row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive ``end``)
    and the ``kept`` bytes. Span boundaries may split a UTF-8 character. All occurrences are removed, including
    overlapping ones and those within one document; a substring never spans documents. ``crowded_from`` is the skew
    threshold: the occurrence count at which a minimizer is salted across tasks. It does not affect the result.

    Null text is treated as empty, and texts are never truncated. Null and duplicate ids pass through; a duplicate
    row counts as another occurrence of its text. Other columns are ignored, and empty input produces no rows.
    """
    if min_length < 1 or not 1 < crowded_from <= _SEGMENTS_PER_SORT:
        raise ValueError(
            f"min_length must be positive, and crowded_from between 2 and {_SEGMENTS_PER_SORT}."
        )
    keyed_docs = select_keyed_texts(docs)
    schema = f"{ROW_KEY}, row_no long, digest binary, start long, size long, anchor long, sightings long"
    numbered_docs = keyed_docs.withColumn("row_no", F.monotonically_increasing_id())
    segments = materialize(
        numbered_docs.mapInArrow(partial(_extract_segments, length=min_length), schema)
    )
    doc_index = materialize(_build_document_index(segments))

    candidates = _select_candidate_segments(segments, crowded_from).groupBy("row_no")
    candidates = candidates.agg(
        F.expr("collect_list(struct(start, size, lane, crowded)) AS wanted")
    )
    # Both joins with the texts require the same partitioning, so Spark shuffles the texts only once.
    duplicates = _find_duplicate_ranges(
        keyed_docs.join(
            doc_index.where("is_first_copy").join(candidates, "row_no"), "row_key"
        ),
        min_length,
    )
    full_range_expr = "array(struct(0L AS start, bigint(octet_length(text)) AS end))"
    return (
        keyed_docs.join(doc_index.join(duplicates, "row_no", "left"), "row_key", "left")
        .selectExpr(
            "row_key", "text", f"if(has_copies, {full_range_expr}, repeats) AS repeats"
        )
        .mapInArrow(
            _remove_ranges,
            "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        )
    )


def _build_document_index(segments: DataFrame) -> DataFrame:
    """Return one row per document that has segments, with its duplicate flags and the surrogate key ``row_no``."""
    first_segments = segments.where("start = 0").select("row_key", "row_no", "digest")
    with_counts = with_group_aggregates(
        first_segments,
        "digest",
        "row_no",
        first_copy=("min", "row_no"),
        copies=("sum", "1L"),
    )
    return with_counts.groupBy("row_key").agg(
        F.expr("min(row_no) AS row_no"),
        F.expr("any(row_no = first_copy) AS is_first_copy"),
        F.expr("any(copies > 1) AS has_copies"),
    )


def _find_duplicate_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Search the candidate segments in the ``wanted`` column and return sorted duplicate ranges per ``row_no``."""
    excerpt_expr = "struct(s.start, s.lane, s.crowded, substring(bytes, s.start + 1, s.size) AS excerpt)"
    fingerprint_window = "PARTITION BY fingerprint, if(fingerprint IS NULL, row_no, 0)"
    return (
        docs.selectExpr("row_no", "wanted", "binary(text) AS bytes")
        .selectExpr("row_no", f"inline(transform(wanted, s -> {excerpt_expr}))")
        .repartition("lane")
        .sortWithinPartitions("lane")
        .mapInArrow(
            partial(_search_duplicates, length=length),
            "row_no long, start long, end long, fingerprint binary",
        )
        .selectExpr("*", f"count(*) OVER ({fingerprint_window}) AS reports")
        .where("fingerprint IS NULL OR reports > 1")
        .groupBy("row_no")
        .agg(F.expr("sort_array(collect_set(struct(start, end))) AS repeats"))
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment with its byte range, its minimizer and the minimizer's occurrence count within it.

    A document's first segment also carries the ``digest`` of the full text.
    """
    for chunk in split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
        data, offsets = binary_buffers(chunk["text"])
        if len(data) < length:
            continue
        changes, minimizers, occurrences = _find_minimizer_changes(data, length)
        ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        splits = np.sort(np.concatenate([changes, offsets[:-1], ends]))
        row_idx = np.searchsorted(offsets[:-1], splits[:-1], "right") - 1
        segment_counts = -(-np.diff(splits) // _SEGMENT_POSITIONS) * (
            splits[:-1] < ends[row_idx]
        )
        run_idx = lengths_to_group_ids(segment_counts)
        row_idx = row_idx[run_idx]
        starts = splits[run_idx] + spans(0, segment_counts) * _SEGMENT_POSITIONS
        stops = np.minimum(starts + _SEGMENT_POSITIONS, splits[run_idx + 1])
        digests = pa.array(
            [
                xxhash.xxh3_128_digest(data[start:end])
                for start, end in pairwise(offsets)
            ]
        )
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"].take(row_idx),
                "row_no": chunk["row_no"].take(row_idx),
                "digest": digests.take(
                    pa.array(row_idx, mask=starts > offsets[row_idx])
                ),
                "start": starts - offsets[row_idx],
                "size": stops - starts + length - 1,
                "anchor": minimizers[np.searchsorted(changes, starts, "right") - 1],
                "sightings": 1
                + np.searchsorted(occurrences, stops)
                - np.searchsorted(occurrences, starts, "right"),
            }
        )


def _find_minimizer_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimizer change positions, the new minimizers, and the positions whose window ends in its minimizer."""
    minimizer_bytes = min(_MINIMIZER_BYTES, (length + 1) // 2)
    hashes_per_window = length - minimizer_bytes + 1
    results = []
    for start in range(0, len(data) - length + 1, _SCAN_BYTES):
        minima = hashes = rolling_hashes(
            data[start : start + _SCAN_BYTES + length - 1], minimizer_bytes
        ).view(np.int64)
        width = 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        changes = np.flatnonzero(is_run_start(minima))
        results.append(
            (
                start + changes,
                minima[changes],
                start + np.flatnonzero(hashes[hashes_per_window - 1 :] == minima),
            )
        )
    changes, minimizers, occurrences = map(np.concatenate, zip(*results))
    is_change = is_run_start(minimizers)
    return changes[is_change], minimizers[is_change], occurrences


def _select_candidate_segments(segments: DataFrame, skew_threshold: int) -> DataFrame:
    """Return the segments that may contain a duplicate, each with its shuffle key ``lane``.

    The join is salted 64 ways. Each minimizer tracks its salts in a bitmask, so it is replicated only to those in use.
    """
    salted = segments.selectExpr(
        "*", "int(shiftrightunsigned(xxhash64(row_no, start), 58)) AS salt"
    )
    repeated_minimizers = (
        salted.groupBy("anchor")
        .agg(
            F.expr("sum(sightings) AS total"),
            F.expr("bit_or(shiftleft(1L, salt)) AS salts"),
        )
        .where("total > 1")
        .selectExpr("*", "explode(sequence(0, 63)) AS salt")
        .where("getbit(salts, salt) = 1")
        .selectExpr("anchor", "salt", f"total DIV {skew_threshold} + 1 AS lanes")
    )
    shuffle_key_expr = "xxhash64(anchor, pmod(xxhash64(row_no, start), lanes)) AS lane"
    candidates = salted.join(repeated_minimizers, ["anchor", "salt"])
    return candidates.selectExpr(
        "row_no", "start", "size", shuffle_key_expr, "lanes > 1 AS crowded"
    )


def _search_duplicates(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Emit each excerpt's duplicate ranges and, for skewed minimizers, one fingerprinted range per distinct substring."""
    for batch in rebatch_by_group(batches, "lane", _SEGMENTS_PER_SORT):
        encoded = batch["excerpt"].dictionary_encode()
        row_to_excerpt, (text, offsets) = encoded.indices.to_numpy(), binary_buffers(
            encoded.dictionary
        )
        window_counts = np.diff(offsets) - length + 1
        excerpt_idx, starts = lengths_to_group_ids(window_counts), spans(
            offsets[:-1], window_counts
        )

        order = sort_suffixes(text, starts)
        is_group_start = np.append(
            True, ~prefix_matches_next(text, starts[order], length)
        )
        group_ids = np.empty_like(order)
        group_ids[order] = np.cumsum(is_group_start)
        group_counts = np.bincount(group_ids, np.bincount(row_to_excerpt)[excerpt_idx])

        duplicate_idx = np.flatnonzero(group_counts[group_ids] > 1)
        run_bounds = run_offsets(
            starts[duplicate_idx]
            - np.arange(len(duplicate_idx))
            + excerpt_idx[duplicate_idx]
        )
        run_starts = duplicate_idx[run_bounds[:-1]]
        local_offsets = starts - offsets[excerpt_idx]
        run_counts = np.bincount(excerpt_idx[run_starts], minlength=len(window_counts))
        row_idx = lengths_to_group_ids(run_counts[row_to_excerpt])
        run_idx = spans(
            lengths_to_offsets(run_counts)[row_to_excerpt], run_counts[row_to_excerpt]
        )
        yield _build_range_batch(
            batch,
            row_idx,
            local_offsets[run_starts][run_idx],
            np.diff(run_bounds)[run_idx] + length - 1,
            [None] * len(row_idx),
        )

        distinct_idx = order[is_group_start]
        row_idx = np.unique(row_to_excerpt, return_index=True)[1][
            excerpt_idx[distinct_idx]
        ]
        is_skewed = batch["crowded"].to_numpy(zero_copy_only=False)[row_idx]
        distinct_idx, row_idx, raw = (
            distinct_idx[is_skewed],
            row_idx[is_skewed],
            text.tobytes(),
        )
        fingerprints = [
            xxhash.xxh3_128_digest(raw[start : start + length])
            for start in starts[distinct_idx].tolist()
        ]
        yield _build_range_batch(
            batch, row_idx, local_offsets[distinct_idx], length, fingerprints
        )


def _build_range_batch(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    local_offsets: np.ndarray,
    sizes: np.ndarray | int,
    fingerprints: list,
) -> pa.RecordBatch:
    starts = batch["start"].to_numpy()[row_idx] + local_offsets
    columns = [
        batch["row_no"].take(row_idx),
        starts,
        starts + sizes,
        pa.array(fingerprints, pa.binary()),
    ]
    return pa.record_batch(columns, names=["row_no", "start", "end", "fingerprint"])


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's sorted ranges where they overlap or are adjacent, and keep the bytes outside them."""
    for chunk in split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
        data, offsets = binary_buffers(chunk["text"])
        row_idx = lengths_to_group_ids(
            chunk["repeats"].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            offsets[row_idx] + bound.to_numpy()
            for bound in chunk["repeats"].flatten().flatten()
        )
        running_max_end = np.maximum.accumulate(ends)
        is_span_start = is_run_start(row_idx) | (starts > np.roll(running_max_end, 1))
        row_idx, starts, ends = (
            row_idx[is_span_start],
            starts[is_span_start],
            running_max_end[np.roll(is_span_start, -1)],
        )

        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        kept_bytes = [
            b"".join(
                data[a:b]
                for a, b in zip([doc_start, *ends[lo:hi]], [*starts[lo:hi], doc_end])
            )
            for (doc_start, doc_end), (lo, hi) in zip(
                pairwise(offsets), pairwise(span_offsets)
            )
        ]
        merged = pa.StructArray.from_arrays(
            [starts - offsets[row_idx], ends - offsets[row_idx]], fields=list(_SPAN)
        )
        columns = [
            chunk["row_key"].field("doc_id"),
            np.diff(offsets),
            list_array(merged, span_offsets),
            kept_bytes,
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_bytes", "spans", "kept"])
