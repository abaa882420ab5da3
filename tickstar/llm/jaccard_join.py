"""Group documents whose word shingles meet a Jaccard similarity threshold, with no false negatives.

1. Deduplicate documents with identical shingle sets.
2. Shuffle all segment signatures (see ``pigeonhole``) once. A set with too few shared signatures cannot have a
   match, which prunes most of a corpus.
3. Keep only the rarest shared signatures of the remaining sets, and assign the sets to size-limited *blocks* that
   co-locate those with a common signature. One task per block generates and verifies candidate pairs.
4. Where a signature still spans several blocks and groups, compare the affected sets across pairs of blocks.

Tasks emit group merges rather than matching pairs, and skip sets that are already connected. The cost of a group of
mutual duplicates is therefore linear in its size, not quadratic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickstar.llm.arrays import (
    binary_array,
    binary_buffers,
    pack_by_bucket,
    flat,
    split_batches_by_bytes,
    list_array,
    lengths_to_offsets,
    is_run_start,
    mix64,
    spans,
)
from tickstar.llm.documents import (
    ROW_KEY,
    semi_join_keys,
    select_keyed_texts,
    deduplicate_by,
    row_key,
    without,
)
from tickstar.llm.ordering import with_offsets
from tickstar.llm.pigeonhole import Partitioning
from tickstar.llm.shingles import compute_shingle_sets
from tickstar.operators.components import connected_components
from tickstar.operators.totals import salted_left_join, with_group_aggregates
from tickstar.session import register_pickle_by_value, shuffle_partitions
from tickstar.sources.scratch import materialize, materialize_lookup

register_pickle_by_value(__name__)

_TEXT_CHUNK_BYTES = 1 << 19
_SIGNATURE_CHUNK_BYTES = 4 << 20
_SIGNATURES_PER_BUCKET = 1 << 20
# Smaller sets count as this size when filling a block, which caps the number of sets per block.
_MIN_SET_WEIGHT = 256


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) for each input row.

    Shingle sets are defined by ``shingles.compute_shingle_sets``. A task compares at most two blocks of about
    ``block_shingles`` shingles at a time; the block size does not affect the result. Null, empty or blank texts have
    no shingles and no matches, and long texts are not truncated. Rows with null or duplicate ids are each matched on
    their own text, and null ids sort lowest. Other columns are ignored, and empty input produces no rows.
    """
    groups = _assign_groups(
        docs, shingle_words, Partitioning(threshold), block_shingles
    )
    return groups.selectExpr(
        "row_key.doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Keep one row with the smallest id from each ``near_duplicate_groups`` group, with all its columns."""
    groups = _assign_groups(
        docs, shingle_words, Partitioning(threshold), block_shingles
    )
    duplicates = materialize(groups.where("row_key != leader OR row_no != set_id"))
    deduplicated = without(docs, duplicates)
    duplicated_leaders = duplicates.where("row_key = leader")
    if duplicated_leaders.isEmpty():
        return deduplicated
    return deduplicated.union(
        deduplicate_by(semi_join_keys(docs, duplicated_leaders), row_key())
    )


def _assign_groups(
    docs: DataFrame, width: int, partitioning: Partitioning, block_shingles: int
) -> DataFrame:
    """Assign each row its group's ``leader`` and a ``set_id``, the ``row_no`` of the first row with the same set."""
    keyed = select_keyed_texts(docs)
    schema = f"{ROW_KEY}, size long, set_hash binary, counts array<long>, must_share array<long>, signatures binary"
    profiles = keyed.mapInArrow(
        partial(_compute_set_profiles, width=width, partitioning=partitioning), schema
    )
    profiles = materialize(
        profiles.withColumn("row_no", F.monotonically_increasing_id())
    )

    members = materialize(
        _with_canonical_set_id(profiles.select("row_key", "row_no", "size", "set_hash"))
    )
    duplicates = materialize_lookup(members.where("row_no != set_id").select("row_no"))
    sets = profiles.join(duplicates, "row_no", "left_anti").withColumnRenamed(
        "row_no", "set_id"
    )

    rare_signatures = materialize(_rarest_shared_signatures(sets))
    blocks = _blocks(rare_signatures, sets, block_shingles)
    shingled = keyed.join(blocks, "row_key").drop("row_key")
    schema = "set_id long, block long, opens_block boolean, shingles binary"
    shingled = materialize(
        shingled.mapInArrow(
            partial(_with_shingles, width=width), schema
        ).dropDuplicates(["set_id"])
    )
    roots = _find_connected_components(shingled, rare_signatures, partitioning).join(
        blocks.select("set_id", "row_key"), "set_id"
    )

    leaders = with_group_aggregates(
        materialize(roots), "root", "set_id", leader=("min", "row_key")
    ).select("set_id", "leader")
    return salted_left_join(
        members, materialize_lookup(leaders), "set_id", "row_no"
    ).selectExpr(
        "row_key", "row_no", "size", "set_id", "coalesce(leader, first_key) AS leader"
    )


def _with_canonical_set_id(df: DataFrame) -> DataFrame:
    """Replace ``set_hash`` with the ``set_id`` and ``first_key`` of its first row. Empty sets are not merged."""
    sort_key = "struct(row_key, row_no)"
    non_empty = with_group_aggregates(
        df.where("size > 0"), "set_hash", "row_no", first=("min", sort_key)
    )
    empty = df.where("size = 0").selectExpr("*", sort_key)
    return non_empty.union(empty).selectExpr(
        "row_key",
        "row_no",
        "size",
        "first.row_no AS set_id",
        "first.row_key AS first_key",
    )


def _rarest_shared_signatures(sets: DataFrame) -> DataFrame:
    """Return ``set_id`` and ``signature`` rows such that any two similar sets share at least one signature.

    This is prefix filtering: two sets that must share ``k`` segments still share one after each drops its ``k - 1``
    most frequent. A signature's ``hub`` is the first set that contains it.
    """
    num_signatures = (
        sets.selectExpr(
            "sum(aggregate(counts, 0L, (sum, count) -> sum + count))"
        ).first()[0]
        or 0
    )
    num_buckets = max(
        4 * shuffle_partitions(sets.sparkSession),
        num_signatures // _SIGNATURES_PER_BUCKET,
    )
    shared_signatures = (
        sets.select("set_id", "counts", "signatures")
        .mapInArrow(
            partial(_bucket_signatures, buckets=num_buckets),
            "bucket long, signature array<long>, claim array<long>",
        )
        .groupBy("bucket")
        .applyInArrow(_shared, "signature long, placement long")
    )
    min_overlaps = sets.selectExpr(
        "set_id", "posexplode(must_share) AS (number, must_share)"
    )
    candidates = materialize(
        shared_signatures.selectExpr(
            "*", "count(*) OVER (PARTITION BY placement) AS shared"
        )
        .join(
            min_overlaps.selectExpr("2 * set_id + number AS placement", "must_share"),
            "placement",
        )
        .selectExpr("signature", "placement", "shared - must_share + 1 AS wanted")
        .where("wanted > 0")
    )
    return (
        with_group_aggregates(
            candidates,
            "signature",
            "placement",
            cost=("sum", "1L"),
            hub=("min", "placement DIV 2"),
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY placement ORDER BY cost, signature) AS rank",
        )
        .where("rank <= wanted AND cost > 1")
        .selectExpr("placement DIV 2 AS set_id", "signature", "hub")
    )


def _blocks(
    rare_signatures: DataFrame, sets: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each candidate set to a ``block``, and flag the first few sets of each block with ``opens_block``."""
    hubs = rare_signatures.groupBy("set_id").agg(F.min("hub").alias("hub"))
    candidates = materialize(
        hubs.join(sets.select("set_id", "row_key", "size"), "set_id")
    )
    set_offsets = with_offsets(
        candidates,
        ["hub", "set_id"],
        F.greatest("size", F.lit(_MIN_SET_WEIGHT)),
        "offset",
    )
    opens_block_expr = (
        f"offset % {block_shingles} <= {block_shingles // 64} AS opens_block"
    )
    block_expr = f"offset DIV {block_shingles} AS block"
    return materialize_lookup(
        set_offsets.selectExpr("row_key", "set_id", block_expr, opens_block_expr)
    )


def _find_connected_components(
    shingled: DataFrame, rare_signatures: DataFrame, partitioning: Partitioning
) -> DataFrame:
    """Return the connected component ``root`` of every set that has a match."""

    def find_edges(tiles: GroupedData) -> DataFrame:
        return materialize(
            tiles.applyInArrow(
                lambda tile: _merge_groups(partitioning, tile), "one long, other long"
            )
        )

    # Replicate the first sets of each block to the previous block, to connect groups that span many blocks.
    tile_expr = "explode(if(opens_block AND block > 0, array(block, block - 1), array(block))) AS tile"
    singletons = shingled.selectExpr(
        tile_expr, "set_id AS block", "set_id AS group", "shingles"
    )
    local_components = materialize(
        connected_components(find_edges(singletons.groupBy("tile")))
    )

    grouped = shingled.join(
        local_components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    assignments = materialize_lookup(
        grouped.selectExpr("set_id", "block", "coalesce(root, set_id) AS group")
    )
    candidates = _candidate_block_pairs(
        rare_signatures.select("set_id", "signature").join(assignments, "set_id")
    ).join(shingled, "set_id")
    cross_block_edges = find_edges(candidates.groupBy("low", "high"))
    return connected_components(
        cross_block_edges.union(local_components.select("node", "root"))
    ).selectExpr("node AS set_id", "root")


def _candidate_block_pairs(entries: DataFrame) -> DataFrame:
    """Return the block pairs (``low``, ``high``) in which each set may still match a set from another group.

    A signature's first group is usually its largest. Its members only need to be compared with sets from other
    groups (``is_outsider``), not with each other.
    """
    min_max_aggs = {
        f"{func}_{column}": (func, column)
        for func in ("min", "max")
        for column in ("group", "block")
    }
    unresolved = materialize(
        with_group_aggregates(entries, "signature", "set_id", **min_max_aggs)
        .where("min_group < max_group AND min_block < max_block")
        .selectExpr(
            "signature", "set_id", "block", "group", "group > min_group AS is_outsider"
        )
    )
    # Pair the blocks first, so that a frequent signature is joined per block rather than per pair of sets.
    blocks = unresolved.groupBy("signature", "block").agg(
        F.expr("any(is_outsider) AS has_outsider")
    )
    other_blocks = blocks.toDF("signature", "host", "hosts_outsider")
    block_pairs = blocks.join(other_blocks, "signature").where(
        "block != host AND (has_outsider OR hosts_outsider)"
    )
    return (
        unresolved.join(block_pairs, ["signature", "block"])
        .where("is_outsider OR hosts_outsider")
        .selectExpr(
            "set_id",
            "group",
            "least(block, host) AS low",
            "greatest(block, host) AS high",
        )
        .distinct()
    )


def _compute_set_profiles(
    batches: Iterator[pa.RecordBatch], width: int, partitioning: Partitioning
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches_by_bytes(batches, "text", _TEXT_CHUNK_BYTES):
        shingles, offsets = compute_shingle_sets(chunk["text"], width)
        segments = partitioning.cut(shingles, offsets)
        placement_offsets = lengths_to_offsets(segments.placements)
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"],
                "size": np.diff(offsets),
                "set_hash": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets.tolist())
                ],
                "counts": list_array(segments.counts, placement_offsets),
                "must_share": list_array(segments.must_share, placement_offsets),
                "signatures": binary_array(
                    segments.signatures,
                    lengths_to_offsets(segments.counts)[placement_offsets],
                ),
            }
        )


def _bucket_signatures(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition signatures into buckets, each with a ``claim``: ``2 * placement``, plus 1 if known to be shared.

    When a signature repeats within a chunk, only one entry has to reach its bucket, so the others are salted.
    This prevents a very frequent signature from skewing one bucket.
    """
    for chunk in split_batches_by_bytes(batches, "signatures", _SIGNATURE_CHUNK_BYTES):
        signatures = np.frombuffer(
            binary_buffers(chunk["signatures"])[0].tobytes(), np.int64
        )
        placements = spans(
            2 * chunk["set_id"].to_numpy(), chunk["counts"].value_lengths().to_numpy()
        )
        placements = np.repeat(placements, flat(chunk["counts"]))
        is_shared, is_redundant = _find_duplicate_entries(signatures)
        partition_keys = np.where(
            is_redundant, placements + signatures, signatures
        ).view(np.uint64)
        yield pack_by_bucket(
            mix64(partition_keys) % buckets,
            signature=signatures,
            claim=2 * placements + is_shared,
        )


def _shared(bucket: pa.Table) -> pa.Table:
    signatures = flat(bucket["signature"])
    flagged_placements = flat(bucket["claim"])
    is_shared = _find_duplicate_entries(signatures)[0] | (flagged_placements % 2 == 1)
    return pa.table(
        {
            "signature": signatures[is_shared],
            "placement": flagged_placements[is_shared] // 2,
        }
    )


def _find_duplicate_entries(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all entries with a duplicated value, and the same excluding one entry per value."""
    order = np.argsort(values)
    repeat_positions = np.flatnonzero(~is_run_start(values[order]))
    is_redundant = np.zeros(len(values), bool)
    is_redundant[order[repeat_positions]] = True
    is_shared = is_redundant.copy()
    is_shared[order[repeat_positions - 1]] = True
    return is_shared, is_redundant


def _with_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches_by_bytes(batches, "text", _TEXT_CHUNK_BYTES):
        shingles = binary_array(*compute_shingle_sets(chunk["text"], width))
        yield chunk.drop_columns("text").append_column("shingles", shingles)


def _merge_groups(partitioning: Partitioning, tile: pa.Table) -> pa.Table:
    """Verify candidate pairs from different blocks and groups, and return an edge per group merged into another."""
    tile = tile.take(
        np.argsort(np.diff(binary_buffers(tile["shingles"].combine_chunks())[1]))
    )
    raw, offsets = binary_buffers(tile["shingles"].combine_chunks())
    shingles = raw.view(np.uint64)
    offsets = offsets // 8
    sizes = np.diff(offsets)
    encoded = pa.array(shingles).dictionary_encode()
    codes = encoded.indices.to_numpy()
    in_probe = np.zeros(len(encoded.dictionary), np.int32)
    blocks = tile["block"].to_numpy()
    initial_groups = tile["group"].to_numpy()
    groups = initial_groups.copy()
    for probe, candidates in partitioning.candidates(shingles, offsets):
        candidates = candidates[
            (blocks[candidates] != blocks[probe])
            & (groups[candidates] != groups[probe])
        ]
        if len(candidates):
            probe_codes = codes[offsets[probe] : offsets[probe + 1]]
            candidate_codes = codes[spans(offsets[candidates], sizes[candidates])]
            in_probe[probe_codes] = 1
            overlaps = np.add.reduceat(
                in_probe[candidate_codes], lengths_to_offsets(sizes[candidates])[:-1]
            )
            in_probe[probe_codes] = 0
            matched_groups = groups[
                np.append(
                    candidates[
                        partitioning.is_similar(
                            overlaps, sizes[probe], sizes[candidates]
                        )
                    ],
                    probe,
                )
            ]
            groups[np.isin(groups, matched_groups)] = matched_groups.min()
    edges = np.unique(
        np.stack([initial_groups, groups])[:, initial_groups != groups], axis=1
    )
    return pa.table({"one": edges[0], "other": edges[1]})
