"""Storage for a tokenized corpus in wavelet-matrix shards that support reads, counts and occurrence lookups.

A store is a directory containing ``shards`` and a Parquet ``manifest`` with each shard's ``name``, its ``start``
offset in the corpus and its token count. The manifest is written last, and only the files it lists belong to the
store. Each task attempt uses unique file names, so failed or retried attempts cannot corrupt each other's output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstar.llm.arrays import binary_array, split_batches_by_bytes
from tickstar.llm.documents import select_texts
from tickstar.llm.ordering import with_offsets
from tickstar.llm.tokens import Vocabulary
from tickstar.llm.wavelet import Shard, encode_shard
from tickstar.session import register_pickle_by_value, shuffle_partitions
from tickstar.sources import files
from tickstar.sources.scratch import materialize

register_pickle_by_value(__name__)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = 12 << 20,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the ids to a new store in ascending ``doc_id`` order.

    A shard holds about ``shard_text_bytes`` of text, and documents are never split. A null or empty text is encoded
    as just ``end_id``. Null ids sort first, rows that share an id are ordered by a hash of the text, and duplicate
    rows are preserved. Other columns are ignored. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    store = TokenStore.at(spark, path)
    if files.exists(spark, store.manifest_path):
        raise FileExistsError(path)
    files.ensure_directory(spark, f"{path}/shards")
    vocabulary = Vocabulary(spark, tokenizer_path)
    shard_dir_uri = store.shard_folder

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, shard_dir = FileSystem.from_uri(shard_dir_uri)
        for shard_idx, chunk in enumerate(
            split_batches_by_bytes(batches, "text", shard_text_bytes)
        ):
            ids, offsets = vocabulary.encoder().encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            name = f"{TaskContext.get().partitionId():07}-{shard_idx:06}-{uuid.uuid4().hex[:12]}.wavelet"
            with file_system.open_output_stream(f"{shard_dir}/{name}") as file:
                file.write(encode_shard(ids, chunk["doc_id"], offsets))
            yield pa.record_batch({"name": [name], "n_tokens": [len(ids)]})

    sort_keys = ["doc_id", "text_hash", "arrival"]
    keyed_docs = select_texts(docs).selectExpr(
        "*", "xxhash64(text) AS text_hash", "monotonically_increasing_id() AS arrival"
    )
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    written_shards = materialize(
        sorted_docs.mapInArrow(write_partition, "name string, n_tokens long")
    )
    manifest = with_offsets(written_shards, ["name"], F.col("n_tokens"), "start")
    files.create_table_atomically(
        spark, manifest.write.format("parquet"), store.manifest_path
    )
    return store


@dataclass(frozen=True)
class TokenStore:
    """Query interface for a token store. Shards are queried in parallel, and positions are global to the corpus."""

    spark: SparkSession
    manifest_path: str
    shard_folder: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> TokenStore:
        """Return the store at ``path``, which must be accessible to both Spark and PyArrow on every executor."""
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        qualified = file_system.makeQualified(hadoop_path)
        return cls(
            spark,
            f"{qualified.toString()}/manifest",
            f"{qualified.toUri().toASCIIString()}/shards",
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""
        return self._per_shard(
            _read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` from ``start`` (inclusive) to ``end`` (exclusive)."""
        overlaps = f"start < {end} AND start + n_tokens > {start}"
        return self._per_shard(
            partial(_read_token_range, first=start, end=end),
            "position long, token long",
            overlaps,
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return the number of ``occurrences`` of each ``token``."""
        counts = self._per_shard(
            partial(_counts, tokens=sorted(set(tokens))), "token long, occurrences long"
        )
        return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def find(self, token: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and in-document ``offset`` of every occurrence of a token."""
        return self._per_shard(
            partial(_find_occurrences, token=token),
            "position long, doc_id long, offset long",
        )

    def _per_shard(
        self,
        query_fn: Callable[[Shard, int], dict],
        schema: str,
        shard_filter: str = "true",
    ) -> DataFrame:
        shard_dir_uri = self.shard_folder

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, shard_dir = FileSystem.from_uri(shard_dir_uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with file_system.open_input_file(
                    f"{shard_dir}/{entry['name']}"
                ) as file:
                    yield pa.record_batch(query_fn(Shard(file), entry["start"]))

        manifest = self.spark.read.parquet(self.manifest_path).where(shard_filter)
        return manifest.repartition(shuffle_partitions(self.spark), "start").mapInArrow(
            query_partition, schema
        )


def _read_documents(shard: Shard, start: int) -> dict:
    return {
        "doc_id": shard.doc_ids,
        "start": start + shard.borders[:-1],
        "n_tokens": np.diff(shard.borders),
        "ids": binary_array(shard.tokens().astype("<u4"), shard.borders),
    }


def _read_token_range(shard: Shard, start: int, first: int, end: int) -> dict:
    positions = np.arange(max(first - start, 0), min(end - start, shard.size))
    return {"position": start + positions, "token": shard.access(positions)}


def _counts(shard: Shard, _: int, tokens: list[int]) -> dict:
    return {
        "token": np.array(tokens, np.int64),
        "occurrences": np.fromiter(map(shard.count, tokens), np.int64),
    }


def _find_occurrences(shard: Shard, start: int, token: int) -> dict:
    positions = shard.find(token)
    doc_idx = np.searchsorted(shard.borders, positions, "right") - 1
    offsets = positions - shard.borders[doc_idx]
    return {
        "position": start + positions,
        "doc_id": shard.doc_ids.take(doc_idx),
        "offset": offsets,
    }
