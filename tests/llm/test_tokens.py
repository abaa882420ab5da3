"""Tests that word-by-word encoding matches the tokenizer and that token shards round-trip their token IDs."""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import row_multiset, documents, edge_case_documents, random_text
from tickstar.llm import queries
from tickstar.llm.token_shards import write_token_shards
from tickstar.llm.tokens import Encoder, resolve_tokenizer_path
from tickstar.llm.wavelet import BLOCK_BITS, Shard, encode_shard

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"  \n\n\t.,'s1A<é\u0301\xa0\x85\u2003\u3000\x1c東🙂İΣ",
    "'ll",
    "word",
    " the",
    "<|endoftext|>",
]


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Tokenizer.from_file(resolve_tokenizer_path(name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return encoder(name).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
            "".join
        ),
        max_size=4,
    )
)
def test_word_by_word_encoding_matches_tokenizer(name, texts):
    token_ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(token_ids, offsets)[1:-1]] == [
        reference_token_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_trailing_whitespace_encoding_is_independent_of_next_text(name):
    texts = ["", "One.\n\n", "Two\n\n", "", "three\xa0 ", ".", " ", "four\n\n"]
    token_ids, offsets = encoder(name).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets)[1:-1]] == [
        reference_token_ids(name, text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "one, two.\nthree"
    assert (
        Encoder(tokenizer).encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text).ids
    )


@pytest.mark.parametrize(
    "size, vocabulary",
    [(1, 1), (1000, 256), (BLOCK_BITS, 3), (2 * BLOCK_BITS + 5, 100_000)],
)
def test_shard_queries_match_source_array(size, vocabulary):
    rng = np.random.default_rng(size)
    tokens = (rng.zipf(1.3, size) % vocabulary).astype(np.int32)
    shard = Shard(
        pa.BufferReader(
            encode_shard(tokens, pa.array([None], pa.int64()), np.array([0, size]))
        )
    )
    positions = np.append(rng.integers(size, size=20), [0, size - 1])
    assert (shard.tokens() == tokens).all() and (
        shard.access(positions) == tokens[positions]
    ).all()
    for token in [
        *tokens[positions[:4]].tolist(),
        0,
        vocabulary - 1,
        4 * vocabulary,
        -1,
    ]:
        assert shard.find(token).tolist() == np.flatnonzero(tokens == token).tolist()
        assert shard.count(token, size // 3) == (tokens[size // 3 :] == token).sum()


def test_shard_compresses_below_12_bits_per_token():
    tokens = np.array(reference_token_ids(WORD_BPE, random_text(1, 30_000)))
    assert len(
        encode_shard(tokens, pa.array([1]), np.array([0, len(tokens)]))
    ) < 1.5 * len(tokens)


def test_store_reads_counts_and_finds_written_tokens(spark, tmp_path):
    rows = [
        *((i * 37 % 60, random_text(i, 40)) for i in range(60)),
        *edge_case_documents(),
    ]
    path = f"{tmp_path}/a store"
    store = write_token_shards(
        documents(spark, rows),
        path,
        resolve_tokenizer_path(WORD_BPE),
        1,
        shard_text_bytes=2000,
    )
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert row_multiset(
        (row.doc_id, *doc_tokens) for row, doc_tokens in zip(stored_rows, token_ids)
    ) == row_multiset(
        (doc_id, *reference_token_ids(WORD_BPE, text), 1) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [None] * 3 + sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        list(map(len, token_ids))
    ).tolist()

    corpus = np.concatenate(token_ids).tolist()
    assert (
        sorted(store.tokens_between(100, 3000).collect())
        == list(enumerate(corpus))[100:3000]
    )
    assert dict(store.count([1, corpus[5], 49_000]).collect()) == {
        token: corpus.count(token) for token in (1, corpus[5], 49_000)
    }
    assert row_multiset(store.find(1)) == row_multiset(
        (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1)
        for row in stored_rows
    )
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, rows), path, resolve_tokenizer_path(WORD_BPE), 1
        )


def test_handles_empty_table(spark, tmp_path):
    assert (
        write_token_shards(
            documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_BPE), 1
        )
        .documents()
        .isEmpty()
    )


def test_query_matches_tokenizer(spark, small_dir):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = np.array([*reference_token_ids(WORD_BPE, row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert sorted(queries.token_shards(spark, small_dir).collect()) == expected
