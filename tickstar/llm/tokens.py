"""Vectorized tokenization of text columns, using a vocabulary file from the ``tokenizers`` library.

Words repeat often in natural text, and a BPE tokenizer never merges across word boundaries. Texts are therefore
split into words, each distinct word is encoded once, and the token ids are reassembled with Arrow.
"""

from __future__ import annotations

import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickstar.llm.arrays import binary_array, binary_buffers, flat, list_array
from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ID_LIST = pa.list_(pa.int32())
_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXT = "It's  a Test.\nOf word,borders: 12,345 é \n\n\tend.\n \nand   more...  "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer file that is read on the driver and broadcast, so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str, cache_bytes: int = _CACHE_BYTES):
        self._cache_bytes = cache_bytes
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def encoder(self) -> Encoder:
        """Return this worker's encoder. It lives as long as the broadcast, so later tasks reuse its word cache."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                Tokenizer.from_str(worker_state["definition"]), self._cache_bytes
            )
        return worker_state["encoder"]


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, many times faster.

    Caches the first ``cache_bytes`` of words it sees, which covers all common words. Falls back to encoding whole
    texts if a probe shows that the tokenizer depends on context across word boundaries.
    """

    def __init__(self, tokenizer: Tokenizer, cache_bytes: int = _CACHE_BYTES):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self._room = cache_bytes
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], _ID_LIST)

        vocab = tokenizer.get_vocab()
        self.size = max(vocab.values()) + 1
        self._word_end = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._is_at_border = np.zeros(self.size, bool)
        for token, token_id in vocab.items():
            self._is_at_border[token_id] = (
                token.endswith(self._word_end) if self._word_end else token[:1] == "Ġ"
            )

        special_lead_bytes = [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._can_open_word = np.arange(256) > ord(" ")
        self._can_open_word[_UNICODE_SPACE_LEAD_BYTES + special_lead_bytes] = False
        self._cuts_words = True
        self._cuts_words = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._encode_each([_PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of non-null ``texts`` as a flat array and per-text offsets."""
        data, offsets = binary_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words and len(data):
            before, after = data[:-1], data[1:]
            is_boundary[:-2] = (
                (before == ord(" ")) | (before == ord("\n"))
            ) & self._can_open_word[after]
            # Trailing whitespace cannot start a word: the byte after it belongs to the next text.
            is_boundary[offsets[offsets > 0] - 1] = False
            is_boundary[1:-1] |= (before - ord("a") < 26) & (
                (after == ord(".")) | (after == ord(","))
            )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary.cast(pa.string())).take(words.indices)
        return flat(ids), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, calling the tokenizer only for cache misses."""
        match_idx = pc.index_in(self._words, words)
        hits = match_idx.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hits] = False
        is_alpha = (
            pc.match_substring_regex(words, r"^ \pL+$").to_numpy(zero_copy_only=False)
            & self._cuts_words
        )
        alpha_idx = np.flatnonzero(is_miss & is_alpha)
        other_idx = np.flatnonzero(is_miss & ~is_alpha)

        alpha_ids = map(
            self._encode_joined,
            batched(words.take(alpha_idx).to_pylist(), _WORDS_PER_CALL),
        )
        other_ids = map(
            self._encode_each,
            batched(words.take(other_idx).to_pylist(), _WORDS_PER_CALL),
        )
        misses = np.append(alpha_idx, other_idx)
        new_ids = pa.concat_arrays([*alpha_ids, pa.array(chain(*other_ids), _ID_LIST)])
        ids = pa.concat_arrays(
            [*self._ids.filter(match_idx.is_valid()).chunks, new_ids]
        )
        if len(misses) and self._room > 0:
            self._remember(words.take(misses), new_ids)
        return ids.take(np.argsort(np.append(hits, misses)))

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        self._words = pa.chunked_array([*self._words.chunks, words])
        self._ids = pa.chunked_array([*self._ids.chunks, ids])
        self._room -= words.nbytes + ids.nbytes

    def _encode_joined(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode space-prefixed alphabetic words as one string, then split the ids at word-boundary tokens."""
        ids = np.fromiter(chain(*self._encode_each(["".join(words)])), np.int32)
        boundaries = np.flatnonzero(self._is_at_border[ids])
        if len(boundaries) != len(words):
            return pa.array(self._encode_each(words), _ID_LIST)
        return list_array(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._word_end
                else np.append(boundaries, len(ids))
            ),
        )

    def _encode_each(self, texts: list[str] | tuple[str, ...]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                list(texts), add_special_tokens=False
            )
        ]
