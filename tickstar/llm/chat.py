"""Apply a chat template at the token level to produce token ids and a loss mask.

Each text is encoded separately and the template's markers are inserted as reserved ids, so no token crosses a turn
boundary and content cannot inject a marker. Control strings within a text are also escaped, which keeps the
rendered text unambiguous for tools that read it instead of the ids.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import batched, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tickstar.llm.arrays import list_array, lengths_to_offsets, run_offsets, spans
from tickstar.llm.tokens import Encoder, Vocabulary
from tickstar.operators.ordered import OrderedGroups, RunningAggregate
from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_MARKER_BYTES = 16
_CHUNK_BYTES = 2 << 20
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Conversation markers and the settings that determine which tokens contribute to the loss.

    A role missing from ``markers`` is written by name between the first two ``other_role`` markers. Markers must have
    at least two characters and no backslash. Their ids follow the vocabulary's last id, in ``controls`` order.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: dict(_ROLE_MARKERS)
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    also_escaped: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing_marker: bool = False

    @cached_property
    def controls(self) -> list[str]:
        """All markers, deduplicated in order of first appearance."""
        return list(
            dict.fromkeys(
                [self.begin, *chain(*self.markers.values()), *self.other_role]
            )
        )

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def frame(self, role: str) -> tuple[str, str, str, str]:
        """Return a turn's opening marker, role name, separator and closing marker. The middle two may be empty."""
        if role in self.markers:
            return self.markers[role][0], "", "", self.markers[role][1]
        return self.other_role[0], self.escape(role), *self.other_role[1:]

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        patterns = [
            f"{re.escape(text[0])}(?={re.escape(text[1:])})"
            for text in (*self.controls, *self.also_escaped)
        ]
        return re.compile("|".join([r"\\", *patterns]))


def format_chats(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``input_ids``, ``loss_mask`` and ``text``.

    Returns one row per conversation, with ``part`` 0 and ``is_whole`` true. A conversation larger than ``part_bytes``
    is split at turn boundaries into several rows, which are formatted in parallel and can be concatenated in
    ``part`` order. A single turn is never split. The tokenizer must round-trip text losslessly.

    Null texts and roles are treated as empty strings, and null ids form one conversation. Null turn numbers sort
    last, ties are broken by role and text hash, and duplicate rows are kept as separate turns. Other columns are
    ignored, and empty input produces no rows.
    """
    normalized = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).selectExpr(
        "*",
        "turn IS NULL AS is_unnumbered",
        "xxhash64(text) AS text_hash",
        "monotonically_increasing_id() AS arrival",
        f"octet_length(role) + octet_length(text) + {_MARKER_BYTES}L AS size",
    )
    sort_keys = ["is_unnumbered", "turn", "role", "text_hash", "arrival"]
    with_totals = OrderedGroups.by(normalized, ["conv_id"], sort_keys).running(
        reached=RunningAggregate("sum", "size"),
        total=RunningAggregate("sum", "size", "all"),
    )
    parts = with_totals.groupBy(
        "conv_id", F.expr(f"(reached - size) DIV {part_bytes} AS part")
    ).agg(
        F.expr("sum(size) = max(total) AS is_whole"),
        F.expr("sum(size) AS size"),
        F.expr("sort_array(collect_list(struct(reached, role, text))) AS turns"),
    )
    vocabulary = Vocabulary(turns.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                run_offsets(np.cumsum(batch["size"]) // _CHUNK_BYTES)
            ):
                yield _assemble_turns(batch[start:end], template, vocabulary.encoder())

    schema = "conv_id long, part long, is_whole boolean, input_ids array<int>, loss_mask array<boolean>, text string"
    return parts.mapInArrow(encode_batches, schema)


def decode_chats(
    formatted: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each ``format_chats`` row using only its token ids and loss mask.

    Returns ``turns`` (structs of ``role`` and ``text``), ``loss_text`` (the unescaped text selected by the mask) and
    ``formatted_chars`` (the number of characters the ids decode to).
    """
    vocabulary = Vocabulary(formatted.sparkSession, tokenizer_path)
    turns_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                run_offsets(batch["input_ids"].offsets.to_numpy()[1:] // _CHUNK_BYTES)
            ):
                chunk = batch[start:end]
                rows = (
                    map(np.asarray, (ids.values, mask.values))
                    for ids, mask in zip(*chunk.columns[3:])
                )
                turns, loss_texts, char_counts = zip(
                    *(_decode(*row, template, vocabulary.encoder()) for row in rows)
                )
                decoded_columns = [
                    pa.array(turns, turns_type),
                    pa.array(loss_texts),
                    pa.array(char_counts),
                ]
                names = [
                    *chunk.column_names[:3],
                    "turns",
                    "loss_text",
                    "formatted_chars",
                ]
                yield pa.record_batch(
                    [*chunk.columns[:3], *decoded_columns], names=names
                )

    return formatted.select(
        "conv_id", "part", "is_whole", "input_ids", "loss_mask"
    ).mapInArrow(
        decode_batches,
        "conv_id long, part long, is_whole boolean, turns array<struct<role: string, text: string>>, "
        "loss_text string, formatted_chars long",
    )


def chat_digests(decoded: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests for each conversation in ``decode_chats`` output, for dataset audits.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. Multi-part conversations are hashed
    incrementally, one part at a time. Single-part conversations are hashed up front, so their text is not shuffled.
    """
    transcript_sql = "concat_ws('', transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')))"
    parts = decoded.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"if(is_whole, sha2({transcript_sql}, 256), {transcript_sql}) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "if(is_whole, sha2(loss_text, 256), loss_text) AS loss_sha256",
        "formatted_chars",
        "part",
        "is_whole",
    )
    schema = parts.drop("part", "is_whole").schema.toNullable()
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(
        partial(_combine_digests, schema=to_arrow_schema(schema)), schema
    )


def _assemble_turns(
    parts: pa.RecordBatch, template: ChatTemplate, encoder: Encoder
) -> pa.RecordBatch:
    """Build token ids and the loss mask from six possibly empty segments per turn, positioned by prefix sums."""
    turns = parts["turns"].flatten()
    turn_offsets = lengths_to_offsets(parts["turns"].value_lengths().to_numpy())
    roles = turns.field("role").to_pylist()
    bos = [""] * len(turns)
    for start in turn_offsets[:-1][parts["part"].to_numpy() == 0]:
        bos[start] = template.begin
    opening, role_names, separators, closing = zip(*map(template.frame, roles))
    content = list(map(template.escape, turns.field("text").to_pylist()))
    marker_ids = {
        marker: encoder.size + index for index, marker in enumerate(template.controls)
    }

    def encode_markers(markers: list[str]) -> tuple[list[int], np.ndarray]:
        return [marker_ids[marker] for marker in markers if marker], lengths_to_offsets(
            list(map(bool, markers))
        )

    def encode_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return (
            encoder.encode(pa.array(texts, pa.string()))
            if any(texts)
            else encode_markers(texts)
        )

    segments = [
        encode_markers(bos),
        encode_markers(opening),
        encode_texts(role_names),
        encode_markers(separators),
        encode_texts(content),
        encode_markers(closing),
    ]
    lengths = np.stack(
        [np.diff(token_offsets) for _, token_offsets in segments], axis=1
    )
    ends = np.cumsum(lengths).reshape(lengths.shape)
    starts = ends - lengths
    ids = np.empty(ends[-1, -1], np.int32)
    for index, (values, _) in enumerate(segments):
        ids[spans(starts[:, index], lengths[:, index])] = values

    is_trained = np.array([role in template.trained_roles for role in roles])
    deltas = np.zeros(len(ids) + 1, np.int8)
    deltas[starts[is_trained, -2]] += 1
    deltas[ends[is_trained, -1 if template.train_on_closing_marker else -2]] -= 1
    mask = np.cumsum(deltas[:-1], dtype=np.int8) > 0

    token_offsets = np.append(0, ends[:, -1])[turn_offsets]
    rendered = list(
        map("".join, zip(bos, opening, role_names, separators, content, closing))
    )
    return pa.record_batch(
        {
            **{name: parts[name] for name in ("conv_id", "part", "is_whole")},
            "input_ids": list_array(ids, token_offsets),
            "loss_mask": list_array(mask, token_offsets),
            "text": [
                "".join(rendered[start:end]) for start, end in pairwise(turn_offsets)
            ],
        }
    )


def _decode(
    ids: np.ndarray, mask: np.ndarray, template: ChatTemplate, encoder: Encoder
) -> tuple[list, str, int]:
    def decode_ids(token_ids: np.ndarray) -> str:
        return (
            encoder.tokenizer.decode(token_ids.tolist(), skip_special_tokens=False)
            if len(token_ids)
            else ""
        )

    marker_positions = np.flatnonzero(ids >= encoder.size).tolist()
    markers = [template.controls[ids[pos] - encoder.size] for pos in marker_positions]
    segments = [
        decode_ids(ids[pos + 1 : next_pos])
        for pos, next_pos in pairwise(marker_positions)
    ]
    role_by_markers = {pair: role for role, pair in template.markers.items()}
    turns = []
    for index, pair in enumerate(pairwise(markers)):
        if pair in role_by_markers or pair == template.other_role[1:]:
            role = (
                role_by_markers[pair]
                if pair in role_by_markers
                else template.unescape(segments[index - 1])
            )
            turns.append((role, template.unescape(segments[index])))
    return (
        turns,
        template.unescape(decode_ids(ids[mask & (ids < encoder.size)])),
        sum(map(len, markers + segments)),
    )


def _combine_digests(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def merge_parts(parts: Iterator[dict]) -> dict:
        sizes = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        digests = {name: hashlib.sha256() for name in ("turns_sha256", "loss_sha256")}
        for part in parts:
            if part["is_whole"]:
                return part
            sizes = {name: size + part[name] for name, size in sizes.items()}
            for name, digest in digests.items():
                digest.update(part[name].encode())
        return (
            part
            | sizes
            | {name: digest.hexdigest() for name, digest in digests.items()}
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    conversations = (
        merge_parts(parts) for _, parts in groupby(rows, lambda row: row["conv_id"])
    )
    for chunk in batched(conversations, _DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)
