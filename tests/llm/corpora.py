"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "row",
    "row_key",
    "group",
    "digest",
    "size",
    "score",
    "start",
    "window",
    "tokens",
    "_salt",
    "a.b",
)

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vo wi ñu ré".split()


def random_text(seed: int, words: int) -> str:
    """Generate lowercase pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return documents with null, empty, blank and very long text, null and duplicate ids, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (9004, random_text(9004, 30_000)),
        (None, random_text(9005, 50)),
        (None, random_text(9006, 50)),
        (None, None),
        (9007, random_text(9007, 50)),
        (9007, random_text(9008, 50)),
        (9009, random_text(9009, 50)),
        (9009, random_text(9009, 50)),
        (-9010, "İstanbul 東京 🙂\x00 end"),
    ]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with the operators' intermediate columns."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    extra_cols = [
        F.create_map(F.lit(name), "doc_id").alias(name) for name in CLASHING_COLUMNS
    ]
    return (
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
        .repartition(2)
        .select("*", *extra_cols)
    )


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def kept(filtered_df: DataFrame) -> Counter:
    """Assert that a filter preserved all columns, and return the remaining (doc_id, text) pairs as a multiset."""
    assert filtered_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    rows = filtered_df.collect()
    assert all(
        row[name] == {name: row.doc_id} for row in rows for name in CLASHING_COLUMNS
    )
    return row_multiset(row[:2] for row in rows)
