"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. The first four stages filter rows without changing their values or schema; the last returns
the packing plan. Null text is treated as empty, long text is never truncated, and empty input yields empty output.
See each operator's docstring for how it handles ties, null ids and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstar.llm.decontamination import drop_contaminated
from tickstar.llm.exact_dedup import drop_exact_duplicates
from tickstar.llm.jaccard_join import drop_near_duplicates
from tickstar.llm.lexicon_fitting import fit_lexicon
from tickstar.llm.queries import packing_plan, read_corpus_table, training_labels
from tickstar.llm.toxicity import drop_toxic
from tickstar.sources.scratch import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon fitted on the training labels. Empty documents are kept."""
    return drop_toxic(docs, fit_lexicon(docs, training_labels(spark, sf_dir)))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the row with the largest id."""
    return drop_exact_duplicates(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1,024 tokens."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
