"""Queries that run each operator on its table in a data directory and summarize the output as sizes and checksums.

The SQL constants are DuckDB reference implementations of some of these queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstar.llm.decontamination import detect_contamination
from tickstar.llm.documents import select_texts
from tickstar.llm.exact_dedup import exact_duplicates
from tickstar.llm.jaccard_join import near_duplicate_groups
from tickstar.llm.lexicon_fitting import fit_lexicon
from tickstar.llm.main_text import extract_main_text, fit_weights, label_by_markup
from tickstar.llm.packing import pack_documents
from tickstar.llm.repeats import remove_duplicate_substrings
from tickstar.llm.sharding import assign_shards
from tickstar.llm.token_shards import write_token_shards
from tickstar.llm.tokens import resolve_tokenizer_path
from tickstar.llm.toxicity import REJECT_THRESHOLD, toxicity_scores
from tickstar.sources.scratch import resolve_work_dir
from tickstar.sources.tables import table_path

IS_HELD_OUT = "crc32(binary(string(doc_id))) % 4 = 2"

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW equal AS (PARTITION BY text)
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return detect_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_duplicates(read_corpus_table(spark, data_dir))


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shuffled, row-balanced shards. ``size`` includes 8 bytes for the id."""
    return assign_shards(
        select_texts(read_corpus_table(spark, data_dir)), shards=24
    ).selectExpr(
        "doc_id",
        "octet_length(text) + 8L AS size",
        "crc32(binary(text)) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_shards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store under ``work_dir`` and summarize each one as read back from disk."""
    output_path = f"{resolve_work_dir(spark, work_dir)}/tokens"
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    store = write_token_shards(
        read_corpus_table(spark, data_dir), output_path, tokenizer_path, end_id=1
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read_corpus_table(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's sequence id and offset."""
    packed = pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=2
    )
    pieces = packed.pieces.selectExpr(
        "piece_id", "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pieces.join(packed.places, "piece_id").drop("piece_id")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 25% of ids held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").where(f"NOT ({IS_HELD_OUT})")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training labels."""
    docs = read_corpus_table(spark, data_dir)
    scores = toxicity_scores(docs, fit_lexicon(docs, training_labels(spark, data_dir)))
    prediction_expr = f"int(score >= {REJECT_THRESHOLD}D) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", prediction_expr
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and return removal statistics per document."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), min_length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=4, threshold=0.85
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text using weights fitted on pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    articles = extract_main_text(pages, fit_weights(label_by_markup(pages)))
    return articles.selectExpr("*", "bigint(length(text)) AS n_chars")
