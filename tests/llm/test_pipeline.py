"""Pipeline tests on a synthetic corpus with one targeted case per stage."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    row_multiset,
    documents,
    replace_random_words,
    kept,
    edge_case_documents,
    random_text,
)
from tickstar.sources.scratch import materialize


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [random_text(50, 30), None]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [1, None], "toxic": [None, 1]}), tmp_path / "labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_rows(spark, data_dir):
    removed_by_stage = {
        "toxicity": [(10, "you stupid worthless idiot")],
        "exact_dedup": [
            (0, random_text(1, 200).capitalize()),
            (9001, None),
            (None, None),
            (9009, random_text(9009, 50)),
        ],
        "jaccard_join": [(12, replace_random_words(random_text(2, 200), 1, 2))],
        "decontamination": [(13, f"{random_text(13, 100)} {random_text(50, 30)}")],
    }
    clean_rows = [(doc_id, random_text(doc_id, 200)) for doc_id in (1, 2, 3)]
    remaining = row_multiset(
        [
            *clean_rows,
            *edge_case_documents(),
            *(rows[0] for rows in removed_by_stage.values()),
        ]
    )
    docs_df = documents(spark, list(remaining.elements()))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, remaining = materialize(
            stage(spark, docs_df, data_dir)
        ), remaining - row_multiset(removed_by_stage[name])
        assert kept(docs_df) == remaining, name
    first_pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).where(
        "piece = 0"
    )
    assert row_multiset(first_pieces_df.select("doc_id")) == row_multiset(
        row[:1] for row in remaining.elements()
    )


def test_pipeline_handles_empty_corpus(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
