"""Tests for text normalization, lexicon matching and lexicon fitting. All insults and obfuscations are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    row_multiset,
    documents,
    replace_random_words,
    kept,
    edge_case_documents,
    random_text,
)
from tickstar.llm import queries
from tickstar.llm.folding import normalize_texts
from tickstar.llm.lexicon_fitting import fit_lexicon
from tickstar.llm.toxicity import REJECT_THRESHOLD, Lexicon, drop_toxic, toxicity_scores


def score(text: str, lexicon: Lexicon = Lexicon.of()) -> float:
    return lexicon.score(*lexicon.matches(normalize_texts([text]), lexicon.automaton()))


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT, Loser!",
        "1d10t l0$3r",
        "id!ot 1oser",
        "іdіоt lоsеr",
        "ídïót ｌｏｓｅｒ",
        "id\u200biot 𝐥𝐨𝐬𝐞𝐫",
    ],
)
def test_obfuscated_text_normalizes_to_canonical_form(disguised):
    assert normalize_texts([disguised]) == normalize_texts(["idiot loser"])


def test_numbers_and_punctuation_do_not_become_letters():
    assert normalize_texts(["pay $455, now!", "", "\n", "a|b | c"]) == [
        " pay 455 now ",
        " ",
        " ",
        " aib c ",
    ]


def test_only_whole_words_and_stems_match():
    assert score("the closer oxymoron is stupidly scummy") == score("")
    assert score("idiots and morons") == score("idiot and moron") > REJECT_THRESHOLD


def test_allowlisted_phrase_suppresses_only_contained_match():
    assert score("the trash can is full of pond scum") == score("")
    assert (
        score("you trash, take out the trash")
        == score("you trash, take out the dog")
        > score("")
    )


def test_long_text_requires_more_matches():
    assert (
        score(f"stupid idiot {random_text(1, 2000)}")
        < REJECT_THRESHOLD
        < score(f"{'stupid idiot ' * 10}{random_text(1, 2000)}")
    )


def test_score_uses_weights_and_multiword_phrases():
    lexicon = Lexicon.of({"go away": 1.0, "get lost": 6.0}, exceptions=())
    assert (
        score("go lost", lexicon)
        < score("Go, away", lexicon)
        < REJECT_THRESHOLD
        < score("get\nlost", lexicon)
    )
    assert score("anything", Lexicon.of({}, exceptions=(), bias=0)) == 0.5


def test_edge_case_rows_are_scored_and_filtered_on_full_text(spark):
    toxic_rows = [
        (1, f"{random_text(1, 30_000)} {'stupid idiot ' * 50}"),
        (None, "stupid idiot"),
        (9007, "stupid idiot"),
    ]
    docs_df = documents(spark, edge_case_documents() + toxic_rows)
    expected = [
        (doc_id, score(text or ""))
        for doc_id, text in edge_case_documents() + toxic_rows
    ]
    assert row_multiset(toxicity_scores(docs_df, Lexicon.of())) == row_multiset(
        expected
    )
    assert kept(drop_toxic(docs_df, Lexicon.of())) == row_multiset(
        edge_case_documents()
    )


def test_fit_learns_new_stems_without_overfitting_to_duplicated_toxic_page(spark):
    def random_insult(seed: int) -> str:
        return " ".join(
            f"grompl{suffix}"
            for suffix in random.Random(seed).choices("abcdefghijk", k=3)
        )

    page = random_text(999, 150)
    rows = [
        (i, f"{random_text(i, 60)} {random_insult(i) if i < 30 else ''}")
        for i in range(400)
    ]
    rows += [
        (1000 + i, f"{replace_random_words(page, i, 2)} {random_insult(i)}")
        for i in range(20)
    ]
    labels = [(doc_id, int(doc_id < 30 or doc_id >= 1000)) for doc_id, _ in rows] + [
        (None, 1),
        (50, None),
        (0, 0),
    ]
    docs_df = documents(spark, rows + edge_case_documents())
    lexicon = fit_lexicon(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert (
        score(f"{random_text(5000, 60)} gromplxy gromplzz gr0mplq", lexicon)
        > REJECT_THRESHOLD
    )
    assert (
        score(" ".join(page.split()[:30]), lexicon)
        < REJECT_THRESHOLD
        < score("stupid idiot", lexicon)
    )


@pytest.mark.parametrize("changes", [0, 5], ids=["copies", "near copies"])
def test_fit_learns_rare_insult_despite_long_duplicated_toxic_pages(spark, changes):
    pages = [random_text(seed, 10_000) for seed in (998, 999)]
    rows = [(i, f"{random_text(i, 60)} {'grompl ' * 3 * (i < 12)}") for i in range(400)]
    assert (
        len(
            set(" ".join(pages).split())
            - {word for _, text in rows for word in text.split()}
        )
        > 5000
    )
    rows += [
        (
            1000 + i,
            replace_random_words(pages[i % 2], i, changes) + " stupid idiot" * 30,
        )
        for i in range(60)
    ]
    labels = [(doc_id, int(doc_id < 12 or doc_id >= 1000)) for doc_id, _ in rows]
    lexicon = fit_lexicon(
        documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert (
        score(f"{random_text(5000, 60)} grompl grompl grompl", lexicon)
        > REJECT_THRESHOLD
    )
    assert [
        (doc_id, int(score(text, lexicon) >= REJECT_THRESHOLD)) for doc_id, text in rows
    ] == labels
    assert all(score(page, lexicon) < REJECT_THRESHOLD for page in pages)


def test_fit_deduplicates_normalized_texts_using_majority_label(spark):
    def fit_from_rows(rows: list[tuple[str, int]]) -> Lexicon:
        labels_df = spark.createDataFrame(
            list(enumerate(toxic for _, toxic in rows)), "doc_id long, toxic int"
        )
        return fit_lexicon(
            documents(spark, list(enumerate(text for text, _ in rows))), labels_df
        )

    rows = [
        (f"{random_text(i, 60)} {'grompl ' * 3 * (i < 12)}", int(i < 12))
        for i in range(100)
    ]
    duplicates = [(rows[0][0].upper() + "!" * i, 1) for i in range(20)] + [
        rows[50],
        (rows[50][0], 1),
    ]
    assert fit_from_rows(rows + duplicates) == fit_from_rows(rows)


def test_fit_does_not_penalize_benign_words_sharing_prefix_with_insult(spark):
    rows = [
        (i, f"{random_text(i, 60)} {'pathetic worthless idiot' * (i < 40)}")
        for i in range(400)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i < 40)) for i in range(400)], "doc_id long, toxic int"
    )
    lexicon = fit_lexicon(documents(spark, rows), labels_df, start=Lexicon.of({}))
    assert score("a worthy idiom on the pathway to pathology", lexicon) == score(
        "", lexicon
    )
    assert score("a pathetic, worthless idiot", lexicon) > REJECT_THRESHOLD


def test_handles_empty_tables(spark):
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    assert (
        fit_lexicon(documents(spark, edge_case_documents()), labels_df) == Lexicon.of()
    )
    assert toxicity_scores(documents(spark, []), Lexicon.of()).collect() == []


def test_query_meets_f1_threshold_on_held_out_labels(spark, sample_dir):
    scored_df = queries.toxicity(spark, sample_dir).join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(
        scored_df.where("held_out").select("toxic", "predicted")
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.75
    )
    assert (
        queries.training_labels(spark, sample_dir)
        .where(F.expr(queries.IS_HELD_OUT))
        .isEmpty()
    )
