"""Decontamination tests using synthetic benchmark items embedded verbatim, reworded and re-parameterised."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.llm.corpora import (
    row_multiset,
    documents,
    kept,
    edge_case_documents,
    random_text,
)
from tests.support import setting
from tickstar.llm import queries
from tickstar.llm.decontamination import detect_contamination, drop_contaminated
from tickstar.sources.files import BROADCAST_LIMIT_SETTING

QUESTION = (
    "{0} walks {2} {4} to the market and meets {1} there. Then {5} gives {6} exactly {3} apples. "
    "How many apples does {7} carry on the way back home?"
)
ORIGINAL = QUESTION.format("Alice", "Bob", "3", "12", "miles", "Alice", "Bob", "Bob")
ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, "What is the capital of France?"),
    (3, random_text(3, 100)),
    (4, "Tom 5 Ann 7 Sue 9 Max 11 Eve 13"),
    (5, None),
    (6, ""),
    (None, random_text(9005, 50)),
]
# Each case is (embedded passage, expected item id, whether the match is re-parameterised).
CASES = [
    (ORIGINAL, 1, False),
    (ORIGINAL.lower().replace(".", " ;\n"), 1, False),
    (ORIGINAL.upper(), 1, False),
    (ORIGINAL.title(), 1, False),
    (random_text(3, 100).title(), 3, False),
    ("What Is The Capital Of France?", 2, False),
    ("What Is The Meaning Of Life?", None, False),
    (ORIGINAL.replace("exactly", "no fewer than"), 1, False),
    (
        QUESTION.format("Zoë", "Ravi", "2,500.5", "seven", "km", "Zoë", "Ravi", "Ravi"),
        1,
        True,
    ),
    (QUESTION.format("Zoë", "Ravi", "4", "9", "km", "Kim", "Lee", "Omar"), None, False),
    (
        QUESTION.format(
            "Zoë", "Ravi", "many", "some", "times", "nobody", "them", "anyone"
        ),
        None,
        False,
    ),
    ("What is the capital of Peru?", 2, True),
    (" ".join(random_text(3, 100).split()[40:55]), 3, False),
    (" ".join(random_text(3, 100).split()[40:50]), None, False),
    ("Tom 5 Ann 7 Sue 9 Max 11 Eve 13", 4, False),
    ("Kai 1 Lou 2 Pia 3 Ben 4 Uma 5", None, False),
]
CONTAMINATED_DOCS = [
    (i, f"{random_text(100 + i, 30)} {case[0]} {random_text(200 + i, 30)}")
    for i, case in enumerate(CASES)
]


def benchmark(spark, items=ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS window", "0 AS tokens"
    )


def test_matches_items_only_when_slots_are_consistent(spark):
    report_df = detect_contamination(
        documents(spark, CONTAMINATED_DOCS), benchmark(spark)
    )
    actual = sorted(
        report_df.select(
            "doc_id", "contaminated", "n_items", "item_id", "reparameterised"
        ).collect()
    )
    assert actual == [
        (i, bool(item), bool(item), item, reparameterised)
        for i, (_, item, reparameterised) in enumerate(CASES)
    ]
    assert not any(
        word in str(report_df._jdf.queryExecution().executedPlan())
        for word in ("Python", "Arrow", "Pandas")
    )


def assert_benchmark_matches(spark, items, cases):
    docs_df = documents(spark, [(i, text) for i, (text, _, _) in enumerate(cases)])
    report_df = detect_contamination(docs_df, benchmark(spark, items))
    actual = sorted(report_df.select("doc_id", "item_id", "reparameterised").collect())
    assert actual == [
        (i, item, reparameterised) for i, (_, item, reparameterised) in enumerate(cases)
    ]


def embed_in_random_text(cases):
    return [
        (f"{random_text(1, 30)} {passage} {random_text(2, 30)}", item, reparameterised)
        for passage, item, reparameterised in cases
    ]


def test_matches_short_items_without_false_positives(spark):
    texts = [
        "Who wrote Hamlet?",
        "Define photosynthesis.",
        "Yes",
        "What is 15% of 80?",
        "5% 10% 15% 20%",
        "?!",
    ]
    cases = [
        ("Who wrote Hamlet?", 1, False),
        ("WHO WROTE HAMLET", 1, False),
        ("Who wrote Faust?", None, False),
        ("define photosynthesis", 2, False),
        ("Yes", None, False),
        ("What is 15% of 80?", 4, False),
        ("What is 20% of 50?", 4, True),
        ("What is one day of 365?", None, False),
        ("5% 10% 15% 20%", 5, False),
        ("1% 2% 3% 4%", None, False),
    ]
    assert_benchmark_matches(
        spark,
        list(enumerate(texts, 1)),
        [*embed_in_random_text(cases), ("Yes!", 3, False), ("", None, False)],
    )


def test_matches_embedded_items_in_scripts_without_spaces(spark):
    texts = [
        "小明有12个苹果，他给了小红5个，请问他还剩下多少个苹果？",
        "植物が光を使って養分を作り出す仕組みと呼吸との違いについて、次のうち正しいものはどれですか。",
        "เมืองหลวงของประเทศฝรั่งเศสคืออะไร",
    ]
    cases = [
        (f"今天的题目是{texts[0][:-1]}请大家回答", 1, False),
        (texts[0].replace("12", "30").replace("5", "7"), 1, True),
        ("小明今天去商店买了很多苹果", None, False),
        (f"quiz{texts[1]}", 2, False),
        ("江戸時代の文化について、次のうち正しいものはどれですか。", None, False),
        (f"คำถาม{texts[2]}ครับ", 3, False),
    ]
    assert_benchmark_matches(
        spark, list(enumerate(texts, 1)), embed_in_random_text(cases)
    )


def test_drop_filters_edge_case_rows_individually_with_broadcast_disabled(spark):
    clean_rows = [
        row for row in edge_case_documents() if row[1] != random_text(9005, 50)
    ]
    trailing_match_doc = (1, f"{random_text(1, 30_000)} {ORIGINAL}")
    docs_df = documents(
        spark,
        [
            *edge_case_documents(),
            trailing_match_doc,
            (9007, ORIGINAL),
            (9007, ORIGINAL),
        ],
    )
    with setting(spark, BROADCAST_LIMIT_SETTING, "0"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        assert kept(drop_contaminated(docs_df, benchmark(spark))) == row_multiset(
            clean_rows
        )


def test_handles_empty_documents_or_benchmark(spark):
    assert detect_contamination(documents(spark, []), benchmark(spark)).collect() == []
    report_df = detect_contamination(
        documents(spark, [(1, ORIGINAL), (None, None)]), benchmark(spark, [])
    )
    assert row_multiset(report_df) == row_multiset(
        (doc_id, False, 0, None, 0.0, False) for doc_id in (1, None)
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    doc_rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected_ids = {
        row["doc_id"] for row in doc_rows if any(item in row["text"] for item in items)
    }
    flagged = queries.decontamination(spark, sample_dir).where("contaminated").collect()
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
