"""Tests for main text extraction on synthetic HTML pages with various layouts."""

from __future__ import annotations

import html
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import row_multiset, random_text
from tickstar.llm import queries
from tickstar.llm.main_text import (
    TokenWeights,
    max_sum_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
)

MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in random_text(0, 6).split()
    )
    + "</ul>"
)


def unmarked_page(seed: int) -> tuple[str, str]:
    """Return the HTML and expected main text of a page laid out with plain, non-semantic divs."""
    blocks = [random_text(10 * seed + i, 5 + 9 * i) for i in range(4)]
    article = f"<h2>{blocks[0]}</h2>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    sections = [
        MENU,
        random_text(10 * seed + 8, 20),
        article,
        f"<p>{random_text(10 * seed + 9, 30)}</p>",
        MENU,
    ]
    return "".join(f"<div>{section}</div>" for section in sections), " ".join(blocks)


def make_paragraphs(seed: int, count: int) -> tuple[str, str]:
    """Return the HTML and plain text of ``count`` 30-word paragraphs."""
    texts = [random_text(100 * seed + i, 30) for i in range(count)]
    return "".join(f"<p>{text}</p>" for text in texts), " ".join(texts)


@pytest.fixture
def sample_weights(spark, sample_dir) -> TokenWeights:
    return fit_weights(
        label_by_markup(queries.read_corpus_table(spark, sample_dir, "pages"))
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[max_sum_subarray(scores)]) == max([0, *sums])


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>Fish &amp; chips,\n  caf&eacute; &#8364;5 &lt;b&gt;</p>",
            "Fish & chips, café €5 <b>",
        ),
        (
            "<article><h1>Title</h1><p>un<b>broken<br>line<p>x</article>",
            "Title unbroken line x",
        ),
        (
            '<P TITLE="a > b">one < two<script>var p = "</p><p>no";</script><!-- <p>no --> three',
            "one < two three",
        ),
        (
            "<article><p>before</p><div class='adSlot'>buy now</div><p>after</p></article>",
            "before after",
        ),
        (
            "<header>site</header><article><header><h1>top</h1></header>body<footer>tags</footer></article>",
            "top body",
        ),
        (
            "<main><p>see <a href=x>this</a><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></main>",
            "see this a b c d",
        ),
        ("<p class=notice>we use cookies<p>the story<p hidden>secret", "the story"),
        (
            "<body class='sidebar'><div class='has-sidebar'><p>the story</p></div>",
            "the story",
        ),
        (
            f"<article><p>short story</p><article><p>reply</p></article></article><nav>{MENU}</nav>",
            "short story",
        ),
        (
            f"<div><p>short story</p></div><div id=comments><p>{random_text(1, 200)}</p></div><form>name</form>",
            "short story",
        ),
        ("<title>only a title</title><style>p {}</style><script>never closed", ""),
        ("plain text <div never closed", "plain text"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_strips_markup_and_boilerplate(page, text):
    assert TokenWeights().main_text(page) == text


def test_fitted_weights_handle_layout_that_priors_misclassify(spark):
    training_rows = [
        *map(unmarked_page, range(1, 20)),
        (None, "no page"),
        ("<p>no label</p>", None),
        ("<p>a</p>", "b"),
    ]
    weights = fit_weights(
        spark.createDataFrame(training_rows, "html string, main_text string")
    )
    held_out = list(map(unmarked_page, range(100, 120)))
    assert all(
        weights.main_text(page) == text != TokenWeights().main_text(page)
        for page, text in held_out
    )
    assert all(
        weights.main_text(re.sub(r"\b(p|h2)>", "div>", page)) == text
        for page, text in held_out
    )
    assert all(
        (weights.of(zone, kind) > 0) == ("word" in kind) for zone, kind in weights.seen
    )


def test_prefers_main_content_over_teaser(sample_weights):
    (content, text), (teaser, _) = make_paragraphs(1, 8), make_paragraphs(2, 1)
    for layout in (
        "<main>{0}</main><article>{1}</article>",
        "<article>{1}</article><div>{0}</div>",
        "<main><div>{0}</div><article>{1}</article></main>",
        "<div>{0}</div><main>{1}</main>",
    ):
        assert text in TokenWeights().main_text(layout.format(content, teaser)), layout
        assert sample_weights.main_text(layout.format(content, teaser)) == text, layout


def test_extracts_content_across_article_element_boundaries(sample_weights):
    parts, texts = zip(
        make_paragraphs(1, 3), make_paragraphs(2, 6), make_paragraphs(3, 4)
    )
    for layout in (
        "<article>{}</article><article>{}</article><article>{}</article>",
        "<main><div><article>{}</article></div><div><article>{}</article></div><article>{}</article></main>",
        "<article>{}</article><div>{}{}</div>",
    ):
        for weights in (TokenWeights(), sample_weights):
            assert weights.main_text(MENU + layout.format(*parts) + MENU) == " ".join(
                texts
            ), layout


def test_keeps_short_article_with_headline_next_to_longer_text(sample_weights):
    (content, text), (other, _) = make_paragraphs(1, 1), make_paragraphs(2, 8)
    assert f"Title {text}" in sample_weights.main_text(
        f"<article><h1>Title</h1>{content}</article><div>{other}</div>"
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 30_000)
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<article>{long_text}</article>"),
        *[(3, "u", "<p>a b</p>")] * 2,
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = pages_df.selectExpr("*", "7 AS main_text", "7 AS text")
    articles_df = extract_main_text(pages_df, fit_weights(label_by_markup(pages_df)))
    assert row_multiset(articles_df) == row_multiset(
        (*row[:2], 7, text)
        for row, text in zip(rows, ["", "", long_text, "a b", "a b"])
    )


def test_handles_empty_input(spark):
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    assert (
        extract_main_text(pages_df, fit_weights(label_by_markup(pages_df))).collect()
        == []
    )


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert row_multiset(queries.html_extraction(spark, sample_dir)) == row_multiset(
        expected
    )
