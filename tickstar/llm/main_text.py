"""Extract the article text of a web page as its maximum-scoring subsequence (after Pasternack and Roth,
"Extracting Article Text from the Web with Maximum Subsequence Segmentation").

If a token type occurs inside the article with probability ``p`` on labelled pages, a word of that type scores
``-log(1 - p)`` (positive) and a tag scores ``log(p)`` (negative). A linear scan finds the contiguous blocks with the
highest total score. Scores also depend on the zone: ``inside`` for elements marked up as the article, ``extra`` for
those that look like a teaser or reply, and otherwise ``core`` (the container with the most words) or ``rim`` (the
rest). Markup is only a hint: it shifts the scores within an element by a bounded, learned amount and leaves all other
scores as on a page without markup, so the selected range can lie outside marked elements or span several.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.functions.barriers import evaluate_once
from tickstar.llm.documents import limit_arrow_batch_size
from tickstar.llm.html_blocks import PROSE_TAGS, Block, split_blocks
from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Prior probability that a token is in the article: fixed inside article markup, otherwise by token type and zone.
_INSIDE_PRIOR = 0.95
_ZONE_DISCOUNTS = {"core": 1.0, "rim": 0.6, "extra": 0.1}
_KIND_PRIORS = {
    "word": 0.7,
    "word in prose": 0.9,
    "link word in prose": 0.5,
    "inline tag in prose": 0.9,
}
_PROSE_TAG_PRIOR, _OTHER_PRIOR = 0.8, 0.1
# Labelled pages never cover every layout, so cap their weight relative to the prior.
_MAX_CONFIDENCE = 2 / 3
_HALF_CONFIDENCE_TOKENS = 10
# Treat a marked element as a teaser if another candidate has at least this many times as many words.
_TEASER_RATIO = 5


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model. ``seen`` maps (zone, token type) to its (in-article, total) counts on labelled pages."""

    seen: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)
    _known: dict[tuple[str, str], float] = field(
        default_factory=dict, compare=False, repr=False
    )

    def of(self, zone: str, kind: str) -> float:
        """Return the score of a single token of the given zone and type."""
        if (zone, kind) not in self._known:
            base_prior = _KIND_PRIORS.get(
                kind, _PROSE_TAG_PRIOR if kind in PROSE_TAGS else _OTHER_PRIOR
            )
            prior = (
                _INSIDE_PRIOR
                if zone == "inside"
                else base_prior * _ZONE_DISCOUNTS[zone]
            )
            in_article, total = self.seen.get(_token_count_key(zone, kind), (0, 0))
            prob = prior + _MAX_CONFIDENCE * (in_article - prior * total) / (
                total + _HALF_CONFIDENCE_TOKENS
            )
            self._known[zone, kind] = (
                -math.log(1 - prob) if "word" in kind else math.log(prob)
            )
        return self._known[zone, kind]

    def main_text(self, html: str) -> str:
        """Return the text of the highest-scoring contiguous blocks, joined by spaces."""
        blocks = split_blocks(html)
        scores = [
            sum([self.of(zone, kind) * count for kind, count in block.tokens.items()])
            for block, zone in zip(blocks, _assign_zones(blocks))
        ]
        return " ".join(
            block.text for block in blocks[max_sum_subarray(scores)] if block.text
        )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights = TokenWeights()
) -> DataFrame:
    """Replace the ``html`` column with the extracted article ``text``, without a shuffle.

    Character references are decoded and whitespace is collapsed to single spaces. A null or empty page, or one without
    words, yields an empty string. Pages are never truncated. Ties go to the first block range. All other
    columns pass through, including nulls and duplicate rows, except that an existing ``text`` is overwritten.
    """

    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            (weights.main_text(page.as_py() or "") for page in html), pa.string()
        )

    return (
        limit_arrow_batch_size(pages)
        .withColumn("text", F.arrow_udf(extract, "string")("html"))
        .drop("html")
    )


def label_by_markup(pages: DataFrame, max_pages: int = 5_000) -> DataFrame:
    """Derive weak ``main_text`` labels from page markup, for ``fit_weights`` when no manual labels exist.

    Uses a hash-based sample of up to roughly ``max_pages`` pages.
    """

    def extract_labels(html: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_marked_text(split_blocks(page.as_py())) for page in html),
            pa.string(),
        )

    num_buckets = max(math.ceil(pages.count() / max_pages), 1)
    sampled = pages.where(
        F.col("html").isNotNull() & (F.xxhash64("page_id", "url") % num_buckets == 0)
    )
    main_text = evaluate_once(F.arrow_udf(extract_labels, "string")("html"))
    return sampled.select("html", main_text.alias("main_text")).where("main_text != ''")


def fit_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights from ``html`` and its ``main_text`` label, skipping pages where the two cannot be aligned.

    Each page is counted a second time with markup hints disabled, to learn weights for pages that have none.
    """
    pages = labelled_pages.select("html", "main_text").dropna()
    counts = pages.mapInArrow(
        _count_tokens, "zone string, kind string, content long, total long"
    )
    sums = counts.groupBy("zone", "kind").sum("content", "total").collect()
    return TokenWeights(
        {(zone, kind): (in_article, total) for zone, kind, in_article, total in sums}
    )


def max_sum_subarray(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
    return best_slice


def _assign_zones(blocks: list[Block]) -> list[str]:
    core = _find_core_range(blocks)
    return [
        zone or ("core" if i in core else "rim")
        for i, zone in enumerate(_zones_from_markup(blocks, core))
    ]


def _zones_from_markup(blocks: list[Block], core: range) -> list[str | None]:
    """Return each block's zone as implied by an enclosing ``<article>`` or ``<main>`` element, or None.

    ``inside`` covers the article with the most words, its siblings, and the rest of ``<main>`` if that is longer still.
    Nested articles and teaser-length elements are ``extra``, except for the article containing the first ``<h1>``.
    """
    article_words = Counter()
    parents = {0: 0}
    main_words = 0
    core_words = 0
    owners = [block.article for block in blocks]
    for i, block in enumerate(blocks):
        if block.article not in parents:
            start_tag_idx = max(i - 1, 0)
            parents[block.article], owners[start_tag_idx] = (
                blocks[start_tag_idx].article,
                block.article,
            )
        if block.text and block.article:
            article_words[block.article] += _count_plain_words(block)
        elif block.text:
            main_words += _count_plain_words(block) * block.in_main
            core_words += _count_plain_words(block) * (i in core)
    largest = max(article_words, key=article_words.get, default=None)
    teaser_limit = max(article_words[largest], main_words, core_words) / _TEASER_RATIO
    selected = {
        article
        for article, words in article_words.items()
        if words > teaser_limit and parents[article] == parents[largest]
    }
    selected.add(next((block.article for block in blocks if "h1" in block.tokens), 0))
    article_zones = {
        article: "inside" if article in selected else "extra" for article in parents
    }
    main_zone = (
        "extra"
        if main_words <= teaser_limit
        else "inside" if main_words > article_words[largest] else None
    )
    return [
        article_zones[owner] if owner else main_zone if block.in_main else None
        for block, owner in zip(blocks, owners)
    ]


def _find_core_range(blocks: list[Block]) -> range:
    """Return the block range of the container with the most words. Words in direct child containers count half."""
    container_words = Counter()
    for block in filter(lambda block: block.text, blocks):
        for container, weight in zip(block.boxes, (1, 0.5)):
            container_words[container] += weight * _count_plain_words(block)
    largest = max(container_words, key=container_words.get, default=None)
    indices = [
        i for i, block in enumerate(blocks) if block.text and largest in block.boxes
    ]
    return range(indices[0], indices[-1] + 1) if indices else range(0)


def _count_plain_words(block: Block) -> int:
    return block.tokens.get("word", 0) + block.tokens.get("word in prose", 0)


def _token_count_key(zone: str, kind: str) -> tuple[str, str]:
    """Return the token count key. The core zone ignores whether paragraphs use prose tags or generic containers."""
    return zone, kind.removesuffix(" in prose") if zone == "core" else kind


def _extract_marked_text(blocks: list[Block]) -> str:
    return " ".join(
        block.text
        for block, zone in zip(blocks, _assign_zones(blocks))
        if zone == "inside" and block.text
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    article_counts = Counter()
    total_counts = Counter()
    for html, main_text in (page for batch in batches for page in zip(*batch.columns)):
        for use_hints in (True, False):
            blocks = split_blocks(html.as_py(), use_hints)
            article_range = _find_article(blocks, main_text.as_py())
            for i, (block, zone) in enumerate(
                zip(blocks, _assign_zones(blocks)) if article_range else ()
            ):
                for kind, count in block.tokens.items():
                    article_counts[_token_count_key(zone, kind)] += count * (
                        i in article_range
                    )
                    total_counts[_token_count_key(zone, kind)] += count
    if total_counts:
        columns = [
            *zip(*total_counts),
            [article_counts[key] for key in total_counts],
            total_counts.values(),
        ]
        yield pa.record_batch(
            list(map(list, columns)), names=["zone", "kind", "content", "total"]
        )


def _find_article(blocks: list[Block], main_text: str) -> range:
    """Return the range spanning the blocks that make up ``main_text``, or an empty range if alignment fails."""
    target = " ".join(main_text.split()) + " "
    position = 0
    matched = []
    for i, block in enumerate(blocks):
        if block.text and target.startswith(f"{block.text} ", position):
            position += len(block.text) + 1
            matched.append(i)
    return range(matched[0], matched[-1] + 1) if position == len(target) else range(0)
