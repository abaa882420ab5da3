"""Toxicity scoring with a weighted lexicon, matched against normalized text by an Aho-Corasick automaton.

Match weights are summed and divided by the square root of the text length, so the number of matches needed for a
given score grows sublinearly with length. Matches inside an exception phrase are ignored.
``lexicon_fitting`` learns additional terms, and all weights, from labeled data.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.llm.arrays import split_batches_by_bytes
from tickstar.llm.documents import limit_arrow_batch_size, text_or_empty
from tickstar.llm.folding import normalize_texts
from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

REJECT_THRESHOLD = 0.3

# Common English insults and obscenities. A trailing * matches any suffix.
COMMON_INSULTS = """
    asshole* bastard* bitch* clown cretin* disgusting dumb dumbass* fuck* idiot* imbecile* jerk loser losers moron*
    pathetic scum scumbag* shithead* stupid trash worthless
""".split()
# Harmless phrases that contain one of the terms above.
COMMON_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "winners and losers",
)

_SHORT_TEXT_WORDS = 100
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class Lexicon:
    """``weights`` are the log-odds that a match adds to ``bias`` in a short text. Build one with ``Lexicon.of``."""

    weights: Mapping[str, float]
    exceptions: frozenset[str]
    bias: float

    @classmethod
    def of(
        cls,
        terms: Mapping[str, float] | None = None,
        exceptions: Sequence[str] = COMMON_EXCEPTIONS,
        bias: float = -5.0,
    ) -> Lexicon:
        """Build a lexicon of words, phrases and stems ending in ``*``. By default, two common insults reject a text."""
        terms = dict.fromkeys(COMMON_INSULTS, 3.5) if terms is None else terms
        weights = {
            pattern: weight
            for term, weight in terms.items()
            for pattern in _term_patterns(term)
        }
        return cls(
            weights,
            frozenset(
                pattern for phrase in exceptions for pattern in _term_patterns(phrase)
            ),
            bias,
        )

    def matches(
        self, texts: Iterable[str], automaton: ahocorasick.Automaton
    ) -> Iterator[dict[str, float]]:
        """Yield the match count per pattern for each normalized text, scaled by text length."""
        for text in texts:
            hits = automaton.iter(text) if len(automaton) else []
            match_spans = [
                (pattern, range(end - len(pattern), end))
                for end, pattern in hits
                if not text.startswith(" ", end + 1)
            ]
            excluded_positions = {
                pos
                for pattern, span in match_spans
                if pattern in self.exceptions
                for pos in span
            }
            counts = Counter(
                pattern
                for pattern, span in match_spans
                if not excluded_positions.issuperset(span)
            )
            scale = (
                math.sqrt(_SHORT_TEXT_WORDS / (_SHORT_TEXT_WORDS + text.count(" ") - 1))
                if counts
                else 0
            )
            yield {pattern: count * scale for pattern, count in counts.items()}

    def automaton(self) -> ahocorasick.Automaton:
        """Build a single automaton that matches all terms and exceptions."""
        automaton = ahocorasick.Automaton()
        for pattern in (*self.weights, *self.exceptions):
            automaton.add_word(pattern, pattern)
        automaton.make_automaton()
        return automaton

    def score(self, matches: Mapping[str, float]) -> float:
        """Return the probability that a text with these matches is toxic."""
        log_odds = self.bias + sum(
            self.weights[pattern] * scaled_count
            for pattern, scaled_count in matches.items()
        )
        return (1 + math.tanh(log_odds / 2)) / 2


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the ``doc_id`` and a toxicity ``score`` from 0 to 1 for each input row, without a shuffle.

    The score depends only on the text, which is scanned in full. Null and empty texts score as having no matches.
    Null and duplicate ids pass through, other columns are ignored, and empty input produces no rows.
    """
    return limit_arrow_batch_size(docs).select(
        "doc_id", _score_column(lexicon).alias("score")
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return limit_arrow_batch_size(docs).where(_score_column(lexicon) < threshold)


def iter_normalized_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield chunks of a batch with their normalized ``text``, sized so that normalization fits in the CPU cache."""
    for chunk in split_batches_by_bytes([batch], "text", _CHUNK_BYTES):
        yield chunk, normalize_texts(chunk["text"].to_pylist())


def _score_column(lexicon: Lexicon) -> Column:
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = lexicon.automaton()
        for batch in batches:
            normalized = (
                text
                for _, texts in iter_normalized_chunks(pa.record_batch({"text": batch}))
                for text in texts
            )
            yield pa.array(
                map(lexicon.score, lexicon.matches(normalized, automaton)), pa.float64()
            )

    return F.arrow_udf(score, "double")(text_or_empty())


def _term_patterns(term: str) -> list[str]:
    """Return a term's normalized patterns. A stem pattern has no trailing space and matches only longer words."""
    (normalized,) = normalize_texts([term])
    if normalized.isspace():
        raise ValueError("Every term needs a letter or a digit.")
    return [normalized, normalized.rstrip()] if term.endswith("*") else [normalized]
