"""Learn the terms and weights of a toxicity lexicon from labelled documents.

Spark counts the toxic and clean documents that contain each word and word prefix; those strongly associated with the
toxic class become candidates. A non-negative logistic regression then fits the candidates jointly, which down-weights
words that only co-occur with the real terms, for example in duplicates of one toxic page.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.arrays import split_batches_by_bytes, is_run_start
from tickstar.llm.documents import select_texts
from tickstar.llm.toxicity import Lexicon, iter_normalized_chunks
from tickstar.session import register_pickle_by_value
from tickstar.sources.scratch import materialize

register_pickle_by_value(__name__)

_STEM_LENGTHS = range(4, 8)
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_MIN_TOXIC_SHARE = 0.3
_MIN_WEIGHT = 0.05
_REGULARIZATION_STRENGTH = 0.05
_GRADIENT_STEPS = 1000
_COUNT_CHUNK_BYTES = 4 << 20


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon | None = None,
    max_examples: int = 100_000,
) -> Lexicon:
    """Extend and refit the initial lexicon ``start`` using ``labels``, a table of ``doc_id`` and ``toxic`` (0 or 1).

    Training uses at most ``max_examples`` labelled ids, sampled by hash. Every candidate is fitted, and is kept or
    pruned on its fitted weight alone. Labels with a null in either column are ignored, and an id with conflicting
    labels is treated as toxic. Documents with the same normalized text are deduplicated into one example, which is
    toxic if at least half of them are. If either class has no examples, ``start`` is returned unchanged.
    """
    start = start or Lexicon.of()
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    normalized = labelled.mapInArrow(_normalize_examples, "text string, toxic boolean")
    examples = materialize(
        normalized.groupBy("text").agg(
            F.expr("2 * count_if(toxic) >= count(*) AS toxic")
        )
    )
    num_toxic, num_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not num_toxic or not num_clean:
        return start
    candidates = _select_candidate_patterns(
        examples, num_toxic / (num_toxic + num_clean)
    )
    return _refit_weights(
        replace(start, weights=dict.fromkeys(candidates, 0.0) | dict(start.weights)),
        examples,
    )


def _normalize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, normalized in iter_normalized_chunks(batch):
            yield pa.record_batch(
                {"text": pa.array(normalized, pa.string()), "toxic": chunk["toxic"]}
            )


def _select_candidate_patterns(examples: DataFrame, base_rate: float) -> list[str]:
    """Return all patterns whose share of toxic documents is significantly above the base rate.

    A stem must occur with at least two distinct suffixes in toxic documents. Otherwise "pathetic" alone would cause
    a false positive on "pathway".
    """
    schema = "pattern string, toxic long, total long, first_ending string, last_ending string"
    has_multiple_suffixes = F.expr("min(first_ending) < max(last_ending) AS varies")
    log_likelihood_ratio = (
        f"toxic * ln(toxic / total / {base_rate!r}D)"
        f" + coalesce((total - toxic) * ln((total - toxic) / total / {1 - base_rate!r}D), 0)"
    )
    candidates = (
        examples.mapInArrow(_count_patterns, schema)
        .groupBy("pattern")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("total").alias("total"),
            has_multiple_suffixes,
        )
        .where("endswith(pattern, ' ') OR varies")
        .where(F.col("toxic") > max(_MIN_TOXIC_SHARE, base_rate) * F.col("total"))
        .where(F.expr(log_likelihood_ratio) >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return sorted(candidates.select("pattern").toArrow()["pattern"].to_pylist())


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per word and stem, with each stem's min and max suffix in toxic documents."""
    for chunk in split_batches_by_bytes(batches, "text", _COUNT_CHUNK_BYTES):
        tokens = pc.split_pattern(chunk["text"], " ")
        rows = pc.list_parent_indices(tokens).to_numpy()
        words = tokens.flatten().dictionary_encode()
        lengths = pc.utf8_length(words.dictionary).to_numpy()[words.indices]
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        in_toxic = (
            np.bincount(
                words.indices.to_numpy()[is_toxic[rows]],
                minlength=len(words.dictionary),
            )
            > 0
        )
        for terms, suffixes, terminator, min_length in _words_and_stems(
            words.dictionary
        ):
            terms = terms.dictionary_encode()
            is_eligible = lengths >= min_length
            pairs = np.sort(
                terms.indices.to_numpy().astype(np.int64)[words.indices][is_eligible]
                << 32
                | rows[is_eligible]
            )
            pairs = pairs[is_run_start(pairs)]
            total_counts = np.bincount(pairs >> 32, minlength=len(terms.dictionary))
            toxic_counts = np.bincount(
                pairs[is_toxic[pairs & 0xFFFFFFFF]] >> 32, minlength=len(total_counts)
            )
            patterns = pc.binary_join_element_wise(
                " ", terms.dictionary, terminator, ""
            )
            suffix_bounds = _min_max_endings(
                terms.indices.filter(in_toxic),
                suffixes.filter(in_toxic),
                len(total_counts),
            )
            yield pa.record_batch(
                {
                    "pattern": patterns,
                    "toxic": toxic_counts,
                    "total": total_counts,
                    **suffix_bounds,
                }
            ).filter(total_counts > 0)


def _words_and_stems(words: pa.Array) -> Iterator[tuple[pa.Array, pa.Array, str, int]]:
    """Yield the terms, suffixes, pattern terminator and minimum word length for whole words and each stem length.

    A suffix is only the next letter, except at the longest stem length, where it is the rest of the word.
    """
    yield words, pa.nulls(len(words), pa.string()), " ", 1
    for length in _STEM_LENGTHS:
        suffixes = pc.utf8_slice_codeunits(
            words, length, length + 1 if length + 1 in _STEM_LENGTHS else None
        )
        yield pc.utf8_slice_codeunits(words, 0, length), suffixes, "", length + 1


def _min_max_endings(
    term_ids: pa.Array, suffixes: pa.Array, num_terms: int
) -> dict[str, pa.Array]:
    """Return the lexicographically smallest and largest suffix for each term id, or null if it has none."""
    pairs = pa.table({"form": term_ids, "ending": suffixes}).filter(
        pc.not_equal(suffixes, "")
    )
    bounds = pairs.group_by("form", use_threads=False).aggregate(
        [("ending", "min"), ("ending", "max")]
    )
    bounds = bounds.take(
        pc.index_in(
            np.arange(num_terms, dtype=np.int32), bounds["form"].combine_chunks()
        )
    )
    return {
        "first_ending": bounds["ending_min"].combine_chunks(),
        "last_ending": bounds["ending_max"].combine_chunks(),
    }


def _refit_weights(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit weights and bias on the examples' matches, aggregating identical rows before collecting to the driver."""
    term_ids = {pattern: term_id for term_id, pattern in enumerate(lexicon.weights)}
    schema = pa.schema(
        {
            "toxic": pa.bool_(),
            "terms": pa.list_(pa.int32()),
            "amounts": pa.list_(pa.float64()),
        }
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in split_batches_by_bytes(batches, "text", _COUNT_CHUNK_BYTES):
            batch_matches = list(lexicon.matches(batch["text"].to_pylist(), automaton))
            # Model the bias as an extra feature with value 1 in every example.
            terms = [
                [*map(term_ids.get, matches), len(term_ids)]
                for matches in batch_matches
            ]
            yield pa.record_batch(
                [
                    batch["toxic"],
                    terms,
                    [[*matches.values(), 1.0] for matches in batch_matches],
                ],
                schema,
            )

    features = examples.mapInArrow(
        extract_features, "toxic boolean, terms array<int>, amounts array<double>"
    )
    samples = (
        features.groupBy(*features.columns)
        .count()
        .withColumn("order", F.xxhash64(*features.columns))
        .toArrow()
    )
    *weights, bias = _fit_logistic_regression(
        samples.sort_by("order"), np.array([*lexicon.weights.values(), lexicon.bias])
    ).tolist()
    selected_weights = {
        pattern: weight
        for pattern, weight in zip(term_ids, weights)
        if weight >= _MIN_WEIGHT
    }
    return replace(lexicon, weights=selected_weights, bias=bias)


def _fit_logistic_regression(samples: pa.Table, start: np.ndarray) -> np.ndarray:
    """Minimize log loss by accelerated projected gradient descent, with weak L2 regularization towards ``start``."""
    rows = pc.list_parent_indices(samples["terms"]).to_numpy()
    term_ids, feature_values = (
        pc.list_flatten(samples[name]).to_numpy() for name in ("terms", "amounts")
    )
    labels = samples["toxic"].to_numpy()
    counts = samples["count"].to_numpy()

    def sum_by_term(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            term_ids, feature_values * (counts * values)[rows], len(start)
        )

    curvature = (
        sum_by_term(np.bincount(rows, feature_values)) / 4 + _REGULARIZATION_STRENGTH
    )
    lower_bounds = np.append(np.zeros(len(start) - 1), -math.inf)
    weights = lookahead = start
    for step in range(_GRADIENT_STEPS):
        errors = (
            1 + np.tanh(np.bincount(rows, feature_values * lookahead[term_ids]) / 2)
        ) / 2 - labels
        updated = np.maximum(
            lookahead
            - (sum_by_term(errors) + _REGULARIZATION_STRENGTH * (lookahead - start))
            / curvature,
            lower_bounds,
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights
