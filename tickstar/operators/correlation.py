"""Tiled computation of a correlation matrix for time series with missing values.

A self-join on date would shuffle one row per pair and date. Instead, each series is replicated as a single row
to every tile involving its block, and a task computes each tile from its two blocks. The cost scales with the
number of coins and days, not with the number of facts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_SIZE = 256
_PAIRS_SCHEMA = "coin_a string, coin_b string, day_count long, correlation double"


def compute_pairwise_correlations(
    series: DataFrame,
    min_days: int,
    min_corr: float = -1.0,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return the coin pairs whose Pearson correlation over their overlapping days is at least ``min_corr``.

    ``series`` has one row per ``coin_id``, with equal-length arrays ``days`` and ``returns``, and is read
    twice. A pair needs at least ``min_days`` overlapping days, over which neither coin's returns are constant.
    """

    def correlate_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("coin_id")
        returns = _to_dense_matrix(tile)
        blocks = tile["block"].to_numpy()
        is_diagonal = tile["low_block"][0] == tile["high_block"][0]
        results = []
        for row in range(len(tile)):
            candidates = (
                row
                + 1
                + np.flatnonzero(is_diagonal | (blocks[row + 1 :] != blocks[row]))
            )
            valid_idx, day_counts, correlations = _correlate(
                returns[row], returns[candidates], min_days
            )
            mask = correlations >= min_corr
            results.append(
                (
                    np.full(mask.sum(), row),
                    candidates[valid_idx][mask],
                    day_counts[mask],
                    correlations[mask],
                )
            )
        left_idx, right_idx, day_counts, correlations = map(
            np.concatenate, zip(*results)
        )
        columns = [
            tile["coin_id"].take(left_idx),
            tile["coin_id"].take(right_idx),
            day_counts,
            correlations,
        ]
        return pa.table(columns, ["coin_a", "coin_b", "day_count", "correlation"])

    eligible_series = series.where(F.size("days") >= min_days)
    block_count = max(1, math.ceil(eligible_series.count() / block_size))
    tiles = eligible_series.selectExpr(
        "coin_id",
        "days",
        "returns",
        f"pmod(hash(coin_id), {block_count}) AS block",
        f"explode(sequence(0, {block_count - 1})) AS other_block",
    ).selectExpr(
        "*",
        "least(block, other_block) AS low_block",
        "greatest(block, other_block) AS high_block",
    )
    # Tiles are cheap to shuffle but expensive to compute, so AQE must not coalesce the partitions.
    partitioned_tiles = tiles.repartition(
        block_count * (block_count + 1), "low_block", "high_block"
    )
    return partitioned_tiles.groupBy("low_block", "high_block").applyInArrow(
        correlate_tile, _PAIRS_SCHEMA
    )


def _to_dense_matrix(tile: pa.Table) -> np.ndarray:
    """Pivot the tile's returns into a coin-by-day matrix, with NaN for missing values."""
    days = tile["days"].combine_chunks()
    returns = tile["returns"].combine_chunks()
    unique_days, day_idx = np.unique(days.flatten().to_numpy(), return_inverse=True)
    matrix = np.full((len(tile), len(unique_days)), np.nan)
    matrix[days.value_parent_indices().to_numpy(), day_idx] = (
        returns.flatten().to_numpy()
    )
    return matrix


def _correlate(
    target: np.ndarray, candidates: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, overlapping day counts and correlations with ``target`` of the valid ``candidates``."""
    overlap = ~np.isnan(candidates + target)
    valid_idx = np.flatnonzero(overlap.sum(axis=1) >= min_days)
    overlap = overlap[valid_idx]
    x = _center_rows(np.broadcast_to(target, overlap.shape), overlap)
    y = _center_rows(candidates[valid_idx], overlap)
    denominator = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    has_variance = denominator > 0
    correlations = (x * y).sum(axis=1)[has_variance] / denominator[has_variance]
    return (
        valid_idx[has_variance],
        overlap.sum(axis=1)[has_variance],
        correlations.clip(-1, 1),
    )


def _center_rows(values: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Mean-center each row. Subtracting the row maximum first ensures that a constant row becomes exactly 0."""
    row_max = np.where(present, values, -np.inf).max(axis=1, keepdims=True)
    shifted = np.where(present, values - row_max, 0.0)
    return (
        shifted
        - shifted.sum(axis=1, keepdims=True) / present.sum(axis=1, keepdims=True)
    ) * present
