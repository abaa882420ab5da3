"""Deadband filter: track an anchor price that updates only when the price leaves a percentage band around it.

The filter is sequential, but a long series can still be split across tasks. For any entry anchor, the first
price in a slice to leave the band is a new running maximum or minimum of that slice. This allows three steps:

1. for each new running maximum or minimum in a slice, compute the final anchor if it were the first update;
2. chain those outcomes in one short pass per series to get each slice's entry anchor;
3. replay each slice's prices from its entry anchor.

The result is identical to a single sequential pass. An unsplit series needs only the last step. Spark sorts
the rows and streams them in batches, so no task holds a whole slice in memory. Within a batch, a vectorized
NumPy search finds the price that would replace each one as the anchor, and pointer jumping resolves the chain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.operators.ordered import OrderedGroups
from tickstar.operators.slices import SLICE_COLUMN
from tickstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

# No price is within the band of a NaN anchor, so the first price of a series always replaces it.
_NO_ANCHOR = math.nan


def apply_deadband(series: OrderedGroups, band_pct: float) -> DataFrame:
    """Return the rows that set a new anchor (``sets_anchor``) and the last row of each series (``ends_series``).

    The first ``current_price`` of a series is its initial anchor. A later price replaces the anchor if it differs
    by at least ``band_pct`` percent. ``anchor_price`` is the anchor before the row, or null for the first row.
    Keys must not be null and prices must be positive and finite.
    """
    if series.is_cut:
        # Safe to broadcast: there is one row per slice, and the slice count is capped.
        seeded_df = series.rows.join(
            F.broadcast(_compute_entry_anchors(series, band_pct)), series.piece, "left"
        )
    else:
        seeded_df = series.rows.selectExpr(
            "*", "double(NULL) AS _entry", "false AS _continues"
        )
    sorted_df = series.with_rows(seeded_df).with_edges()
    df = sorted_df.selectExpr(
        *series.columns,
        "_closes AND _continues IS NOT TRUE AS ends_series",
        "if(_opens, coalesce(_entry, double('NaN')), 0) AS _entry",
    )
    schema = f"{_build_schema_ddl(df, series.columns)}, ends_series boolean, anchor_price double, sets_anchor boolean"
    return df.mapInArrow(partial(_replay_slices, band_pct), schema)


def _compute_entry_anchors(series: OrderedGroups, band_pct: float) -> DataFrame:
    """Return each slice's entry anchor and whether another slice follows it in the series."""
    key_ddl = _build_schema_ddl(series.rows, series.piece)
    return (
        series.with_rows(series.rows.where(f"{SLICE_COLUMN} IS NOT NULL"))
        .with_edges()
        .selectExpr(*series.piece, "current_price", "_closes")
        .mapInArrow(
            partial(_compute_slice_outcomes, band_pct),
            f"{key_ddl}, first_moves array<double>, last_anchors array<double>",
        )
        .groupBy(*series.keys)
        .applyInArrow(
            lambda slices: _chain_slice_outcomes(band_pct, slices),
            f"{key_ddl}, _entry double, _continues boolean",
        )
    )


def _compute_slice_outcomes(
    band_pct: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Step 1: yield one row per slice with its candidate first anchor updates and the final anchor for each."""
    paths = _CandidatePaths(band_pct)
    for batch in batches:
        end_indices = np.flatnonzero(batch["_closes"].to_numpy(zero_copy_only=False))
        *completed_chunks, remaining_prices = np.split(
            batch["current_price"].to_numpy(), end_indices + 1
        )
        for end_index, prices in zip(end_indices, completed_chunks):
            paths.follow(prices)
            yield (
                batch.slice(end_index, 1)
                .drop_columns(["current_price", "_closes"])
                .append_column("first_moves", pa.array([paths.first_moves]))
                .append_column("last_anchors", pa.array([paths.last_anchors]))
            )
            paths = _CandidatePaths(band_pct)
        paths.follow(remaining_prices)


def _chain_slice_outcomes(band_pct: float, slices: pa.Table) -> pa.Table:
    """Step 2: chain the slice outcomes of one series to get each slice's entry anchor."""
    slices = slices.sort_by(SLICE_COLUMN)
    entry_anchors = [_NO_ANCHOR]
    for first_moves, last_anchors in zip(
        slices["first_moves"][:-1], slices["last_anchors"][:-1]
    ):
        outcomes, anchor = (
            zip(first_moves.as_py(), last_anchors.as_py()),
            entry_anchors[-1],
        )
        entry_anchors.append(
            next(
                (
                    last
                    for price, last in outcomes
                    if not _is_within_band(price, anchor, band_pct)
                ),
                anchor,
            )
        )
    return (
        slices.drop_columns(["first_moves", "last_anchors"])
        .append_column("_entry", pa.array(entry_anchors))
        .append_column(
            "_continues", pa.array([True] * (len(entry_anchors) - 1) + [False])
        )
    )


def _replay_slices(
    band_pct: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Step 3: replay each slice or unsplit series from the anchor in its first row's ``_entry`` (0 on other rows)."""
    last_anchor = _NO_ANCHOR
    for batch in batches:
        prices = batch["current_price"].to_numpy()
        entry_anchors = batch["_entry"].to_numpy().copy()
        row_count = len(batch)
        entry_anchors[0] = entry_anchors[0] or last_anchor
        is_start = entry_anchors != 0
        indices = np.arange(row_count)
        slice_ids = np.append(np.cumsum(is_start), 0)
        price_index = _MinMaxIndex(prices, band_pct)

        first_updates = price_index.first_outside(
            entry_anchors[is_start], indices[is_start]
        )
        successors = price_index.successors()
        jumps = np.where(slice_ids[successors] == slice_ids, successors, row_count)
        is_visited = np.zeros(row_count + 1, bool)
        targets = first_updates[
            slice_ids[first_updates] == slice_ids[indices[is_start]]
        ]
        while (targets < row_count).any():
            is_visited[targets] = True
            targets, jumps = jumps[is_visited], jumps[jumps]

        sets_anchor = is_visited[:row_count]
        anchors_after = np.where(sets_anchor, prices, entry_anchors)[
            np.maximum.accumulate(indices * (sets_anchor | is_start))
        ]
        last_anchor = anchors_after[-1]
        yield (
            batch.drop_columns("_entry")
            .append_column(
                "anchor_price",
                pa.array(
                    np.where(is_start, entry_anchors, np.roll(anchors_after, 1)),
                    from_pandas=True,
                ),
            )
            .append_column("sets_anchor", pa.array(sets_anchor))
            .filter(sets_anchor | batch["ends_series"].to_numpy(zero_copy_only=False))
        )


class _MinMaxIndex:
    """Sparse table of min and max prices over power-of-two ranges, used to skip ranges that stay within a band."""

    def __init__(self, prices: np.ndarray, band_pct: float):
        self._prices, self._band_pct = prices, band_pct
        # A range that extends past the last price includes this NaN sentinel, so it is never skipped.
        self._extremes = [(np.append(prices, math.nan),) * 2]
        for level in range(len(prices).bit_length() - 1):
            low, high = self._extremes[-1]
            shift = -(1 << level)
            self._extremes.append(
                (
                    np.minimum(low, np.roll(low, shift)),
                    np.maximum(high, np.roll(high, shift)),
                )
            )

    def first_outside(
        self, anchors: np.ndarray, start_indices: np.ndarray
    ) -> np.ndarray:
        """Return each anchor's first out-of-band index at or after its start index, or the row count if there is none."""
        indices = start_indices.copy()
        for level, extremes in reversed(list(enumerate(self._extremes))):
            low_in_band, high_in_band = (
                _is_within_band(extreme[indices], anchors, self._band_pct)
                for extreme in extremes
            )
            indices[low_in_band & high_in_band] += 1 << level
        return indices

    def successors(self) -> np.ndarray:
        """Return the index that would replace each row as the anchor, plus a self-referencing sentinel for no successor."""
        row_count = len(self._prices)
        return np.append(
            self.first_outside(self._prices, np.arange(1, row_count + 1)), row_count
        )


class _CandidatePaths:
    """Tracks each price that could be a slice's first anchor update, and the latest anchor that results from it."""

    def __init__(self, band_pct: float):
        self.first_moves = np.empty(0)
        self.last_anchors = np.empty(0)
        self._band_pct = band_pct
        self._low = math.inf
        self._high = 0.0

    def follow(self, prices: np.ndarray) -> None:
        lows = np.minimum.accumulate(np.append(self._low, prices))
        highs = np.maximum.accumulate(np.append(self._high, prices))
        self._low, self._high = lows[-1], highs[-1]
        fits_in_band = lows >= highs * (
            (100 - self._band_pct) / (100 + self._band_pct) - 1e-9
        )
        candidate_indices = np.flatnonzero(
            fits_in_band[:-1] & ((prices < lows[:-1]) | (prices > highs[:-1]))
        )

        price_index = _MinMaxIndex(prices, self._band_pct)
        row_count = len(prices)
        successors = price_index.successors()
        final_indices = np.where(
            successors < row_count, successors, np.arange(row_count + 1)
        )
        for _ in range(row_count.bit_length()):
            final_indices = final_indices[final_indices]
        anchor_indices = final_indices[
            price_index.first_outside(
                self.last_anchors, np.zeros(len(self.last_anchors), int)
            )
        ]
        self.last_anchors[anchor_indices < row_count] = prices[
            anchor_indices[anchor_indices < row_count]
        ]
        self.first_moves = np.append(self.first_moves, prices[candidate_indices])
        self.last_anchors = np.append(
            self.last_anchors, prices[final_indices[candidate_indices]]
        )


def _is_within_band(
    price: float | np.ndarray, anchor: float | np.ndarray, band_pct: float
) -> bool | np.ndarray:
    return abs(100 * (price / anchor - 1)) < band_pct


def _build_schema_ddl(df: DataFrame, columns: Sequence[str]) -> str:
    types = dict(df.dtypes)
    return ", ".join(f"{name} {types[name]}" for name in columns)
