"""Coin co-movement analysis on daily log returns. All public functions take ``star.price_history`` rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.operators.components import connected_components
from tickstar.operators.correlation import compute_pairwise_correlations
from tickstar.operators.latest import daily_closes
from tickstar.session import register_pickle_by_value
from tickstar.sources.scratch import materialize

register_pickle_by_value(__name__)


def return_series(prices: DataFrame) -> DataFrame:
    """Collect each coin's ``days`` (since the epoch) and log ``returns``, skipping days with no prior-day close."""
    coin_window = "OVER (PARTITION BY coin_id ORDER BY full_date)"
    returns = daily_closes(prices, "current_price").selectExpr(
        "coin_id",
        f"lag(full_date) {coin_window} = full_date - 1 AS follows_a_close",
        f"struct(unix_date(full_date) AS day, ln(current_price / lag(current_price) {coin_window}) AS value) AS step",
    )
    sorted_returns = F.expr(
        "sort_array(collect_list(if(follows_a_close, step, NULL))) AS steps"
    )
    return (
        returns.groupBy("coin_id")
        .agg(sorted_returns)
        .selectExpr("coin_id", "steps.day AS days", "steps.value AS returns")
    )


def return_correlation(prices: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the return correlation of each coin pair with at least ``min_days`` overlapping dates."""
    return compute_pairwise_correlations(materialize(return_series(prices)), min_days)


def comovement_groups(
    prices: DataFrame, min_days: int = 15, min_correlation: float = 0.8
) -> DataFrame:
    """Group strongly correlated coins into connected components, each identified by its smallest coin id."""
    series = materialize(return_series(prices))
    components = connected_components(
        compute_pairwise_correlations(series, min_days, min_correlation).select(
            "coin_a", "coin_b"
        )
    )
    return series.join(components, F.expr("coin_id = node"), "left").selectExpr(
        "coin_id",
        "coalesce(root, coin_id) AS group_id",
        "count(*) OVER (PARTITION BY coalesce(root, coin_id)) AS group_size",
        "coalesce(link_count, 0) AS link_count",
    )


def market_factor(prices: DataFrame, min_days: int = 15) -> DataFrame:
    """Compute the loadings and explained variance ratio of the first principal component of standardised returns.

    The coin-by-coin matrix is never built. It shares its leading eigenvalue with the day-by-day Gram matrix,
    whose size depends only on the number of days. A coin's loading is its projection onto the Gram matrix's
    leading eigenvector.
    """
    series = materialize(
        _standardise_series(return_series(prices).where(F.size("days") >= min_days))
    )
    daily_totals = (
        series.selectExpr("inline(arrays_zip(days, returns))")
        .groupBy("days")
        .agg(F.sum("returns"))
        .collect()
    )
    if not daily_totals:
        return series.selectExpr(
            "coin_id", "0L AS day_count", "0D AS loading", "0D AS explained_share"
        )
    calendar, day_sums = map(np.array, zip(*sorted(daily_totals)))

    partial_cells = series.mapInArrow(
        partial(_partial_gram_matrix, calendar), "cell long, product double"
    )
    cell_sums = (
        partial_cells.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    gram_matrix = cell_sums["product"].to_numpy().reshape(len(calendar), len(calendar))
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    weights = eigenvectors[:, -1] / np.sqrt(eigenvalues[-1])
    weights = weights if weights @ day_sums >= 0 else -weights

    # Each coin's series has unit norm, so the trace equals the number of coins.
    explained_variance_ratio = float(eigenvalues[-1] / gram_matrix.trace())
    weighted = series.withColumn(
        "weight", F.map_from_arrays(F.lit(calendar), F.lit(weights))
    )
    return weighted.selectExpr(
        "coin_id",
        "bigint(size(days)) AS day_count",
        f"{_total('zip_with(days, returns, (day, x) -> weight[day] * x)')} AS loading",
    ).withColumn("explained_share", F.lit(explained_variance_ratio))


def _standardise_series(series: DataFrame) -> DataFrame:
    """Drop constant series and normalise the rest to zero mean and unit L2 norm."""
    return (
        series.where("array_min(returns) < array_max(returns)")
        .selectExpr("*", f"{_total('returns')} / size(returns) AS mean")
        .selectExpr(
            "*",
            f"sqrt({_total('transform(returns, x -> pow(x - mean, 2))')}) AS length",
        )
        .withColumn("returns", F.expr("transform(returns, x -> (x - mean) / length)"))
    )


def _partial_gram_matrix(
    calendar: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's contribution to the day-by-day Gram matrix."""
    gram_matrix = np.zeros((len(calendar), len(calendar)))
    for batch in batches:
        days = batch["days"]
        returns = np.zeros((len(batch), len(calendar)))
        indices = days.value_parent_indices().to_numpy(), np.searchsorted(
            calendar, days.flatten().to_numpy()
        )
        returns[indices] = batch["returns"].flatten().to_numpy()
        gram_matrix += returns.T @ returns
    yield pa.record_batch(
        {"cell": np.arange(gram_matrix.size), "product": gram_matrix.ravel()}
    )


def _total(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (so_far, value) -> so_far + value)"
