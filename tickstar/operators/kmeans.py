"""Deterministic k-means with ordered clusters.

MLlib's k-means uses a random initialization that depends on the partitioning. Here Lloyd's algorithm is
initialized from equal-frequency bins of the first feature, so reruns give the same clusters and the result
is never worse than that binning.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.operators.ordered import OrderedGroups


class NotConvergedError(RuntimeError):
    """Raised when cluster assignments are still changing after the maximum number of iterations."""


def assign_clusters(
    points: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int,
    max_steps: int = 1000,
) -> DataFrame:
    """Add a zero-based ``cluster_no``, ordered by each cluster's mean of the first feature.

    No cluster is empty, and every point is assigned to its nearest centroid. Raises ``NotConvergedError`` if that
    takes more than ``max_steps`` iterations. ``cluster_no`` is null on all rows if there are fewer than ``k``
    distinct points. Every iteration scans ``points``, so materialize it first.
    """
    row_count, distinct_count = points.agg(
        F.count("*"), F.count_distinct(*features)
    ).first()
    if distinct_count < k:
        return points.withColumn("cluster_no", F.expr("int(NULL)"))

    ranked_df = OrderedGroups.by(
        points, [], [features[0], id_column], row_count
    ).numbered("_rank", 0)
    bin_size, remainder = divmod(row_count, k)
    bin_sql = (
        f"greatest(_rank DIV {bin_size + 1}, (_rank - {remainder}) DIV {bin_size})"
    )
    centroids, _ = _compute_centroids(ranked_df, features, bin_sql, bin_sql, k)

    # ``assignment_sql`` is the assignment that produced ``centroids``, or -1 if that assignment cannot be returned.
    assignment_sql = "-1"
    for _ in range(max_steps):
        nearest_sql = _nearest_centroid_sql(features, centroids)
        next_centroids, reassigned_count = _compute_centroids(
            points, features, nearest_sql, assignment_sql, k
        )
        if not reassigned_count:
            cluster_ranks = np.argsort(
                np.argsort(centroids[:, 0], kind="stable")
            ).tolist()
            return points.withColumn(
                "cluster_no", F.get(F.lit(cluster_ranks), F.expr(assignment_sql))
            )
        is_empty = np.isnan(next_centroids[:, 0])
        assignment_sql = "-1" if is_empty.any() else nearest_sql
        centroids = _reseed_centroids(points, features, next_centroids[~is_empty], k)
    raise NotConvergedError(f"The clusters have not settled after {max_steps} steps.")


def _compute_centroids(
    points: DataFrame,
    features: Sequence[str],
    assignment_sql: str,
    previous_assignment_sql: str,
    k: int,
) -> tuple[np.ndarray, int]:
    """Return each cluster's centroid (NaN if it is empty) and the number of reassigned points."""
    clusters = points.groupBy(F.expr(assignment_sql)).agg(
        F.expr(f"count_if({assignment_sql} != {previous_assignment_sql})"),
        *(F.avg(name) for name in features),
    )
    centroids = np.full((k, len(features)), np.nan)
    total_reassigned = 0
    for cluster_no, reassigned_count, *centroid in clusters.collect():
        centroids[cluster_no] = centroid
        total_reassigned += reassigned_count
    return centroids, total_reassigned


def _reseed_centroids(
    points: DataFrame, features: Sequence[str], centroids: np.ndarray, k: int
) -> np.ndarray:
    """Extend ``centroids`` to ``k`` by repeatedly adding the point farthest from its nearest centroid."""
    while len(centroids) < k:
        farthest = F.expr(
            f"max(struct(array_min({_distances_sql(features, centroids)}), {', '.join(features)}))"
        )
        centroids = np.vstack([centroids, points.agg(farthest).first()[0][1:]])
    return centroids


def _distances_sql(features: Sequence[str], centroids: np.ndarray) -> str:
    squares = (
        [f"pow({name} - {coord!r}D, 2)" for name, coord in zip(features, centroid)]
        for centroid in centroids.tolist()
    )
    return f"array({', '.join(' + '.join(terms) for terms in squares)})"


def _nearest_centroid_sql(features: Sequence[str], centroids: np.ndarray) -> str:
    distances = _distances_sql(features, centroids)
    return f"int(array_position({distances}, array_min({distances})) - 1)"
