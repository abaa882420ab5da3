"""Connected components by star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.operators.totals import with_group_aggregates
from tickstar.session import register_pickle_by_value
from tickstar.sources.scratch import materialize

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its degree (``link_count``) and component ``root``.

    The root is the smallest node in the component. Each task first reduces its own edges to one row per node,
    so the edges of a dense component are never stored or shuffled. The number of subsequent iterations grows
    with the logarithm of a component's size, not with its diameter, and no iteration increases the edge count.
    """
    node_type = edges.dtypes[0][1]
    contracted = edges.mapInArrow(
        _find_local_components, f"node {node_type}, root {node_type}, link_count long"
    )
    nodes = materialize(
        contracted.groupBy("node", "root").agg(F.expr("sum(link_count) AS link_count"))
    )

    stars = nodes.where("root < node").selectExpr("root AS low", "node AS high")
    while not _is_forest_of_stars(stars):
        stars = materialize(_small_star(_large_star(stars)).distinct())
    by_node = nodes.union(stars.selectExpr("high", "low", "0L")).groupBy("node")
    return by_node.agg(
        F.expr("min(root) AS root"), F.expr("sum(link_count) AS link_count")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute connected components independently for each batch of edges."""
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns)
        nodes = endpoints.unique().sort()
        edges = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        roots = np.arange(len(nodes))
        while np.ptp(endpoint_roots := roots[edges], axis=0).any():
            np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            roots = roots[roots]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(roots),
                "link_count": np.bincount(edges.ravel()),
            }
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    adjacency = edges.selectExpr("stack(2, low, high, high, low) AS (node, peer)")
    return (
        _with_min_neighbor(adjacency)
        .where("peer > node")
        .selectExpr("least(smallest, node) AS low", "peer AS high")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    adjacency = edges.selectExpr("high AS node", "low AS peer")
    return _with_min_neighbor(adjacency).selectExpr(
        "smallest AS low", "if(peer = smallest, node, peer) AS high"
    )


def _with_min_neighbor(adjacency: DataFrame) -> DataFrame:
    return with_group_aggregates(adjacency, "node", "peer", smallest=("min", "peer"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, low, false, high, true) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(points_down) AND count(*) > 1 AS is_open")
    )
    return nodes.where("is_open").isEmpty()
