"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps preserve connectivity and never increase the edge count. After a polylogarithmic number of
steps, every node links directly to the smallest node in its component. Each step is checkpointed to
shared storage, so losing an executor requires recomputing at most one step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.groups import with_group_aggregates
from featurelab.sources.storage import ScratchTable


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `node` and `root` for each node of a two-column edge list, except the smallest in each component."""
    left, right = edge_list.columns
    oriented_edges = edge_list.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    )
    edges = ScratchTable(oriented_edges.filter("node > root").distinct())
    while not _is_star_forest(edges.table):
        for step in (_large_star, _small_star):
            previous_edges = edges
            edges = ScratchTable(step(edges.table))
            previous_edges.remove()
    return edges.table


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes numbered from 0."""
    root = np.arange(num_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return (
        node_stats.agg(F.count_if(F.expr("least < node AND degree > 1"))).first()[0]
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], ["other"], least=(F.min, "other")
    )
    return edges_with_min.filter("other > node").selectExpr(
        "other AS node", "least(node, least) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], ["root"], least=(F.min, "root")
    )
    return edges_with_min.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()
