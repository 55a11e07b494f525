"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.workspace import Store
from tallyhouse.operators.rows import join_skewed_lookup


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the same two columns and is treated as undirected. The large-star and small-star steps of
    Kiveris et al. are repeated until each component is a star, which takes few iterations even on a long chain.
    Each step aggregates a minimum per node and joins it back, so adjacency lists are never materialised.
    """
    edges = store(_canonicalise_edges(edges))
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    oriented_df = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    return oriented_df.filter("node != root").distinct()


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum of the smaller neighbours of the node in ``endpoint_col``, if it has any."""
    return join_skewed_lookup(
        edges,
        edges.groupBy("node").agg(F.min("root")).toDF(endpoint_col, "least"),
        [endpoint_col],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "root").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = _with_min_neighbour(edges, "node")
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    occurrences_df = edges.select("node").union(edges.select("root").distinct())
    return occurrences_df.groupBy("node").count().filter("count > 1").count() == 0
