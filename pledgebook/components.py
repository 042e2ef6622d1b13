"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pledgebook.functions.expressions import alias_expressions
from pledgebook.session import cut_lineage
from pledgebook.skew import with_group_minimum


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its connected component.

    Input edges must be distinct and point from a `node` to a smaller `parent`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014, so even a long chain converges in few iterations and the number of edges never grows.
    """
    while not _is_star_forest(edges_df):
        edges_df = cut_lineage(_small_star(cut_lineage(_large_star(edges_df))))
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, node, parent, parent, node) AS (node, neighbour)"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a parent has no other neighbour."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(
            *alias_expressions(degree="count(*)", is_child="bool_or(neighbour < node)")
        )
    )
    return degrees_df.filter("is_child AND degree > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_minimum(_symmetrize_edges(edges_df), "node", "neighbour", "smallest")
        .filter("neighbour > node")
        .selectExpr("neighbour AS child", "least(node, smallest) AS parent")
        .withColumnRenamed("child", "node")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    return (
        with_group_minimum(edges_df, "node", "parent", "smallest")
        .selectExpr("IF(parent = smallest, node, parent) AS node", "smallest AS parent")
        .distinct()
    )
