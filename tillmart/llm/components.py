"""Connected components for the shallow, star-like graphs produced by duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.joins import skew_join
from tillmart.sources.storage import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the edges (a, b); root is the smallest node in its component.

    Large-star and small-star steps (Kiveris et al. 2014) rewire the edges, without adding any, until every
    component is a star around its smallest node. Duplicate clusters start close to that shape, and a chain takes a
    logarithmic number of steps. High-degree nodes are only aggregated, or joined in a way that Spark can split.
    """
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    joined = skew_join(
        edges, _get_min_neighbours(edges).toDF("root", "lowest"), "root", "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _get_min_neighbours(edges), "node")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_upper)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_upper) AND count(*) > 1 AS loose"))
        .filter("loose")
        .count()
        == 0
    )
