"""Compute the connected components of a graph by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from degreewatch.session import materialize


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node reachable via (``node``, ``peer``) edges.

    Root nodes have no row of their own in the output.
    """
    edges = materialize(
        input_edges.where("node <> peer")
        .selectExpr("greatest(node, peer) AS node", "least(node, peer) AS peer")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("peer", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("hub")).agg(
        F.min("peer").alias("lowest")
    )
    return edges.join(min_neighbours, expr("peer = hub"), "left").selectExpr(
        "node", "coalesce(lowest, peer) AS peer"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("peer").alias("lowest"))
    return (
        edges.join(min_neighbours, "node", "left")
        .selectExpr("IF(peer = lowest, node, peer) AS node", "lowest AS peer")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, peer, false) AS (node, points_down)"
    )
    has_extra_edges = expr("bool_or(points_down) AND count(*) > 1 AS crowded")
    return endpoints.groupBy("node").agg(has_extra_edges).where("crowded").isEmpty()
