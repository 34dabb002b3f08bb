"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.operators.joins import join_lookup
from spinledger.workspace import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the minimum node reachable from it.

    Edges must satisfy `low` < `high`. Alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
    and even a long chain converges in a logarithmic number of iterations.
    """
    edges = reliable_checkpoint(edges.select("low", "high"))
    while not _is_forest_of_stars(edges):
        edges = reliable_checkpoint(
            _small_star(reliable_checkpoint(_large_star(edges)))
        )
    roots = edges.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return roots.union(edges.select("high", "low"))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select(F.coalesce("lowest", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    leaf = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(F.col("lowest").alias("low"), leaf.alias("high")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    not_converged = (F.bool_or("has_lower") & (F.count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("node").agg(not_converged).where("unsettled").isEmpty()
