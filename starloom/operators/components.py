"""Connected components by alternating large-star and small-star steps.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014.
The number of iterations is logarithmic in the length of the longest path, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.rows import filter_not_null
from starloom.session import materialize


def edges_by_shared_value(df: DataFrame, node: str, value: str) -> DataFrame:
    """Build edges (``high``, ``low``) from each node to the minimum node sharing its non-null value, not all pairs."""
    nodes_df = filter_not_null(df, value).select(F.col(node).alias("high"), value)
    shared_df = (
        nodes_df.groupBy(value)
        .agg(F.min("high").alias("low"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    return (
        lookup_join(nodes_df, shared_df, [value], "inner")
        .where("high != low")
        .select("high", "low")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node connected to it. Minimum nodes are omitted."""
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", node)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(has_lower) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )
