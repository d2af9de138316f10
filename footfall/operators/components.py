"""Connected components via alternating large-star and small-star (Kiveris et al., SoCC 2014).

Each iteration runs two joins over at most the original number of edges, and a path of n nodes
converges in about log2(n) iterations. No task holds a whole component or all edges of a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from footfall.operators import skew
from footfall.operators.joins import SaltedRows, join_on
from footfall.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, the smallest connected node.

    The smallest node of each component has no row of its own in the result.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct())
    while (status := _check_convergence_and_skew(edges)).is_tangled:
        edges = materialize(_large_star(edges, status.has_hot_node))
        edges = materialize(_small_star(edges, status.has_hot_node))
    return edges.toDF("node", "component")


def _check_convergence_and_skew(edges: DataFrame) -> Row:
    """Check whether any node with a smaller neighbour has degree > 1, and whether any node is hot."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return nodes.agg(
        bool_or((col("is_high") == 1) & (col("links") > 1)).alias("is_tangled"),
        bool_or(col("links") > skew.HOT_ROWS).alias("has_hot_node"),
    ).first()


def _with_min_neighbour(edges: DataFrame, node_col: str, salted: bool) -> DataFrame:
    """Add `smallest`, the minimum neighbour of the node in `node_col`; null if none is smaller."""
    min_neighbours = edges.groupBy(col("high").alias(node_col)).agg(
        F.min(edges["low"]).alias("smallest")
    )
    if salted:
        return SaltedRows(edges, [node_col]).join(min_neighbours, "left")
    return join_on(edges, min_neighbours, [node_col], "left")


def _large_star(edges: DataFrame, salted: bool) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, "low", salted)
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, salted: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _with_min_neighbour(edges, "high", salted)
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()
