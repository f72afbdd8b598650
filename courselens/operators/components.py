"""Distributed connected components for graphs too large for one machine.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is roughly logarithmic in the longest path. Each step only aggregates minima
and joins them back, so no node's adjacency list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from courselens.operators.joins import lookup_join
from courselens.sources.scratch import materialize_as_parquet


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted, since each is its own root.
    """
    non_loop_edges = edge_list.toDF("a", "b").filter("a != b")
    edges = materialize_as_parquet(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        ).distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = materialize_as_parquet(
            _small_star(materialize_as_parquet(_large_star(edges), "edges")), "edges"
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = lookup_join(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"]
    )
    return joined.selectExpr("node", "coalesce(least, via) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(has_root) AND count(*) > 1 AS loose"))
        .filter("loose")
        .isEmpty()
    )
