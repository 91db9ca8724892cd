"""Connected components of an undirected graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Each step is an aggregation and a join, so no task ever holds a
whole component or all neighbours of one node, and even a long chain converges in few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tickscale.operators.skew import aggregate_for_skew_join
from tickscale.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges (`a`, `b`).

    Root nodes have no row of their own in the output.
    """
    edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND bool_or(points) AS is_inner")
    )
    return node_flags.where("is_inner").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = aggregate_for_skew_join(
        edges, "node", F.min("root").alias("least")
    ).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(
        aggregate_for_skew_join(edges, "node", F.min("root").alias("least")), "node"
    )
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
