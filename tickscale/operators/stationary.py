"""Stationary distribution of a random walk with uniform teleportation (PageRank)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tickscale.scratch import IterationCheckpointer

_STEPS_PER_TABLE = 6


def compute_stationary_distribution(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute each `node`'s stationary `share` from edges (`source`, `target`, `probability`).

    The walk follows an edge with probability `damping` and otherwise teleports to a random node.
    It always teleports from dangling nodes. The shares are proportional to the masses that solve
    `mass = 1 + damping * inflow`. Once an iteration adds at most `tolerance` to every mass, the
    relative error of each is within `tolerance`.

    Each iteration is one join and one sum. Edges are partitioned once, so only masses are shuffled.
    """
    # Zero-weight self-loops keep every node in the result and carry over its previous mass.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS weight", "1D AS own"
    )
    damped_edges = edges.select(
        "source", "target", damping * col("probability"), lit(0.0)
    )
    links = (
        self_loops.union(damped_edges)
        .repartition("source")
        .sortWithinPartitions("source")
        .persist()
    )
    masses = nodes.selectExpr("node AS source", "1D AS mass")
    checkpointer = IterationCheckpointer()
    aggregates = (
        expr("1 + sum(weight * mass) AS mass"),
        expr("sum(own * mass) AS previous"),
    )
    try:
        while True:
            for _ in range(_STEPS_PER_TABLE):
                updated_masses = (
                    links.join(masses, "source").groupBy("target").agg(*aggregates)
                )
                masses = updated_masses.withColumnRenamed("target", "source")
            masses = checkpointer.advance(masses)
            total_mass, max_delta = masses.selectExpr(
                "sum(mass)", "max(mass - previous)"
            ).first()
            if total_mass is None or max_delta <= tolerance:
                share = (col("mass") / lit(total_mass)).alias("share")
                return masses.select(col("source").alias("node"), share)
    finally:
        links.unpersist()
