"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.plans.storage import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return both.where("other > node").join(least, "node").select(
        F.col("other").alias("high"), F.least("least", "node").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), "least")
    return others.union(least).toDF("high", "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, named by its smallest node.

    ``edges`` has two columns of ``long`` node numbers, in any direction. Edges of a node to
    itself are ignored, so a node that has no other edge is not in the result. Stars are
    rewired until every node hangs from the smallest one it can reach; the number of steps
    grows with the logarithm of the graph's size, and each one is stored.
    """
    one, other = edges.columns
    edges = materialize(
        edges.where(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
        .distinct()
    )
    seen = None
    while True:
        # Equal counts and sums of a pair's hash mean equal tables, but for a chance of 2^-60.
        state = edges.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low"))
        ).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
