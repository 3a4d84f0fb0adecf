"""Connected components of a graph given as edges, by alternating star steps.

Every step points nodes to smaller neighbours through an aggregate and a join, so no node's
neighbours are gathered in one place and nothing but the answer whether to go on reaches the driver.
Each round is stored in the shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import store


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    around = _both_ways(edges)
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges point from a to b < a)."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).filter("a <> b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node points to one root at most, and no root points on."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("root")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    return ends.groupBy("node").agg((F.sum("out") + F.max("root")).alias("roles")).filter("roles > 1").isEmpty()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node with an edge to another; root is the smallest node reachable."""
    pairs = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).filter("a <> b").distinct()
    while True:
        pairs = store(_small_star(_large_star(pairs)), "components")
        if _all_stars(pairs):
            break
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
