"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.stored import stored


def _point_to_least(pairs: DataFrame) -> DataFrame:
    """For rows (node, other): every neighbour of a node, and the least node around it."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return pairs.join(least, "node")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every edge (a, b) leads to the centre of a star, so that nothing is left to do."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).filter("out > 1 or out + into > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the least node.

    Each round links all larger neighbours of a node to the least node around it, then all
    smaller ones; rounds grow with the logarithm of a component's size. No component is
    gathered anywhere: rows stay edges, and their number does not grow. Loops and repeated
    edges are allowed; null ends are ignored.
    """
    current = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while not _all_stars(current):
        both = current.select(F.col("a").alias("node"), F.col("b").alias("other")).union(current.select("b", "a"))
        large = _point_to_least(both).filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).filter("node <> other")
        small = _point_to_least(down)
        moved = small.filter("other <> least").select(F.col("other").alias("a"), F.col("least").alias("b"))
        current = stored(small.select(F.col("node").alias("a"), F.col("least").alias("b")).union(moved).distinct(), "components")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
