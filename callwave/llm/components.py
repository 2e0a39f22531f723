"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwave.workspace import saved


def _lean(edges: DataFrame) -> DataFrame:
    """Each link once, as ``node`` and the smaller ``root``."""
    return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one of its neighbours and itself."""
    both = edges.union(edges.select("root", "node")).toDF("x", "y")
    least = both.groupBy("x").agg(F.least("x", F.min("y")).alias("m"))
    return _lean(both.where("y > x").join(least, "x").select(F.col("y").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("m"))
    moved = edges.join(least, "node").select(F.col("root").alias("a"), F.col("m").alias("b"))
    return _lean(moved.union(least.select("node", "m")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that is not a root itself.

    ``edges`` has the columns ``a`` and ``b``. The stars of a node with very many neighbours are
    built by aggregation and joins, so no task holds a whole component. Each round is written to the
    shared folder, which keeps the lineage short; the number of rounds grows with the logarithm of
    the longest path.
    """
    found, before = saved(_lean(edges)), None
    while True:
        state = found.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return found
        before, found = state, saved(_small_star(_large_star(found)))
