"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for edges (a, b).

    Every round links each node's neighbours to the smallest of them, first
    those above the node, then those below it, until nothing changes; the number
    of rounds grows with the logarithm of the longest path.  A node with very many
    neighbours is no hot spot: its smallest is found by a partial aggregation,
    and the join that hands it out can be split.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        # Larger neighbours move to the smallest neighbour, itself included.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("node"), F.least("a", "least").alias("least"))
        starred = (edges.join(least, F.col("b") == F.col("node"))
                   .select("a", F.col("least").alias("b")).distinct())
        # Smaller neighbours move to the smallest of them.
        least = starred.groupBy("a").agg(F.min("b").alias("least"))
        small = (starred.join(least, "a").where("b != least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        after = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(),
                       "edges")
        # Both hold each edge once, so equal counts and no new edge mean equal sets.
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges = after
