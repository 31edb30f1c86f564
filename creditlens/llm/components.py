"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.scratch import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every end of an edge (a, b).

    Alternates the large-star and small-star steps of Kiveris et al.
    (2014): each step only finds minima and joins them back, and the
    number of rounds grows with the logarithm of the longest path. Edges
    from a node to itself, or to null, say nothing and are ignored.
    """
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, seen = saved(pairs, "edges"), None
    while True:
        # Large star: every larger neighbour of a node moves to the node's smallest neighbour.
        upward = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
        low = pairs.union(upward).groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = upward.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: a node and its smaller neighbours move to the smallest of these.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b")
        pairs = saved(moved.union(low.select("a", F.col("low").alias("b"))).distinct(), "edges")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    found = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return found.union(found.select(F.col("root").alias("node"), "root").distinct())
