"""Connected components of a link table, as joins and aggregates that Spark spreads over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a bigint, b bigint); component is the smallest node reached.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its larger ones, then
    to its smaller ones. The number of rounds grows with the logarithm of the longest chain. Each round is
    checkpointed, so a lost executor costs one round at most. Links of a node to itself are ignored.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = edges.where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = edges.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
        )).alias("e")).select("e.*").where("a <> b").distinct().checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
