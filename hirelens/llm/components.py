"""Connected components of graphs whose links and nodes are tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for each node of ``links`` (a long, b long).

    Each round turns the neighbours of every node towards the smallest among them, first the larger
    neighbours and then the smaller ones, until every node points at its root. The rounds grow with the
    logarithm of the longest path. Links from a node to itself and those with a null are left out.
    """
    pairs = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    pairs, before = stored(pairs.distinct(), "components"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs
        before = state
        both = pairs.union(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        pairs = (both.where(F.col("root") > F.col("node")).join(least, "node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        least = pairs.groupBy("node").agg(F.min("root").alias("low"))
        below = pairs.join(least, "node").where(F.col("root") != F.col("low")).select("root", "low")
        pairs = stored(below.union(least).toDF("node", "root").distinct(), "components")
