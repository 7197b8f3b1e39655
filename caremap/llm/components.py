"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremap.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """node, component (smallest node reachable) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest one, then its smaller neighbours are.  Both keep
    the components and shorten the paths, so that few rounds, about the
    logarithm of the longest path, leave only stars around the smallest nodes.
    Each round is written to the shared checkpoint folder.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("u != v").distinct(), "component-links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = (both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(lowest.filter("low < u").select("u", F.col("low").alias("v"))).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(least, "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(least.select("u", F.col("low").alias("v"))).distinct())
        new = stored(small, "component-links")
        changed = new.join(edges, ["u", "v"], "left_anti").limit(1).count() or edges.join(
            new, ["u", "v"], "left_anti").limit(1).count()
        edges = new
        if not changed:
            break
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
