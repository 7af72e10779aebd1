"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metascope.sources.workspace import checkpointed


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """node, root: for every node of a link, the smallest node that it can reach.

    Alternates two steps until nothing changes: each node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. Links never grow in number, and the rounds grow with the
    logarithm of the longest path. A node with very many links costs no single task, as smallest
    neighbours are combined before the shuffle and the joins can split it.
    """
    a, b = F.col(first), F.col(second)
    links = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    links, before = checkpointed(links), None
    if links.isEmpty():
        return links
    while True:
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        links = both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        smallest = links.groupBy("node").agg(F.min("root").alias("low"))
        joined = links.join(smallest, "node")
        links = checkpointed(
            joined.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(smallest.select("node", F.col("low").alias("root")))
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links.union(links.select(F.col("root").alias("node"), "root").distinct())
        before = now
