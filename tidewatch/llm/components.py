"""Connected components of a graph given by its links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import stored


def connected(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every linked node.

    Each round hangs every node's larger neighbours below its smallest neighbour, then every node
    with its smaller neighbours below the smallest of them. Links only move between nodes of one
    component, and rounds end when they no longer change; their number grows with the logarithm
    of the longest chain. Links that are null at an end or join a node to itself are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("high"),
                                              F.least(a, b).alias("low")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        hung = (both.where("other > node").join(least, "node")
                .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        smallest = hung.groupBy("high").agg(F.min("low").alias("least"))
        down = hung.join(smallest, "high")
        edges = stored(down.select(F.col("low").alias("high"), F.col("least").alias("low"))
                       .where("high > low").union(smallest).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
                        ).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.union(edges.select("low", "low")).distinct()
