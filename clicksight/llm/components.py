"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksight.llm.common import saved


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node it can reach.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then does the same with its smaller
    neighbours. Chains shorten by half per round and hubs never collect their
    neighbours in one row. Each round is written to the shared folder.
    Returns (node, root) for the nodes that have an edge.
    """
    current = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while True:
        linked = _both_ways(current)
        lowest = linked.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = linked.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = joined.select("a", F.col("low").alias("b")).union(joined.select("b", "low")).where("a <> b").distinct()
        following = saved(small, "components")
        if following.exceptAll(current).isEmpty() and current.exceptAll(following).isEmpty():
            return following.select(F.col("a").alias("node"), F.col("b").alias("root")).union(following.select("b", "b")).distinct()
        current = following
