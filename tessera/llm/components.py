"""Connected components by randomised contraction.

Each round gives every node a fresh random rank and merges it into its
lowest-ranked neighbour, then drops links inside merged nodes.  The expected
number of nodes falls by a constant factor whatever the graph looks like, so
long chains and large stars both end after a logarithmic number of rounds.
Every round is a written table: a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.common import persist_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links ``a``-``b``; nodes of
    one component share their root.  No links give no rows."""
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")
    left = persist_table(links.filter("a <> b").select(both).select("l.*").distinct(), "links")[0]
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        rank = F.lit(len(rounds))
        lowest = F.min(F.struct(F.xxhash64("b", rank).alias("rank"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", rank).alias("rank"), F.col("a").alias("node"))
        merged = left.groupBy("a").agg(lowest.alias("low")).select(
            F.col("a").alias("node"), F.least("low", own)["node"].alias("root"))
        merged = persist_table(merged, "merged-nodes")[0]
        rounds.append(merged)
        one, two = (merged.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")) for side in "ab")
        left = persist_table(
            left.join(one, "a").join(two, "b").filter("root_a <> root_b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "links")[0]
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("later"))
        roots = rounds.pop().join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return roots
