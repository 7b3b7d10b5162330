"""Connected components of a table of links, by DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlab.session import materialise


def component_roots(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: columns node, root.

    ``links`` has columns a and b in any order.  Each round points all greater
    neighbours of a node at its smallest neighbour, then does the same for the
    smaller ones, until every component is a star around its smallest node.
    The number of rounds grows with the logarithm of the longest chain.  Roots
    themselves are left out, and so are nodes without links.
    """
    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())

    pairs = materialise(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .where("node > root").distinct())
    before = state(pairs)
    while before[0]:
        both = pairs.union(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = materialise(small.union(lowest).distinct())
        after = state(pairs)
        if after == before:
            break
        before = after
    return pairs
