"""Connected components of a graph held as a table of links.

Every round, each node picks the neighbour (or itself) that comes first in a
fresh random order; links then run between the picked nodes, and links within
one pick vanish.  A round removes a constant share of the nodes on average, so
the number of rounds grows with the logarithm of the largest component, also
for long chains.  A node with very many links only passes through partial
minima and joins that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmiles.llm.shared import staged


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (``node``, ``root``) for each node with a link to another one;
    nodes share a root exactly if links connect them.  The root is one of the
    component's nodes.  Node ids are longs; repeated links, links in either
    direction and links of a node to itself are fine."""
    spark = links.sparkSession
    low, high = F.least(a, b), F.greatest(a, b)
    now = staged(links.select(low.alias("a"), high.alias("b")).filter("a <> b").distinct())
    picks: list[DataFrame] = []
    while not now.isEmpty():
        order = F.lit(len(picks))
        near = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pick = (
            near.groupBy(F.col("a").alias("node"))
            .agg(F.min(F.struct(F.xxhash64("b", order), "b")).alias("best"))
            .select("node", F.when(F.xxhash64("node", order) < F.col("best.col1"), F.col("node"))
                    .otherwise(F.col("best.b")).alias("root"))
        )
        pick = staged(pick)
        picks.append(pick)
        now = (
            now.join(pick.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(pick.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .filter("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct()
        )
        now = staged(now)
    if not picks:
        return spark.createDataFrame([], "node long, root long")
    roots = picks[-1]
    for pick in reversed(picks[:-1]):
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = pick.join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return staged(roots)
