"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is
    its smallest node.

    Links are turned towards the smallest known neighbour until each node
    hangs directly on its component's smallest one.  The number of passes
    grows with the logarithm of the longest chain, and no pass has more links
    than the first.  Every pass is checkpointed.
    """
    links = _downward(links.select("a", "b"))
    links = cut_lineage(links)
    while True:
        # Every node hands its larger neighbours to the smallest node it knows.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        handed = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        handed = cut_lineage(_downward(handed))
        # Every node keeps its smallest neighbour and hands it the other smaller ones.
        least = handed.groupBy("a").agg(F.min("b").alias("least"))
        rest = handed.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = cut_lineage(_downward(least.select("a", F.col("least").alias("b")).union(rest)))
        inner = after.join(after.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        several = after.groupBy("a").count().where("count > 1")
        links = after
        if inner.isEmpty() and several.isEmpty():
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).where("a <> b").distinct()
