"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.session import saved


def _stars(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours, then its smaller ones, to their least."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                        F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    return (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a > b").union(least.toDF("a", "b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is its least node.

    Links may repeat, point either way or to the node itself; none may be NULL.
    The number of rounds grows with the logarithm of the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = saved(links.distinct())
    alone, now, before = links.where("a = b").select("a"), links.where("a > b"), None
    while True:
        state = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, now = state, saved(_stars(now))
    roots = now.select("b").union(alone.join(now, "a", "left_anti")).distinct()
    return now.union(roots.selectExpr("b", "b AS least")).toDF("node", "component")
