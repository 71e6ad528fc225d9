"""Connected components of a graph given as links, entirely on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    """Each link's ``a`` with the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (``a``, ``b``): the smallest
    node reachable. An empty table of links gives an empty result.

    Large-star and small-star steps alternate: every node's larger
    neighbours, then its smaller ones, are linked to its smallest. The number
    of rounds grows with the logarithm of the longest chain, links never
    multiply, and each round is written out so that a lost executor repeats
    only that round.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_lowest(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        large = materialize(large, "links")
        small = large.join(_lowest(large), "a")
        links = materialize(
            small.select("a", F.col("low").alias("b"))
            .unionByName(small.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
