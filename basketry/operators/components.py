"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.intermediate import kept


def _turn(links: DataFrame) -> DataFrame:
    """Large star, then small star; links run from the larger node ``a`` to the smaller ``b``."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    stars = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
    ends = F.explode(F.array("a", "b"))
    return stars.join(lowest, "a").select(ends.alias("a"), F.col("low").alias("b")).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; a root is the smallest node reachable.

    ``links`` has columns ``a`` and ``b`` of any type that sorts, structs
    included.  In each turn, every node hands its larger neighbours to its
    smallest one, then its smaller neighbours as well.  Chains halve with
    every turn and the number of links never grows.  One count and one
    checksum per turn reach the driver, to see when nothing moves any more.
    Links from a node to itself have no effect.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        links = kept(links)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        links = _turn(links)
