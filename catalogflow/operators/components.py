"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _settled(links: DataFrame) -> DataFrame:
    """The links, computed once and kept in the shared checkpoint folder, where a lost executor can't lose them."""
    checkpoint_root(links.sparkSession)
    return links.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is its component's smallest node.

    Nodes may be of any type that has an order. Alternates two contractions
    until nothing changes: each node first ties its larger neighbours, then its
    smaller ones, to the smallest node it knows. A component shrinks to a star
    within a few turns, however long its chains are.
    """
    links = _settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        least = least.select("hub", F.least("hub", "low").alias("low"))
        large = (both.where("b > a").join(least, F.col("a") == F.col("hub"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        small = (large.join(least, F.col("a") == F.col("hub")).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("hub", "low")))
        links = _settled(small.distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = now
