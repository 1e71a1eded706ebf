"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``; the result has ``node`` and
    ``component``, one row per node that isn't the smallest of its component.

    Alternates two steps that keep components as they are.  The first ties
    every larger neighbour of a node to the node's smallest neighbour, the
    second does so for smaller neighbours.  Links soon form stars around the
    smallest nodes, after a number of rounds that grows with the logarithm of
    the longest path.  Every round is stored in the shared folder.
    """
    def low_first(df: DataFrame) -> DataFrame:
        return df.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    stars, state = materialize(low_first(links.select("a", "b")), "links"), None
    while True:
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # Larger neighbours of a node move to its smallest neighbour.
        large = stars.join(smallest, "a").select(F.col("low").alias("a"), "b").where("a != b").distinct()
        # A node's smaller neighbours move to the smallest of them.
        small = large.groupBy("b").agg(F.min("a").alias("low"))
        moved = large.join(small, "b")
        stars = materialize(low_first(moved.select(F.col("low").alias("a"), F.col("a").alias("b"))
                                      .union(moved.select("low", "b"))), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("b").alias("node"), F.col("a").alias("component"))
        state = now
