"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every end of ``links`` (columns ``a`` and ``b``, longs).

    ``component_id`` is the smallest node that can be reached.  Rounds of two
    steps turn each component into a star around its smallest node: every node
    hands its smallest neighbour first to its larger neighbours, then to its
    smaller ones.  The number of rounds grows with the logarithm of the longest
    path.  A node with very many neighbours is no single task's work: minima
    are combined before the shuffle, and rows are joined back.
    """
    larger, smaller = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    stars = materialize(links.where("a <> b").select(larger, smaller).distinct())
    while True:
        both = stars.select("u", "v").union(stars.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = moved.union(least.select("u", "m")).distinct()
        after = materialize(small)
        if after.count() == stars.count() and after.exceptAll(stars).isEmpty():
            return after.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
        stars = after
