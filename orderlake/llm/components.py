"""Connected components of a graph given as links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import stored


def _to_smallest_of_all(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("least").alias("a"), "b").distinct()


def _to_smallest_of_smaller(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(least, "b").where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("least").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest connected node (``root``) of every ``node`` that has a link.

    ``links`` has columns a < b without NULLs.  Each round writes its links to
    the shared folder; rounds end when nothing moves, after about the logarithm
    of the longest path.
    """
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(links.select("a", "a").distinct())
        before = state
        links = stored(_to_smallest_of_smaller(_to_smallest_of_all(links)), "links")
