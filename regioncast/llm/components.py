"""Connected components of a table of links, by alternating large-star and small-star steps.

Only links are shuffled; each step takes the smallest neighbour of every node with a map-side
minimum, so a node with very many links is reduced before the shuffle.  Nothing is collected but one
count and one checksum per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.llm.staging import Staging


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component's smallest node as its id.

    Repeated links, both directions of one and links of a node to itself are allowed; a node whose
    only link is to itself is left out, as are nodes without links.
    """
    current = staging.table(links.select("a", "b").where("a != b").distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        current = staging.table(_small_star(_large_star(current).distinct()).distinct(), "links")
