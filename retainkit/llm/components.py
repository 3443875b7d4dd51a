"""Connected components of a graph by repeated star contraction.

Each round links every node's neighbours to the smallest of them, first the larger neighbours
and then the smaller ones, until the graph is a set of stars.  All steps are joins and
aggregates over edges; nothing is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainkit.llm.common import stored


def _centre(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for every node with an edge.

    ``edges`` has columns a and b of one ordered type; direction, repeats and loops don't matter.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        # A star has only edges from its members to its centre: then nothing changes any more.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_centre(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(_centre(large), "a")
        edges = stored(
            small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b"))).filter("a != b").distinct()
        )
