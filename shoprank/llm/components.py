"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprank.llm.corpus import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for each node of ``edges`` (``a``, ``b``: long) but the roots.

    Alternates two steps: each node ties its larger neighbours to its least neighbour, then each node
    ties its smaller neighbours to the least of them. Both keep components whole and end in stars. The
    rounds needed grow with the logarithm of the longest path.
    """
    edges, before = settle(edges.where("a != b").select("a", "b").distinct()), None
    while True:
        both = settle(edges.union(edges.select("b", "a")))
        least = settle(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
        down = settle(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = settle(down.groupBy("a").agg(F.min("b").alias("least")))
        passed = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = settle(passed.union(least.select("a", F.col("least").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
