"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import settled


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every
    node of ``links`` that isn't itself the smallest.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours over to the smallest one, then its smaller ones. A chain shrinks by
    half or more each time, so the number of steps grows with the logarithm of
    the longest one. Null ends and links from a node to itself count for nothing.
    Each step is checkpointed in the session's shared checkpoint folder.
    """
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    edges = settled(edges)
    state = _state(edges)
    while True:
        both = edges.union(edges.select("component", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("lowest")).select("node", F.least("node", "lowest").alias("lowest"))
        larger = (both.join(lowest, "node").where("other > node")
                  .select(F.col("other").alias("node"), F.col("lowest").alias("component")))
        lowest = larger.groupBy("node").agg(F.min("component").alias("lowest"))
        smaller = (larger.join(lowest, "node").where("component > lowest")
                   .select(F.col("component").alias("node"), F.col("lowest").alias("component")))
        edges = settled(smaller.union(lowest.toDF("node", "component")).distinct())
        last, state = state, _state(edges)
        if state == last:
            return edges


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, and, but for a chance of 2**-64, for no others."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
