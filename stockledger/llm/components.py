"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """Each node of `edges` (a, b) with its component's smallest node: (node, component).

    Alternates the large-star and small-star steps: every node hands its neighbours on to the
    smallest of them, first the larger neighbours and then the smaller ones, until each
    component is a star around its smallest node. The number of edges never grows, the count
    of rounds grows with the logarithm of a component's size, and each round is written out.
    Edges that hold a null or join a node to itself are ignored.
    """
    edges = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a > b and b is not null").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .filter("a > b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
                 .union(least).distinct())
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
