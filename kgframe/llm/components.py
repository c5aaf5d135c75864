"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has an edge, except the roots themselves.

    edges: columns ``a`` and ``b`` (long), undirected; loops and repeats are ignored. The root
    is the smallest node of the component. Each round points all neighbours of a node to the
    smallest of them, first the larger neighbours, then the smaller ones, until every component
    is a star. The number of rounds grows with the logarithm of the longest chain.
    """
    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "edges")
    before = None
    while (now := _signature(stars)) != before:
        before = now
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("least", "node"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = stored(small.union(least).distinct(), "edges")
    return stars


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
