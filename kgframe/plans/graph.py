"""Named jobs on the graph of the dump's items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.operators import closure, graph
from kgframe.sources.inputs import Inputs


def item_rank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """Every item's importance in the link graph, to order items of the same name."""
    return graph.item_rank(*graph.item_graph(Inputs(spark, folder).entities()), damping)


def item_connections(spark: SparkSession, folder: str, target: int | None = None) -> DataFrame:
    """The shortest chain of statements from every item to one item, by default the most linked one."""
    return graph.item_connections(*graph.item_graph(Inputs(spark, folder).entities()), target)


def class_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Classes that are subclasses of themselves, through other classes or directly."""
    edges = closure.item_edges(Inputs(spark, folder).entities())
    return graph.cycles(edges.where(F.col("rel") == closure.SUBCLASS_OF).select("src", "dst"))
