"""Jobs on the graph of items: importance, shortest connections and cycles.

Each works in rounds over narrow tables of ids. Rounds are cut by tables written under the checkpoint
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.operators import catalog as C
from kgframe.operators import links
from kgframe.session import stored

# Steps of the rank iteration that one job runs. Within it the links are shuffled only once.
RANK_STEPS = 8
# How far, relative to the exact solution, settled ranks may be off.
SETTLED = 2e-4


def item_graph(entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes ``qid``, all numbered items, and the links ``(source, target)`` between different ones."""
    nodes = stored(C.numbered_items(entities).select(F.col("num_id").alias("qid")).distinct(), "nodes")
    found = links.item_links(entities).where("qid <> target").select(F.col("qid").alias("source"), "target")
    return nodes, stored(found.join(nodes.withColumnRenamed("qid", "target"), "target", "left_semi").select("source", "target"), "links")


def item_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """``(qid, rank, links_in)``: the share of a random walk's time that each item gets.

    The walk follows a link with probability ``damping`` and else, or without a link, goes on at any
    item. Ranks are the solution of x = 1 + damping * (sum of x / out-links over the links to an item),
    scaled to a sum of 1: what leaks out where there is no link comes back to all alike. The
    iteration only ever grows x, each time by about ``damping`` of the last growth, so it ends when all
    the growth still to come is small."""
    out = edges.groupBy("source").agg((F.lit(damping) / F.count("*")).alias("share"))
    weighted = stored(edges.join(out, "source"), "weighted-links")
    ranks = stored(nodes.withColumn("x", F.lit(1.0)), "ranks")
    while True:
        grown = ranks.select("qid", "x")
        for _ in range(RANK_STEPS):
            given = (grown.join(weighted, F.col("qid") == F.col("source")).groupBy("target").agg(F.sum(F.col("x") * F.col("share")).alias("given")))
            grown = nodes.join(given, F.col("qid") == F.col("target"), "left").select("qid", (1 + F.coalesce("given", F.lit(0.0))).alias("x"))
        grown = stored(grown.join(ranks.withColumnRenamed("x", "before"), "qid"), "ranks")
        change, total = grown.agg(F.max(1 - F.col("before") / F.col("x")), F.sum("x")).first()
        ranks = grown.drop("before")
        if change is None or change <= SETTLED * (1 - damping ** RANK_STEPS):
            break
    linked = edges.groupBy(F.col("target").alias("qid")).agg(F.count("*").alias("links_in"))
    return ranks.join(linked, "qid", "left").select("qid", (F.col("x") / F.lit(total)).alias("rank"), F.coalesce("links_in", F.lit(0)).alias("links_in"))


def most_linked(nodes: DataFrame, edges: DataFrame) -> int | None:
    """The item that most others link to, on a tie the one with the smallest id."""
    linked = edges.groupBy(F.col("target").alias("qid")).count()
    top = nodes.join(linked, "qid", "left").orderBy(F.coalesce("count", F.lit(0)).desc(), "qid").select("qid").first()
    return top and top[0]


def item_connections(nodes: DataFrame, edges: DataFrame, target: int | None = None) -> DataFrame:
    """``(qid, steps, next_qid)`` for every item that a chain of links, followed either way, joins to ``target``.

    ``next_qid`` is the linked item one step nearer, the smallest if there are several. The search
    spreads from the target level by level. Links lead to the same, the next or the last level only,
    so a new item is one that the last two levels lack."""
    if target is None:
        target = most_linked(nodes, edges)
    both = stored(edges.select("source", "target").union(edges.select("target", "source")).distinct(), "both-ways")
    start = nodes.where(F.col("qid") == F.lit(target)).select("qid", F.lit(0).alias("steps"), F.lit(None).cast("long").alias("next_qid")).distinct()
    levels = [start.limit(0), stored(start, "level")]
    for steps in count(1):
        reached = (both.join(levels[-1].select(F.col("qid").alias("source")), "source").groupBy(F.col("target").alias("qid"))
                   .agg(F.lit(steps).alias("steps"), F.min("source").alias("next_qid")))
        new = stored(reached.join(levels[-1].select("qid").union(levels[-2].select("qid")), "qid", "left_anti"), "level")
        if new.isEmpty():
            break
        levels.append(new)
    found = levels[1]
    for level in levels[2:]:
        found = found.union(level)
    return found


def _on_both_sides(edges: DataFrame) -> DataFrame:
    """The edges that may lie on a cycle: after dropping, again and again, those whose source nothing
    leads to or whose destination leads nowhere."""
    left = edges.count()
    while left:
        edges = stored(edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                       .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"), "edges")
        before, left = left, edges.count()
        if left == before:
            break
    return edges


def _spread(edges: DataFrame, colours: DataFrame) -> DataFrame:
    """The smallest colour that reaches each node along the edges. colours: ``(node, colour)``."""
    while True:
        came = edges.join(colours, F.col("src") == F.col("node")).select(F.col("dst").alias("node"), "colour")
        now = stored(colours.select("node", "colour", F.col("colour").alias("old")).unionByName(came.withColumn("old", F.lit(None).cast("long")))
                     .groupBy("node").agg(F.min("colour").alias("colour"), F.min("old").alias("old")), "colours")
        settled = now.where("old is null or colour < old").isEmpty()
        colours = now.drop("old")
        if settled:
            return colours


def cycles(edges: DataFrame) -> DataFrame:
    """``(qid, cycle, classes)`` for every node of a directed graph that can be reached from itself.

    ``cycle`` is the smallest node that it is joined with in both directions, ``classes`` their number.
    Edges that lead into or out of cycles only are dropped first, which leaves little in a class graph.
    Then each node takes the smallest node that reaches it as its colour. A colour's own node and all
    that reach it back inside the colour are one group; the rest goes another round."""
    loops = edges.where("src = dst").select(F.col("src").alias("qid")).distinct()
    groups = []
    left = edges.where("src <> dst").select("src", "dst").distinct()
    while True:
        left = _on_both_sides(left)
        if left.isEmpty():
            break
        nodes = left.select(F.col("src").alias("node")).union(left.select("dst")).distinct()
        colours = _spread(left, nodes.withColumn("colour", F.col("node")))
        ends = [colours.select(F.col("node").alias(end), F.col("colour").alias(f"{end}_colour")) for end in ("src", "dst")]
        inside = stored(left.join(ends[0], "src").join(ends[1], "dst").where("src_colour = dst_colour").select("src", "dst"), "edges")
        roots = colours.where("node = colour")
        back = _spread(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")), roots)
        groups.append(back.select(F.col("node").alias("qid"), F.col("colour").alias("cycle")))
        left = stored(inside.join(back.select(F.col("node").alias("src")), "src", "left_anti").join(back.select(F.col("node").alias("dst")), "dst", "left_anti"), "edges")
    found = loops.select("qid", F.col("qid").alias("cycle"))
    for group in groups:  # a colour's node that nothing reaches back is no cycle
        sizes = group.groupBy("cycle").count().where("count > 1").select("cycle")
        found = found.union(group.join(sizes, "cycle", "left_semi").select("qid", "cycle"))
    found = found.groupBy("qid").agg(F.min("cycle").alias("cycle"))
    return found.join(found.groupBy("cycle").agg(F.count("*").alias("classes")), "cycle").select("qid", "cycle", "classes")
