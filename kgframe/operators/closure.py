"""Class closure: every class an item reaches by one instance-of step followed by any number
of subclass-of steps, with the shortest distance.

The transitive part runs over the class graph only (subclass-of edges between items), which
is far smaller than the item-to-class relation: a breadth-first search that extends the
frontier by one subclass step per round and keeps only pairs not reached before, so each
pair is found once, at its shortest distance, and cycles end. Each round's new level is
checkpointed once to cut the lineage. Items then join their direct classes to that closure,
and a partial-then-final min per (item, class) keeps the shortest path.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.functions.text import numeric_id
from kgframe.operators.dictionaries import ITEM_MAIN_SNAKS_SQL
from kgframe.operators.statements import main_snaks
from kgframe.sources.dump import ACCEPTED_ENTITIES_SQL

INSTANCE_OF = "P31"
SUBCLASS_OF = "P279"

# Reference SQL (DuckDB, over the input tables as views). A recursive walk over the class
# graph, bounded by the node count (a shortest path is never longer), then the minimum.
CLASS_CLOSURE_SQL = f"""
WITH RECURSIVE
items AS (
  SELECT DISTINCT TRY_CAST(substring(id, 2) AS BIGINT) AS qid FROM ({ACCEPTED_ENTITIES_SQL}) e
  WHERE type = 'item' AND regexp_full_match(id, 'Q[0-9]+')),
edges AS (
  SELECT DISTINCT TRY_CAST(CASE WHEN regexp_full_match(id, 'Q[0-9]+') THEN substring(id, 2) END AS BIGINT) AS src,
         claim_key AS rel,
         coalesce(TRY_CAST(json_extract_string(value, '$."numeric-id"') AS BIGINT),
                  TRY_CAST(CASE WHEN regexp_full_match(json_extract_string(value, '$.id'), 'Q[0-9]+')
                                THEN substring(json_extract_string(value, '$.id'), 2) END AS BIGINT)) AS dst
  FROM ({ITEM_MAIN_SNAKS_SQL}) s
  WHERE snaktype = 'value' AND claim_key IN ('P31', 'P279') AND value_type = 'wikibase-entityid'
    AND json_extract_string(value, '$."entity-type"') = 'item'),
good AS (SELECT e.* FROM edges e JOIN items i ON i.qid = e.dst WHERE e.src IS NOT NULL),
direct AS (SELECT src AS qid, dst AS cls FROM good WHERE rel = 'P31'),
sub AS (SELECT src, dst FROM good WHERE rel = 'P279'),
bound AS (SELECT count(*) AS n FROM items),
walk(cls, anc, steps) AS (
  SELECT DISTINCT cls, cls, 0 FROM direct
  UNION
  SELECT w.cls, s.dst, w.steps + 1 FROM walk w JOIN sub s ON s.src = w.anc, bound b WHERE w.steps < b.n)
SELECT d.qid, w.anc AS class_id, CAST(min(w.steps) + 1 AS INTEGER) AS depth
FROM direct d JOIN walk w ON w.cls = d.cls
GROUP BY d.qid, w.anc
"""


def item_edges(entities: DataFrame) -> DataFrame:
    """Distinct (source, relation, target) item-to-item edges of P31 and P279 value snaks
    whose target is an existing item. Repeated lines add nothing."""
    it = entities.where(F.col("type") == "item")
    snaks = (main_snaks(it, "id").where((F.col("snaktype") == "value")
                                        & F.col("claim_key").isin(INSTANCE_OF, SUBCLASS_OF)
                                        & (F.col("value_type") == "wikibase-entityid")))
    m = F.col("members")
    target = F.coalesce(F.try_element_at(m, F.lit("numeric-id")).try_cast("bigint"),
                        numeric_id(F.try_element_at(m, F.lit("id")), "Q"))
    edges = (snaks.where(F.try_element_at(m, F.lit("entity-type")) == "item")
             .select(numeric_id("id", "Q").alias("src"), F.col("claim_key").alias("rel"), target.alias("dst"))
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
             .distinct())
    existing = it.select(numeric_id("id", "Q").alias("dst")).where(F.col("dst").isNotNull()).distinct()
    return edges.join(existing, "dst", "left_semi")


def class_ancestors(subclass_edges: DataFrame, start: DataFrame) -> DataFrame:
    """(cls, anc, steps): every class reachable from each start class by subclass edges,
    with the fewest steps (0 for the class itself).

    Breadth-first by levels: level k holds the pairs first reached in k steps. Each level is
    checkpointed once (so lineage stays one level deep and a lost executor only costs the
    current round); a new pair is one not in any earlier level."""
    level = start.select(F.col("cls"), F.col("cls").alias("anc")).distinct().checkpoint()
    levels = [level.withColumn("steps", F.lit(0))]
    seen = level
    sub = subclass_edges.select(F.col("src").alias("anc"), F.col("dst").alias("next"))
    for step in count(1):  # ends by itself: there are finitely many pairs
        nxt = (level.join(sub, "anc").select("cls", F.col("next").alias("anc")).distinct()
               .join(seen, ["cls", "anc"], "left_anti")).checkpoint()
        if nxt.isEmpty():
            break
        levels.append(nxt.withColumn("steps", F.lit(step)))
        seen = seen.unionByName(nxt)
        level = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def class_closure(entities: DataFrame) -> DataFrame:
    """(qid, class_id, depth) for every item and every class it reaches."""
    edges = item_edges(entities).checkpoint()
    direct = edges.where(F.col("rel") == INSTANCE_OF).select(F.col("src").alias("qid"), F.col("dst").alias("cls"))
    subclass = edges.where(F.col("rel") == SUBCLASS_OF).select("src", "dst")
    ancestors = class_ancestors(subclass, direct.select("cls").distinct())
    paths = direct.join(ancestors, "cls").select("qid", F.col("anc").alias("class_id"),
                                                 (F.col("steps") + 1).alias("depth"))
    return paths.groupBy("qid", "class_id").agg(F.min("depth").cast("int").alias("depth"))
