"""Catalogues: items, properties, display names, terms, sitelinks and the alias index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe import schema as S
from kgframe.functions.ranking import global_rank
from kgframe.functions.text import code_points, is_blank, numeric_id, preferred_value, trim_control
from kgframe.sources.dump import ACCEPTED_ENTITIES_SQL, ACCEPTED_PROPERTY_ROWS_SQL, ENTITY_INGEST_SQL

# Reference SQL (DuckDB, over the input tables as views) for some catalogue jobs.
ITEMS_SQL = f"""
SELECT line_no, id, TRY_CAST(CASE WHEN regexp_full_match(id, 'Q[0-9]+') THEN substring(id, 2) END AS BIGINT) AS num_id
FROM ({ACCEPTED_ENTITIES_SQL}) e WHERE type = 'item'
"""

PROPERTIES_SQL = f"""
SELECT line_no, id, TRY_CAST(CASE WHEN regexp_full_match(id, 'P[0-9]+') THEN substring(id, 2) END AS BIGINT) AS num_id
FROM ({ACCEPTED_ENTITIES_SQL}) e WHERE type = 'property'
"""


def _preferred_text_sql(field: str) -> str:
    return (f"coalesce(json_extract_string(json, '$.{field}.en.value'), "
            f"json_extract_string(json, '$.{field}.\"' || list_min(json_keys(json, '$.{field}')) || '\".value'))")


# Numbered items with their display name and description (English, else smallest language code).
NAMED_ITEMS_SQL = f"""
SELECT line_no, id, TRY_CAST(substring(id, 2) AS BIGINT) AS num_id, json,
       coalesce({_preferred_text_sql("labels")}, '') AS name,
       coalesce({_preferred_text_sql("descriptions")}, '') AS description
FROM ({ACCEPTED_ENTITIES_SQL}) e
WHERE type = 'item' AND regexp_full_match(id, 'Q[0-9]+') AND TRY_CAST(substring(id, 2) AS BIGINT) IS NOT NULL
"""

# Numbered items with the count, smallest and largest numeric id they are scaled by.
ITEM_STATS_SQL = f"""
SELECT count(*) AS c, min(num_id) AS m, max(num_id) AS x FROM ({NAMED_ITEMS_SQL}) n
"""

# trunc((c / (x - m)) * (id - m)) in doubles, dividing first; 0 when x = m.
_SCALED_INDEX_EXPR = ("CASE WHEN s.x = s.m THEN 0 ELSE CAST(trunc((CAST(s.c AS DOUBLE) / CAST(s.x - s.m AS DOUBLE))"
                      " * CAST(n.num_id - s.m AS DOUBLE)) AS BIGINT) END")

SCALED_INDEX_SQL = f"""
SELECT n.num_id AS id, {_SCALED_INDEX_EXPR} AS index
FROM ({NAMED_ITEMS_SQL}) n, ({ITEM_STATS_SQL}) s
"""

RANGE_SHARDS_SQL = f"""
SELECT id, index,
       CAST(least(greatest(CASE WHEN index - 1 < 0 THEN 0 ELSE (index - 1) // greatest(c // 10, 1) END, 0), 9)
            AS INTEGER) AS shard
FROM (SELECT n.num_id AS id, {_SCALED_INDEX_EXPR} AS index, s.c FROM ({NAMED_ITEMS_SQL}) n, ({ITEM_STATS_SQL}) s) t
"""

ITEM_INFO_SQL = f"""
SELECT {_SCALED_INDEX_EXPR} AS index, n.id, n.name, n.description
FROM ({NAMED_ITEMS_SQL}) n, ({ITEM_STATS_SQL}) s
"""

ID_RANGE_SQL = f"""
SELECT line_no, id, num_id, CAST(CASE WHEN num_id < 10000000 THEN 0 ELSE 1 END AS INTEGER) AS half
FROM ({ITEMS_SQL}) i WHERE num_id IS NOT NULL
"""

_TRIM_SQL = "regexp_replace({}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

PROPERTY_INFO_SQL = f"""
SELECT {_TRIM_SQL.format("pid")} AS id,
       coalesce({_TRIM_SQL.format(_preferred_text_sql("labels"))}, '') AS name,
       {_TRIM_SQL.format("json_extract_string(json, '$.descriptions.en.value')")} AS description
FROM ({ACCEPTED_PROPERTY_ROWS_SQL}) p
"""

PROPERTY_ALIASES_SQL = f"""
SELECT {_TRIM_SQL.format("pid")} AS pid, {_TRIM_SQL.format("alias")} AS alias
FROM (SELECT pid, unnest(json_extract_string(json, '$.aliases.en[*].value')) AS alias
      FROM ({ACCEPTED_PROPERTY_ROWS_SQL}) p) a
"""

PROPERTY_INDEX_SQL = f"""
SELECT pid, CAST(rank() OVER (ORDER BY num) - 1 AS INTEGER) AS index FROM (
  SELECT DISTINCT pid, TRY_CAST(substring(pid, 2) AS BIGINT) AS num FROM (
    SELECT {_TRIM_SQL.format("pid")} AS pid FROM ({ACCEPTED_PROPERTY_ROWS_SQL}) p) t
  WHERE regexp_full_match(pid, 'P[0-9]+') AND TRY_CAST(substring(pid, 2) AS BIGINT) IS NOT NULL) d
"""

PROPERTY_INFO_TEXT_SQL = f"""
SELECT id,
       CASE WHEN n IS NULL OR {_TRIM_SQL.format("n")} = '' THEN 'null' ELSE n END AS name,
       CASE WHEN d IS NULL OR {_TRIM_SQL.format("d")} = '' THEN 'null' ELSE d END AS description
FROM (SELECT id, {_preferred_text_sql("labels")} AS n, {_preferred_text_sql("descriptions")} AS d
      FROM ({ACCEPTED_ENTITIES_SQL}) e WHERE type = 'property') p
"""

ENTITY_TERMS_SQL = f"""
SELECT id, 'label' AS kind, k AS language, 0 AS pos, json_extract_string(json, '$.labels."' || k || '".value') AS text
FROM ({ACCEPTED_ENTITIES_SQL}) e, unnest(json_keys(json, '$.labels')) AS t(k)
UNION ALL
SELECT id, 'description', k, 0, json_extract_string(json, '$.descriptions."' || k || '".value')
FROM ({ACCEPTED_ENTITIES_SQL}) e, unnest(json_keys(json, '$.descriptions')) AS t(k)
UNION ALL
SELECT id, 'alias', k, CAST(i AS INTEGER), json_extract_string(json, '$.aliases."' || k || '"[' || i || '].value')
FROM ({ACCEPTED_ENTITIES_SQL}) e, unnest(json_keys(json, '$.aliases')) AS t(k),
     range(CAST(json_array_length(json, '$.aliases."' || k || '"') AS BIGINT)) AS r(i)
"""

ENTITY_SITELINKS_SQL = f"""
SELECT id, k AS site, json_extract_string(json, '$.sitelinks."' || k || '".title') AS title,
       json_extract_string(json, '$.sitelinks."' || k || '".url') AS url,
       coalesce(CAST(json_extract(json, '$.sitelinks."' || k || '".badges') AS VARCHAR[]), CAST([] AS VARCHAR[]))
           AS badges
FROM ({ACCEPTED_ENTITIES_SQL}) e, unnest(json_keys(json, '$.sitelinks')) AS t(k)
"""

# The delimited property text as read back line by line (a text reader also ends a line at
# a carriage return).
DELIMITED_EXPORT_SQL = f"""
SELECT unnest(regexp_split_to_array(id || '&&&&' || name || '&&&&' || description, '\r\n|\r|\n')) AS line
FROM ({PROPERTY_INFO_TEXT_SQL}) p
"""

LATEST_ENTITIES_SQL = f"""
SELECT id, line_no, type, lastrevid, modified, versions FROM (
  SELECT id, line_no, type, lastrevid, modified,
         row_number() OVER (PARTITION BY id ORDER BY coalesce(lastrevid, -1) DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS versions
  FROM ({ENTITY_INGEST_SQL}) e) t
WHERE rn = 1
"""

ALIAS_OCCURRENCES_SQL = f"""
SELECT alias, num_id AS id FROM (
  SELECT num_id, unnest(json_extract_string(json, '$.aliases.en[*].value')) AS alias FROM ({NAMED_ITEMS_SQL}) n
) o WHERE alias IS NOT NULL
"""

ALIAS_INDEX_SQL = f"""
SELECT alias, list(id ORDER BY id) AS ids FROM ({ALIAS_OCCURRENCES_SQL}) o GROUP BY alias
"""

MAX_ALIAS_LENGTH_SQL = f"""
SELECT CAST(max(length(alias)) AS INTEGER) AS max_length FROM ({ALIAS_OCCURRENCES_SQL}) o
"""


def items(entities: DataFrame) -> DataFrame:
    """Entities of type item: line_no, id, num_id (null unless the id is Q + digits)."""
    return (entities.where(F.col("type") == "item")
            .select("line_no", "id", numeric_id("id", "Q").alias("num_id")))


def properties(entities: DataFrame) -> DataFrame:
    """Entities of type property: line_no, id, num_id (null unless the id is P + digits)."""
    return (entities.where(F.col("type") == "property")
            .select("line_no", "id", numeric_id("id", "P").alias("num_id")))


def numbered_items(entities: DataFrame) -> DataFrame:
    """Item rows whose id is Q + digits, with every entity column plus ``num_id``."""
    return (entities.where(F.col("type") == "item")
            .withColumn("num_id", numeric_id("id", "Q"))
            .where(F.col("num_id").isNotNull()))


def id_range(entities: DataFrame, bound: int = S.DEFAULT_ID_BOUND) -> DataFrame:
    """Split numbered items at ``bound``: half 0 below it, half 1 at or above it."""
    it = items(entities).where(F.col("num_id").isNotNull())
    return it.select("line_no", "id", "num_id",
                     F.when(F.col("num_id") < bound, 0).otherwise(1).cast("int").alias("half"))


@dataclass(frozen=True)
class ItemStats:
    """Statistics the scaled index and the shards are cut by."""
    count: int
    min_id: int | None
    max_id: int | None

    def as_row(self) -> dict:
        return {"items": self.count, "min_id": self.min_id, "max_id": self.max_id}


def item_stats(entities: DataFrame) -> ItemStats:
    """Count, smallest and largest numeric id of the numbered items (one-row aggregate)."""
    r = numbered_items(entities).agg(F.count(F.lit(1)).alias("c"), F.min("num_id").alias("m"),
                                     F.max("num_id").alias("x")).first()
    return ItemStats(int(r["c"]), r["m"], r["x"])


def scaled_index_column(num_id, stats: ItemStats):
    """trunc((count / (max - min)) * (id - min)) in doubles, dividing first; 0 when max = min."""
    if stats.count == 0 or stats.max_id is None or stats.max_id == stats.min_id:
        return F.lit(0).cast("bigint")
    ratio = F.lit(float(stats.count)) / F.lit(float(stats.max_id - stats.min_id))
    # try_cast: an asked id far outside the item range gets no index instead of failing.
    return (ratio * (num_id.cast("double") - F.lit(float(stats.min_id)))).try_cast("bigint")


def shard_column(index_col: str, stats: ItemStats, shards: int = S.DEFAULT_SHARDS):
    """clamp((index - 1) div max(count div n, 1), 0, n - 1), dividing toward zero."""
    width = max(stats.count // shards, 1)
    raw = F.expr(f"(`{index_col}` - 1) div {width}")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(shards - 1)).cast("int")


def scaled_index(entities: DataFrame, stats: ItemStats | None = None) -> DataFrame:
    """id (numeric) and its min-max scaled index, one row per numbered item row."""
    stats = stats or item_stats(entities)
    return numbered_items(entities).select(F.col("num_id").alias("id"),
                                           scaled_index_column(F.col("num_id"), stats).alias("index"))


def range_shards(entities: DataFrame, shards: int = S.DEFAULT_SHARDS, stats: ItemStats | None = None) -> DataFrame:
    """id, index and the shard of each numbered item row."""
    stats = stats or item_stats(entities)
    return scaled_index(entities, stats).withColumn("shard", shard_column("index", stats, shards))


def item_info(entities: DataFrame, stats: ItemStats | None = None, preferred: str = "en") -> DataFrame:
    """One catalogue row per numbered item: index, id, name, description.

    Name and description are the preferred language's text, else that of the smallest
    language code, else ''; texts are kept exactly (a blank preferred label still wins)."""
    stats = stats or item_stats(entities)
    it = numbered_items(entities)
    return it.select(
        scaled_index_column(F.col("num_id"), stats).alias("index"),
        "id",
        F.coalesce(preferred_value("labels", preferred), F.lit("")).alias("name"),
        F.coalesce(preferred_value("descriptions", preferred), F.lit("")).alias("description"),
    )


def item_names(entities: DataFrame, preferred: str = "en") -> DataFrame:
    """Numbered item rows with their display name and description, without the index."""
    it = numbered_items(entities)
    return it.select(
        "line_no", "num_id", "id",
        F.coalesce(preferred_value("labels", preferred), F.lit("")).alias("name"),
        F.coalesce(preferred_value("descriptions", preferred), F.lit("")).alias("description"),
    )


def property_info_text(entities: DataFrame, preferred: str = "en") -> DataFrame:
    """Property id, label and description of the dump's properties; a missing or blank
    text becomes the word 'null'."""
    props = entities.where(F.col("type") == "property")

    def text(field: str):
        v = preferred_value(field, preferred)
        return F.when(v.isNull() | is_blank(v), F.lit("null")).otherwise(v)

    return props.select("id", text("labels").alias("name"), text("descriptions").alias("description"))


def property_info(property_entities: DataFrame, preferred: str = "en") -> DataFrame:
    """Catalogue rows of the raw property table: trimmed id, trimmed label (fallback to the
    smallest language code, else ''), trimmed preferred-language description or null."""
    return property_entities.select(
        trim_control("pid").alias("id"),
        F.coalesce(trim_control(preferred_value("labels", preferred)), F.lit("")).alias("name"),
        trim_control(F.try_element_at("descriptions", F.lit(preferred))).alias("description"),
    )


def property_aliases(property_entities: DataFrame, language: str = "en") -> DataFrame:
    """One row per alias in ``language`` of each property row: trimmed pid and alias."""
    return property_entities.select(
        trim_control("pid").alias("pid"),
        F.explode(F.try_element_at("aliases", F.lit(language))).alias("alias"),
    ).select("pid", trim_control("alias").alias("alias"))


def property_index(property_entities: DataFrame, base: int = 0) -> DataFrame:
    """Number the distinct property ids by numeric id from ``base``: each id gets base plus
    the number of distinct ids with a smaller numeric id (ranked without one global task)."""
    ids = (property_entities.select(trim_control("pid").alias("pid")).distinct()
           .withColumn("num", numeric_id("pid", "P")).where(F.col("num").isNotNull()))
    return global_rank(ids, "num", "index", base).select("pid", "index")


def entity_terms(entities: DataFrame) -> DataFrame:
    """One row per label, description and alias entry of every entity, every language."""
    labels = entities.select("id", F.lit("label").alias("kind"),
                             F.explode("labels").alias("language", "text"), F.lit(0).alias("pos"))
    descriptions = entities.select("id", F.lit("description").alias("kind"),
                                   F.explode("descriptions").alias("language", "text"), F.lit(0).alias("pos"))
    aliases = (entities.select("id", F.explode("aliases").alias("language", "texts"))
               .select("id", F.lit("alias").alias("kind"), "language", F.posexplode("texts").alias("pos", "text")))
    cols = ["id", "kind", "language", F.col("pos").cast("int").alias("pos"), "text"]
    return labels.select(*cols).unionByName(descriptions.select(*cols)).unionByName(aliases.select(*cols))


def entity_sitelinks(entities: DataFrame) -> DataFrame:
    """One row per sitelink: id, site, title, url (null when absent), badges ([] when none)."""
    return (entities.select("id", F.explode("sitelinks").alias("site", "link"))
            .select("id", "site", F.col("link.title").alias("title"), F.col("link.url").alias("url"),
                    F.coalesce(F.col("link.badges"), F.array().cast("array<string>")).alias("badges")))


def alias_occurrences(entities: DataFrame, language: str = "en") -> DataFrame:
    """One row per alias entry of a numbered item: (alias, id). Repeats are kept."""
    it = numbered_items(entities)
    return it.select(F.explode(F.try_element_at("aliases", F.lit(language))).alias("alias"),
                     F.col("num_id").alias("id"))


def alias_postings(entities: DataFrame, language: str = "en") -> DataFrame:
    """Flat postings (alias, id, occurrences): the alias index without the per-alias array,
    so no row grows with the popularity of an alias. Counted with map-side combining."""
    occ = alias_occurrences(entities, language).where(F.col("alias").isNotNull())
    return occ.groupBy("alias", "id").agg(F.count(F.lit(1)).alias("occurrences"))


def alias_index(entities: DataFrame, language: str = "en") -> DataFrame:
    """Inverted index: alias -> ascending ids of the items carrying it, one per occurrence.

    Occurrences are first counted per (alias, id) with map-side combining, so repeated
    lines and repeated aliases cost one row each before the shuffle by alias."""
    postings = alias_postings(entities, language).withColumnRenamed("occurrences", "n")
    return (postings.groupBy("alias")
            .agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("p"))
            .select("alias", F.flatten(F.transform("p", lambda e: F.array_repeat(e["id"], e["n"].cast("int"))))
                    .alias("ids")))


def max_alias_length(entities: DataFrame, language: str = "en") -> DataFrame:
    """Longest alias in ``language`` over numbered items, in code points (null if none)."""
    return alias_occurrences(entities, language).agg(F.max(code_points("alias")).cast("int").alias("max_length"))


def latest_entities(entities: DataFrame) -> DataFrame:
    """One row per entity id: the line with the highest revision (a later line wins a tie or
    a missing revision), with the number of accepted lines carrying that id.

    A map-side partial max per id runs before the shuffle, so an id repeated on many lines
    costs one row per task."""
    order = F.struct(F.coalesce("lastrevid", F.lit(-1)).alias("rev"), F.col("line_no"))
    best = F.max_by(F.struct("line_no", "type", "lastrevid", "modified"), order)
    agg = entities.groupBy("id").agg(best.alias("b"), F.count(F.lit(1)).alias("versions"))
    return agg.select("id", "b.line_no", "b.type", "b.lastrevid", "b.modified", "versions")
