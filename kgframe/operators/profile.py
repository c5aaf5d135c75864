"""One-row profiles of the dump and the property table.

Each is a single global aggregate: partial aggregates per task, one tiny final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.functions.text import CONTROL_AND_SPACE, code_points, preferred_list, preferred_value
from kgframe.operators.catalog import NAMED_ITEMS_SQL, numbered_items
from kgframe.operators.statements import explode_statements
from kgframe.sources.dump import ACCEPTED_ENTITIES_SQL, ACCEPTED_PROPERTY_ROWS_SQL

# Reference SQL (DuckDB, over the input tables as views) for the item profiles.
ITEM_PROFILE_SQL = f"""
SELECT count(*) AS items, min(num_id) AS min_id, max(num_id) AS max_id,
       CAST(max(CASE WHEN regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> ''
                     THEN length(name) END) AS INTEGER) AS max_name_length
FROM ({NAMED_ITEMS_SQL}) n
"""

MEAN_STATEMENTS_SQL = f"""
SELECT count(*) AS items,
       CASE WHEN count(*) > 0 THEN CAST(sum(sc) AS BIGINT) END AS statements,
       CASE WHEN count(*) > 0 THEN CAST(sum(sc) AS BIGINT) // count(*) END AS mean_truncated,
       CASE WHEN count(*) > 0 THEN CAST(sum(sc) AS DOUBLE) / count(*) END AS mean_exact
FROM (
  SELECT coalesce(list_sum(list_transform(json_keys(json, '$.claims'),
           lambda k: json_array_length(json, '$.claims."' || k || '"'))), 0) AS sc
  FROM ({ACCEPTED_ENTITIES_SQL}) e WHERE type = 'item'
) s
"""


MAX_FIRST_ALIAS_LENGTH_SQL = f"""
SELECT CAST(max(length(first_alias)) AS INTEGER) AS max_length FROM (
  SELECT CASE WHEN json_array_length(json, '$.aliases.en') > 0 THEN json_extract_string(json, '$.aliases.en[0].value')
              ELSE json_extract_string(json, '$.aliases."' || list_min(list_filter(json_keys(json, '$.aliases'),
                     lambda k: json_array_length(json, '$.aliases."' || k || '"') > 0)) || '"[0].value') END AS first_alias
  FROM ({ACCEPTED_PROPERTY_ROWS_SQL}) p) f
"""

MAX_STATEMENT_ID_LENGTH_SQL = f"""
SELECT CAST(max(length(sid)) AS INTEGER) AS max_length FROM (
  SELECT unnest(json_extract_string(json, '$.claims.*[*].id')) AS sid FROM ({ACCEPTED_PROPERTY_ROWS_SQL}) p) s
"""


def item_profile(entities: DataFrame, preferred: str = "en") -> DataFrame:
    """items, min_id, max_id and the longest non-blank display name in code points."""
    it = numbered_items(entities).where(F.col("id").contains("Q"))
    name = F.coalesce(preferred_value("labels", preferred), F.lit(""))
    visible = F.length(F.trim(name, F.lit(CONTROL_AND_SPACE))) > 0
    return it.agg(
        F.count(F.lit(1)).alias("items"),
        F.min("num_id").alias("min_id"),
        F.max("num_id").alias("max_id"),
        F.max(F.when(visible, code_points(name))).cast("int").alias("max_name_length"),
    )


def mean_statements(entities: DataFrame) -> DataFrame:
    """Mean statements per item row (every snak kind, items without claims count 0)."""
    it = entities.where(F.col("type") == "item")
    agg = it.agg(F.count(F.lit(1)).alias("items"),
                 F.sum(F.col("statement_count").cast("bigint")).alias("statements"))
    return agg.select(
        "items",
        F.when(F.col("items") > 0, F.col("statements")).alias("statements"),
        F.when(F.col("items") > 0, F.expr("statements div items")).alias("mean_truncated"),
        F.when(F.col("items") > 0, F.col("statements") / F.col("items")).cast("double").alias("mean_exact"),
    )


def max_first_alias_length(property_entities: DataFrame, preferred: str = "en") -> DataFrame:
    """Longest first alias over properties: preferred language list first, else the list
    of the smallest language code that has one."""
    first = F.get(preferred_list("aliases", preferred), 0)
    return property_entities.agg(F.max(code_points(first)).cast("int").alias("max_length"))


def max_statement_id_length(property_entities: DataFrame) -> DataFrame:
    """Longest statement id over every statement of the property rows."""
    st = explode_statements(property_entities, "pid")
    return st.agg(F.max(code_points(F.col("stmt.id"))).cast("int").alias("max_length"))
