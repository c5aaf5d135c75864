"""Flattening statements: main snaks, qualifiers and references, coded and typed.

Every job here is a chain of generators (explode / posexplode) and column expressions over
the entity table: no shuffle, no Python. Values are decoded by their value type and member
names, never by member position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe import schema as S
from kgframe.functions.codes import code_lookup
from kgframe.functions.text import numeric_id
from kgframe.sources.dump import ACCEPTED_PROPERTY_ROWS_SQL

SEP = S.LIST_SEPARATOR

# Reference SQL (DuckDB, over the input tables as views) for the property statements.
PROPERTY_STATEMENTS_SQL = f"""
WITH st AS (
  SELECT p.id AS entity_id, k AS claim_key,
         json_extract(p.json, '$.claims."' || k || '"[' || i || ']') AS stmt
  FROM ({ACCEPTED_PROPERTY_ROWS_SQL}) p, unnest(json_keys(p.json, '$.claims')) AS t(k),
       range(CAST(json_array_length(p.json, '$.claims."' || k || '"') AS BIGINT)) AS r(i)),
snaks AS (
  SELECT entity_id, claim_key, json_extract_string(stmt, '$.id') AS id, json_extract_string(stmt, '$.type') AS stype,
         json_extract_string(stmt, '$.mainsnak.snaktype') AS snaktype,
         json_extract_string(stmt, '$.mainsnak.datatype') AS datatype,
         json_extract_string(stmt, '$.mainsnak.datavalue.type') AS vt,
         json_extract(stmt, '$.mainsnak.datavalue.value') AS v
  FROM st),
coded AS (
  SELECT *,
    CASE datatype WHEN 'url' THEN 0 WHEN 'wikibase-item' THEN 1 WHEN 'wikibase-property' THEN 2
      WHEN 'external-id' THEN 3 WHEN 'quantity' THEN 4 WHEN 'commonsMedia' THEN 5 WHEN 'wikibase-form' THEN 6
      WHEN 'wikibase-lexeme' THEN 7 WHEN 'wikibase-sense' THEN 8 WHEN 'math' THEN 9 WHEN 'time' THEN 10
      WHEN 'monolingualtext' THEN 11 WHEN 'string' THEN 12 END AS dt_code,
    CASE vt WHEN 'string' THEN 0 WHEN 'wikibase-entityid' THEN 1 WHEN 'monolingualtext' THEN 2
      WHEN 'quantity' THEN 3 WHEN 'time' THEN 4 END AS vt_code,
    list_sort(list_filter(json_keys(v), lambda k: coalesce(json_type(v, '$."' || k || '"'), 'NULL') <> 'NULL'))
      AS members
  FROM snaks)
SELECT id,
  CAST(TRY_CAST(CASE WHEN regexp_full_match(entity_id, 'P[0-9]+') THEN substring(entity_id, 2) END AS BIGINT)
       AS INTEGER) AS origin_pid,
  CAST(TRY_CAST(CASE WHEN regexp_full_match(claim_key, 'P[0-9]+') THEN substring(claim_key, 2) END AS BIGINT)
       AS INTEGER) AS point_pid,
  CAST(CASE snaktype WHEN 'value' THEN 0 WHEN 'somevalue' THEN 2 ELSE 1 END AS TINYINT) AS snak_code,
  CAST(dt_code AS TINYINT) AS datatype_code,
  CAST(vt_code AS TINYINT) AS value_type_code,
  coalesce(CASE WHEN vt_code IS NULL OR v IS NULL THEN ''
    WHEN vt = 'string' THEN json_extract_string(v, '$')
    WHEN vt = 'wikibase-entityid' THEN json_extract_string(v, '$."entity-type"')
    WHEN vt = 'monolingualtext' THEN json_extract_string(v, '$.language')
    ELSE array_to_string(members, ',') END, '') AS value_1,
  coalesce(CASE WHEN vt_code IS NULL OR v IS NULL THEN ''
    WHEN vt = 'string' THEN ''
    WHEN vt = 'wikibase-entityid' THEN coalesce(json_extract_string(v, '$."numeric-id"'), json_extract_string(v, '$.id'))
    WHEN vt = 'monolingualtext' THEN json_extract_string(v, '$.text')
    ELSE array_to_string(list_transform(members, lambda k: json_extract_string(v, '$."' || k || '"')), ',') END, '')
    AS value_2,
  CAST(CASE WHEN stype = 'statement' THEN 0 ELSE 1 END AS TINYINT) AS claim_code
FROM coded WHERE datatype IS NULL OR dt_code IS NOT NULL
"""


def explode_statements(entities: DataFrame, *keep: str) -> DataFrame:
    """One row per statement: ``keep`` columns, ``claim_key``, ``stmt`` (the statement)."""
    return (entities.select(*keep, F.explode("claims").alias("claim_key", "stmts"))
            .select(*keep, "claim_key", F.explode("stmts").alias("stmt"))
            .where(F.col("stmt").isNotNull()))


def value_columns(snak: Column) -> dict[str, Column]:
    """Decoded parts of a snak's data value.

    ``members`` is the value's members as text when the value is a JSON object (null
    members included), ``text`` the value as text otherwise, ``raw_value`` its JSON text."""
    v = snak["datavalue"]["value"]
    return {
        "value_type": snak["datavalue"]["type"],
        "members": F.try_variant_get(v, "$", "map<string,string>"),
        "scalar": F.try_variant_get(v, "$", "string"),
        "raw_value": F.to_json(v),
        "has_value": v.isNotNull() & ~F.is_variant_null(v),
    }


def main_snaks(entities: DataFrame, *keep: str) -> DataFrame:
    """One row per statement with its main snak decoded.

    Columns: ``keep``, claim_key, statement_id, statement_type, rank, snaktype, datatype,
    value_type, members, scalar, raw_value, has_value."""
    st = explode_statements(entities, *keep)
    s = F.col("stmt")
    snak = s["mainsnak"]
    vc = value_columns(snak)
    return st.select(
        *keep, "claim_key",
        s["id"].alias("statement_id"),
        s["type"].alias("statement_type"),
        s["rank"].alias("rank"),
        snak["snaktype"].alias("snaktype"),
        snak["datatype"].alias("datatype"),
        *[c.alias(n) for n, c in vc.items()],
    )


def _sorted_members(members: Column) -> Column:
    """Non-null members sorted by name, as an array of (key, value) structs."""
    return F.array_sort(F.map_entries(F.map_filter(members, lambda k, v: v.isNotNull())))


def names_and_values(members: Column, scalar: Column, sep: str = SEP) -> tuple[Column, Column]:
    """Member names and values joined by ``sep``; a non-object value is named 'value'."""
    entries = _sorted_members(members)
    names = F.when(members.isNotNull(), F.array_join(F.transform(entries, lambda e: e["key"]), sep)) \
        .otherwise(F.lit("value"))
    values = F.when(members.isNotNull(), F.array_join(F.transform(entries, lambda e: e["value"]), sep)) \
        .otherwise(scalar)
    return names, values


def item_value_snaks(entities: DataFrame) -> DataFrame:
    """Main snaks of items that carry a value: snaktype value, a datatype and a data value.

    Columns: line_no, id, qid, claim_key, property_id, statement_id, rank, datatype,
    value_type, members, scalar, raw_value."""
    items = entities.where(F.col("type") == "item")
    snaks = main_snaks(items, "line_no", "id")
    return (snaks.where((F.col("snaktype") == "value") & F.col("datatype").isNotNull() & F.col("has_value"))
            .select("line_no", "id", numeric_id("id", "Q").alias("qid"), "claim_key",
                    numeric_id("claim_key", "P").cast("int").alias("property_id"),
                    "statement_id", "rank", "datatype", "value_type", "members", "scalar", "raw_value"))


def item_statements(entities: DataFrame, datatype_codes: dict | None = None,
                    value_type_codes: dict | None = None, keep_line: bool = False) -> DataFrame:
    """Coded item statements: qid, property_id, snak_code, datatype_code, value_type_code,
    names, values. Unlisted datatypes get code 10; unlisted value types a null code."""
    dt_codes = datatype_codes if datatype_codes is not None else S.ITEM_DATATYPE_CODES
    vt_codes = value_type_codes if value_type_codes is not None else S.ITEM_VALUE_TYPE_CODES
    snaks = item_value_snaks(entities)
    names, values = names_and_values(F.col("members"), F.col("scalar"))
    cols = [
        "qid", "property_id",
        F.lit(S.SNAK_TYPE_CODES["value"]).cast("tinyint").alias("snak_code"),
        F.coalesce(code_lookup(dt_codes, F.col("datatype")), F.lit(S.ITEM_OTHER_DATATYPE_CODE))
        .cast("tinyint").alias("datatype_code"),
        code_lookup(vt_codes, F.col("value_type")).cast("tinyint").alias("value_type_code"),
        names.alias("names"), values.alias("values"),
    ]
    if keep_line:
        cols = ["line_no", "id"] + cols + ["members"]
    return snaks.select(*cols)


def property_statements(property_entities: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Every statement on a property, valueless ones included, with a two-part value.

    ``property_entities`` are parsed rows of the raw property table. Rows whose datatype is
    present but not in the property code table are dropped unless ``keep_unknown``."""
    snaks = main_snaks(property_entities, "id")
    members, scalar, vt = F.col("members"), F.col("scalar"), F.col("value_type")
    dt_code = code_lookup(S.PROPERTY_DATATYPE_CODES, F.col("datatype"))
    vt_code = code_lookup(S.PROPERTY_VALUE_TYPE_CODES, vt)
    entries = _sorted_members(members)
    joined_names = F.array_join(F.transform(entries, lambda e: e["key"]), ",")
    joined_values = F.array_join(F.transform(entries, lambda e: e["value"]), ",")
    value_1 = (F.when(vt_code.isNull(), F.lit(""))
               .when(vt == "string", scalar)
               .when(vt == "wikibase-entityid", F.try_element_at(members, F.lit("entity-type")))
               .when(vt == "monolingualtext", F.try_element_at(members, F.lit("language")))
               .when(vt.isin("quantity", "time"), joined_names)
               .otherwise(F.lit("")))
    value_2 = (F.when(vt_code.isNull(), F.lit(""))
               .when(vt == "string", F.lit(""))
               .when(vt == "wikibase-entityid",
                     F.coalesce(F.try_element_at(members, F.lit("numeric-id")), F.try_element_at(members, F.lit("id"))))
               .when(vt == "monolingualtext", F.try_element_at(members, F.lit("text")))
               .when(vt.isin("quantity", "time"), joined_values)
               .otherwise(F.lit("")))
    snak_code = (F.when(F.col("snaktype") == "value", F.lit(0))
                 .when(F.col("snaktype") == "somevalue", F.lit(2)).otherwise(F.lit(1)))
    claim_code = F.when(F.col("statement_type") == "statement", F.lit(0)).otherwise(F.lit(1))
    out = snaks.where(F.col("datatype").isNull() | dt_code.isNotNull() | F.lit(keep_unknown))
    return out.select(
        F.col("statement_id").alias("id"),
        numeric_id("id", "P").cast("int").alias("origin_pid"),
        numeric_id("claim_key", "P").cast("int").alias("point_pid"),
        snak_code.cast("tinyint").alias("snak_code"),
        dt_code.cast("tinyint").alias("datatype_code"),
        vt_code.cast("tinyint").alias("value_type_code"),
        F.coalesce(value_1, F.lit("")).alias("value_1"),
        F.coalesce(value_2, F.lit("")).alias("value_2"),
        claim_code.cast("tinyint").alias("claim_code"),
    )


def typed_statements(entities: DataFrame, *keep: str) -> DataFrame:
    """Fact table of all main snaks of items and properties with typed value columns, after the
    entity columns ``keep``."""
    ents = entities.where(F.col("type").isin("item", "property"))
    snaks = main_snaks(ents, "id", *keep)
    vt, m = F.col("value_type"), F.col("members")

    def member(name: str) -> Column:
        return F.try_element_at(m, F.lit(name))

    def only(kind, c: Column) -> Column:
        kinds = kind if isinstance(kind, (list, tuple)) else [kind]
        return F.when(vt.isin(*kinds) & F.col("has_value"), c)

    time_text = member("time")
    target_id = F.coalesce(member("numeric-id").try_cast("bigint"),
                           F.regexp_extract(member("id"), "([0-9]+)", 1).try_cast("bigint"))
    return snaks.select(
        *keep,
        F.col("id").alias("entity_id"),
        "statement_id",
        numeric_id("claim_key", "P").cast("int").alias("property_id"),
        F.coalesce(F.col("rank"), F.lit("normal")).alias("rank"),
        "snaktype", "datatype", "value_type",
        F.when(F.col("has_value"), F.col("raw_value")).alias("raw_value"),
        F.when(vt == "string", F.col("scalar")).when(vt == "monolingualtext", member("text")).alias("text"),
        only("monolingualtext", member("language")).alias("language"),
        only("wikibase-entityid", member("entity-type")).alias("target_kind"),
        only("wikibase-entityid", target_id).alias("target_id"),
        only("quantity", member("amount").try_cast("decimal(38,10)")).alias("amount"),
        only("quantity", member("upperBound").try_cast("decimal(38,10)")).alias("upper_bound"),
        only("quantity", member("lowerBound").try_cast("decimal(38,10)")).alias("lower_bound"),
        only("quantity", member("unit")).alias("unit"),
        only("time", time_text).alias("time"),
        only("time", F.regexp_extract(time_text, "^([+-]?[0-9]+)-", 1).try_cast("bigint")).alias("year"),
        only("time", F.regexp_extract(time_text, "^[+-]?[0-9]+-([0-9]+)-", 1).try_cast("int")).alias("month"),
        only("time", F.regexp_extract(time_text, "^[+-]?[0-9]+-[0-9]+-([0-9]+)", 1).try_cast("int")).alias("day"),
        only("time", member("precision").try_cast("int")).alias("time_precision"),
        only("globecoordinate", member("latitude").try_cast("double")).alias("latitude"),
        only("globecoordinate", member("longitude").try_cast("double")).alias("longitude"),
    )


def _snak_row(snak: Column) -> list[Column]:
    vc = value_columns(snak)
    return [
        snak["snaktype"].alias("snaktype"),
        snak["datatype"].alias("datatype"),
        vc["value_type"].alias("value_type"),
        F.when(vc["has_value"], vc["raw_value"]).alias("raw_value"),
    ]


def statement_qualifiers(entities: DataFrame) -> DataFrame:
    """One row per qualifier snak of every statement of items and properties."""
    ents = entities.where(F.col("type").isin("item", "property"))
    st = explode_statements(ents, "id")
    q = (st.select("id", F.col("stmt.id").alias("statement_id"),
                   F.explode("stmt.qualifiers").alias("qualifier_property", "snaks"))
         .select("id", "statement_id", "qualifier_property", F.posexplode("snaks").alias("pos", "snak")))
    return q.select(F.col("id").alias("entity_id"), "statement_id", "qualifier_property",
                    F.col("pos").cast("int").alias("pos"), *_snak_row(F.col("snak")))


def statement_references(entities: DataFrame) -> DataFrame:
    """One row per provenance snak of every statement, with its reference group."""
    ents = entities.where(F.col("type").isin("item", "property"))
    st = explode_statements(ents, "id")
    refs = st.select("id", F.col("stmt.id").alias("statement_id"),
                     F.posexplode("stmt.references").alias("ref_pos", "ref"))
    groups = refs.select("id", "statement_id", "ref_pos", F.col("ref.hash").alias("ref_hash"),
                         F.explode("ref.snaks").alias("ref_property", "snaks"))
    snaks = groups.select("id", "statement_id", "ref_pos", "ref_hash", "ref_property",
                          F.posexplode("snaks").alias("pos", "snak"))
    return snaks.select(F.col("id").alias("entity_id"), "statement_id",
                        F.col("ref_pos").cast("int").alias("ref_pos"), "ref_hash", "ref_property",
                        F.col("pos").cast("int").alias("pos"), *_snak_row(F.col("snak")))
