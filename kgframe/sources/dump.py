"""Reading the entity dump: line cleaning, parsing into the entity table, and rejects.

The dump is a JSON array written one entity per line: ``[`` and ``]`` on their own lines,
each entity followed by a comma. Lines arrive as a DataFrame ``(line_no, line)``; line_no
orders the file. Parsing happens once with a declared schema; the parsed table is the input
of every later job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgframe import schema as S
from kgframe.functions.text import trim_control

MAP_FIELDS = ("labels", "descriptions", "aliases", "sitelinks", "claims")

# Reference SQL (DuckDB, over a view ``dump_lines``) for the cleaned entity lines.
DUMP_SCAN_SQL = """
SELECT line_no, json FROM (
  SELECT line_no,
         CASE WHEN suffix(l1, ',') THEN substring(l1, 1, length(l1) - 1) ELSE l1 END AS json
  FROM (SELECT line_no,
               CASE WHEN suffix(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS l1
        FROM dump_lines) lines
) cleaned
WHERE json NOT IN ('', '[', ']')
"""


def _member_shape_ok_sql(field: str) -> str:
    t = f"json_type(json, '$.{field}')"
    return (f"(coalesce({t}, 'NULL') IN ('NULL', 'OBJECT') "
            f"OR ({t} = 'ARRAY' AND json_array_length(json, '$.{field}') = 0))")


def _terms_ok_sql(field: str) -> str:
    entry = f"'$.{field}.\"' || k || '\"'"
    return (f"coalesce(list_bool_and(list_transform(json_keys(json, '$.{field}'), lambda k: "
            f"json_type(json, {entry}) = 'OBJECT' AND "
            f"coalesce(json_type(json, {entry} || '.value'), 'NULL') <> 'NULL')), true)")


def accepted_sql(source: str, keys: str) -> str:
    """Reference SQL (DuckDB) keeping the accepted entity texts of ``source``, a query with
    columns ``keys`` and ``json``: (keys, json, id, type). Invalid JSON is nulled first so
    that no JSON function ever sees it, whatever order the filters run in."""
    return f"""
SELECT {keys}, json, json_extract_string(json, '$.id') AS id,
       lower(regexp_replace(json_extract_string(json, '$.type'), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS type
FROM (SELECT {keys}, CASE WHEN json_valid(json) THEN json END AS json FROM ({source}) src) v
WHERE json IS NOT NULL AND json_type(json) = 'OBJECT'
  AND json_type(json, '$.id') = 'VARCHAR' AND json_type(json, '$.type') = 'VARCHAR'
  AND {" AND ".join(_member_shape_ok_sql(f) for f in MAP_FIELDS)}
  AND {_terms_ok_sql("labels")} AND {_terms_ok_sql("descriptions")}
"""


# Reference SQL for the rejected dump lines with the raw line and the first failed check.
INGEST_REJECTS_SQL = f"""
WITH s AS (SELECT d.line_no, d.line, c.json FROM dump_lines d JOIN ({DUMP_SCAN_SQL}) c ON c.line_no = d.line_no),
v AS (SELECT line_no, line,
             CASE WHEN json_valid(json) THEN CASE WHEN json_type(json) = 'OBJECT' THEN json END END AS json FROM s),
r AS (
  SELECT line_no, line, CASE
    WHEN json IS NULL THEN 'not a JSON object'
    WHEN coalesce(json_type(json, '$.id'), '') <> 'VARCHAR' THEN 'missing id'
    WHEN coalesce(json_type(json, '$.type'), '') <> 'VARCHAR' THEN 'missing type'
    WHEN NOT ({" AND ".join(_member_shape_ok_sql(f) for f in MAP_FIELDS)})
      THEN 'member is neither an object nor an empty list'
    WHEN NOT {_terms_ok_sql("labels")} THEN 'label entry without a value'
    WHEN NOT {_terms_ok_sql("descriptions")} THEN 'description entry without a value'
  END AS reason FROM v)
SELECT line_no, line, reason FROM r WHERE reason IS NOT NULL
"""

# Reference SQL for the accepted dump lines (line_no, json, id, type) and the accepted rows
# of the raw property table (pid, json, id, type).
ACCEPTED_ENTITIES_SQL = accepted_sql(DUMP_SCAN_SQL, "line_no")
ACCEPTED_PROPERTY_ROWS_SQL = accepted_sql("SELECT pid, item AS json FROM property_items", "pid")


def _map_sql(field: str, value: str, value_type: str) -> str:
    """A JSON object member as a DuckDB map from its keys to ``value`` (an expression of k)."""
    return (f"coalesce(map_from_entries(list_transform(json_keys(json, '$.{field}'), "
            f"lambda k: {{'key': k, 'value': {value}}})), CAST(MAP {{}} AS MAP(VARCHAR, {value_type})))")


def _member_sql(field: str, suffix: str) -> str:
    return f"json_extract_string(json, '$.{field}.\"' || k || '\"{suffix}')"


_ALIAS_LIST_SQL = ("list_transform(CAST(json_extract(json, '$.aliases.\"' || k || '\"') AS JSON[]), "
                   "lambda a: json_extract_string(a, '$.value'))")


def entity_columns_sql(keys: str, accepted: str, with_sitelinks: bool) -> str:
    """Reference SQL (DuckDB): the typed entity columns of the accepted texts ``accepted``."""
    sitelinks = (f"{_map_sql('sitelinks', _member_sql('sitelinks', '.title'), 'VARCHAR')} AS sitelinks,"
                 if with_sitelinks else "")
    return f"""
SELECT {keys}, id, type,
       TRY_CAST(json_extract_string(json, '$.lastrevid') AS BIGINT) AS lastrevid,
       try_strptime(json_extract_string(json, '$.modified'), '%Y-%m-%dT%H:%M:%SZ') AS modified,
       {_map_sql('labels', _member_sql('labels', '.value'), 'VARCHAR')} AS labels,
       {_map_sql('descriptions', _member_sql('descriptions', '.value'), 'VARCHAR')} AS descriptions,
       {_map_sql('aliases', _ALIAS_LIST_SQL, 'VARCHAR[]')} AS aliases,
       {sitelinks}
       CAST(coalesce(list_sum(list_transform(json_keys(json, '$.claims'),
            lambda k: json_array_length(json, '$.claims."' || k || '"'))), 0) AS INTEGER) AS statement_count
FROM ({accepted}) e
"""


# Reference SQL for the entity table and for the entity rows of the raw property table.
ENTITY_INGEST_SQL = entity_columns_sql("line_no", ACCEPTED_ENTITIES_SQL, with_sitelinks=True)
ENTITY_COLUMN_INGEST_SQL = entity_columns_sql("pid", ACCEPTED_PROPERTY_ROWS_SQL, with_sitelinks=False)


def scan_dump(lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One JSON text per entity line: drop one trailing carriage return, then one trailing
    comma; drop lines that are then empty, ``[`` or ``]``. Broken JSON is kept here.

    With ``keep_raw`` the stored ``line`` is kept beside ``json``."""
    no_cr = _drop_last(F.col("line"), "\r")
    cleaned = _drop_last(no_cr, ",")
    cols = ["line_no", cleaned.alias("json")] + (["line"] if keep_raw else [])
    return lines.select(*cols).where(~F.col("json").isin("", "[", "]"))


def _drop_last(c: Column, ch: str) -> Column:
    """``c`` without one trailing ``ch`` (a plain suffix test, cheaper than a regex)."""
    return F.when(c.endswith(ch), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def spread(lines: DataFrame) -> DataFrame:
    """Spread a coarse input over the cluster before the CPU-heavy parse.

    Large inputs already arrive in many more splits than there are cores and are left as
    they are (no shuffle). Only an input with fewer splits than the default parallelism,
    which is small by construction, is redistributed round-robin."""
    want = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < want:
        return lines.repartition(want)
    return lines


def _shape(raw: Column) -> Column:
    """'absent', 'empty' (an empty list), 'object' or 'bad' for a member captured as text."""
    return (F.when(raw.isNull(), F.lit("absent"))
            .when(raw == "[]", F.lit("empty"))
            .when(raw.startswith("{"), F.lit("object"))
            .otherwise(F.lit("bad")))


def _json_string(v: Column) -> Column:
    """The text of a variant holding a JSON string; null for any other JSON value."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _terms_ok(parsed: Column) -> Column:
    """Every label or description entry is an object carrying a value."""
    return F.forall(F.map_values(parsed), lambda t: t.isNotNull() & t["value"].isNotNull())


def _object(raw: Column, dtype: T.DataType) -> Column:
    return F.when(raw.startswith("{"), F.from_json(raw, dtype))


def _value(text: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often body uses it."""
    return F.transform(F.array(text), body)[0]


def _good_entries(raw: Column, dtype: T.MapType) -> Column:
    """The entries of an object that parse, when another entry keeps it from parsing as a whole."""
    entries = F.from_json(raw, "map<string,string>")
    return F.map_filter(F.transform_values(entries, lambda k, v: _object(v, dtype.valueType)), lambda k, v: v.isNotNull())


def _good_lists(raw: Column, dtype: T.MapType) -> Column:
    """The same for an object of lists: an odd list element costs only itself."""
    def good(listed: Column) -> Column:
        elements = F.transform(F.from_json(listed, "array<string>"), lambda e: _object(e, dtype.valueType.elementType))
        return F.filter(elements, lambda e: e.isNotNull())
    entries = F.from_json(raw, "map<string,string>")
    return F.map_filter(F.transform_values(entries, lambda k, v: good(v)), lambda k, v: v.isNotNull())


def _good_statement(raw: Column) -> Column:
    """A statement of which an odd qualifier or reference snak costs only itself."""
    def reference(r: Column) -> Column:
        return F.struct(r["hash"].alias("hash"), _good_lists(r["snaks"], S.SNAK_MAP).alias("snaks"))

    def rebuilt(s: Column) -> Column:
        listed = F.filter(F.transform(F.from_json(s["references"], "array<string>"), lambda r: _object(r, S.REFERENCE_TEXT)), lambda r: r.isNotNull())
        parts = [s[f].alias(f) for f in ("id", "type", "rank", "mainsnak")]
        return F.when(s.isNotNull(), F.struct(*parts, _good_lists(s["qualifiers"], S.SNAK_MAP).alias("qualifiers"), F.transform(listed, reference).alias("references")))

    return _value(_object(raw, S.STATEMENT_TEXT), rebuilt)


def _claims(raw: Column) -> Column:
    """The statements by property. They are parsed at once; only where something in them is odd,
    which the parser reports in ``broken``, statement by statement."""
    def careful(listed: Column) -> Column:
        return F.filter(F.transform(F.from_json(listed, "array<string>"), _good_statement), lambda s: s.isNotNull())

    by_statement = F.map_filter(F.transform_values(F.from_json(raw, "map<string,string>"), lambda k, v: careful(v)), lambda k, v: v.isNotNull())
    whole = F.from_json(F.concat(F.lit('{"claims":'), raw, F.lit("}")), S.CLAIMS_OR_BROKEN, {"columnNameOfCorruptRecord": "broken"})
    return _value(whole, lambda w: F.when(w["broken"].isNull(), w["claims"]).otherwise(by_statement))


def parse_json_entities(texts: DataFrame, json_col: str = "json") -> DataFrame:
    """Parse entity JSON texts into typed columns plus ``accepted`` and ``reason``.

    All other columns of ``texts`` are kept. A text is accepted when it is a JSON object
    with an id and a type, each of labels, descriptions, aliases, sitelinks and claims is
    absent, an object or an empty list, and every label and description is an object with
    a value. Rejected rows keep ``reason``; their typed columns are not meaningful.
    """
    # Read as a list of the text and an end mark that no text can hold, its own hash. Text after the
    # object, a closing bracket included, makes the list invalid or longer, or parts it from the mark.
    mark = F.hex(F.xxhash64(json_col))
    listed = F.from_json(F.concat(F.lit("["), F.col(json_col), F.lit(',{"datatype":"'), mark, F.lit('"}]')), T.ArrayType(S.ENTITY_TOP_LEVEL))
    alone = (F.size("__list") == 2) & (F.get("__list", F.lit(1))["datatype"] == mark)
    df = texts.withColumn("__list", listed).withColumn("__top", F.when(alone, F.get("__list", F.lit(0)))).drop("__list")
    t = F.col("__top")
    df = df.withColumn("__id", _json_string(t["id"])).withColumn("__type", _json_string(t["type"]))
    shapes = {f: _shape(t[f]) for f in MAP_FIELDS}

    def parsed(field: str, dtype, by_entry=None) -> Column:
        whole = F.from_json(t[field], dtype)
        return F.when(shapes[field] == "object", F.coalesce(whole, by_entry(t[field], dtype)) if by_entry else whole)

    labels = parsed("labels", S.TERM_MAP)
    descriptions = parsed("descriptions", S.TERM_MAP)
    df = df.select(
        "*",
        labels.alias("__labels"),
        descriptions.alias("__descriptions"),
        parsed("aliases", S.ALIAS_MAP, _good_lists).alias("__aliases"),
        parsed("sitelinks", S.SITELINK_MAP, _good_entries).alias("__sitelinks"),
        F.when(shapes["claims"] == "object", _claims(t["claims"])).alias("__claims"),
        *[shapes[f].alias(f"__shape_{f}") for f in MAP_FIELDS],
    )

    bad_shape = None
    for f in MAP_FIELDS:
        cond = F.col(f"__shape_{f}") == "bad"
        bad_shape = cond if bad_shape is None else (bad_shape | cond)

    def terms_bad(field: str) -> Column:
        p = F.col(f"__{field}")
        return (F.col(f"__shape_{field}") == "object") & (p.isNull() | ~_terms_ok(p))

    reason = (F.when(t.isNull(), F.lit("not a JSON object"))
              .when(F.col("__id").isNull(), F.lit("missing id"))
              .when(F.col("__type").isNull(), F.lit("missing type"))
              .when(bad_shape, F.lit("member is neither an object nor an empty list"))
              .when(terms_bad("labels"), F.lit("label entry without a value"))
              .when(terms_bad("descriptions"), F.lit("description entry without a value")))

    def term_values(field: str) -> Column:
        return F.coalesce(F.transform_values(F.col(f"__{field}"), lambda k, v: v["value"]),
                          F.create_map().cast("map<string,string>"))

    aliases = F.coalesce(
        F.transform_values(F.col("__aliases"), lambda k, v: F.transform(v, lambda a: a["value"])),
        F.create_map().cast("map<string,array<string>>"))
    sitelinks = F.coalesce(F.col("__sitelinks"), F.create_map().cast(S.SITELINK_MAP))
    claims = F.coalesce(F.col("__claims"), F.create_map().cast(S.CLAIMS))
    statement_count = F.aggregate(F.map_values(claims), F.lit(0),
                                  lambda acc, v: acc + F.coalesce(F.size(v), F.lit(0)))

    keep = list(texts.columns)
    return df.select(
        *keep,
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.col("__id").alias("id"),
        F.lower(trim_control(F.col("__type"))).alias("type"),
        t["datatype"].alias("datatype"),
        t["lastrevid"].try_cast("bigint").alias("lastrevid"),
        F.when(t["modified"].endswith("Z"), F.try_to_timestamp(t["modified"], F.lit("yyyy-MM-dd'T'HH:mm:ssX"))).alias("modified"),
        term_values("labels").alias("labels"),
        term_values("descriptions").alias("descriptions"),
        aliases.alias("aliases"),
        sitelinks.alias("sitelinks"),
        claims.alias("claims"),
        statement_count.cast("int").alias("statement_count"),
    )


def parse_dump(lines: DataFrame) -> DataFrame:
    """Scan and parse dump lines: ``(line_no, json, line, accepted, reason, <entity columns>)``.

    ``line``, the raw line as stored, is kept for rejected lines only (null otherwise), so
    rejects can be reviewed without joining back to the dump."""
    parsed = parse_json_entities(scan_dump(lines, keep_raw=True))
    return parsed.withColumn("line", F.when(~F.col("accepted"), F.col("line")))


class RejectedLinesError(ValueError):
    """Raised in strict mode when the dump holds lines that are not entities."""


def require_no_rejects(parsed: DataFrame) -> None:
    """Strict mode: fail when any scanned line was rejected (the first few are reported)."""
    bad = parsed.where(~F.col("accepted")).select("line_no", "reason").limit(5).collect()
    if bad:
        listed = ", ".join(f"line {r['line_no']}: {r['reason']}" for r in bad)
        raise RejectedLinesError(f"rejected dump lines ({listed})")


def accepted_entities(parsed: DataFrame) -> DataFrame:
    """The entity table: accepted rows with the entity columns.

    A stored table is cut by type, and a blank text in a folder name comes back as null."""
    return parsed.where("accepted").withColumn("type", F.coalesce("type", F.lit(""))).select(*S.ENTITY_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected entity lines with the raw line as stored: ``(line_no, line, reason)``."""
    return parsed.where(~F.col("accepted")).select("line_no", "line", "reason")


def entity_table_view(entities: DataFrame) -> DataFrame:
    """The published entity columns: sitelinks as site to title, claims summarised."""
    return entities.select(
        "line_no", "id", "type", "lastrevid", "modified", "labels", "descriptions", "aliases",
        F.transform_values("sitelinks", lambda k, v: v["title"]).alias("sitelinks"),
        "statement_count",
    )
