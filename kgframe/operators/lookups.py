"""Bulk lookups: the five questions of the serving side, answered for a whole table of
requests at once.

Every lookup follows the same plan shape: de-duplicate the requests, reduce them to their
distinct keys, resolve the keys against the catalogues (a join whose size is bounded by the
distinct keys, not by the request count), then fan the answers back out to the requests.
A hot key (one name asked by a large share of all requests) is thereby resolved once;
the fan-out join has a small side that adaptive execution broadcasts, or splits when it is
too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgframe import schema as S
from kgframe.functions.text import digits_only, numeric_id
from kgframe.operators import statements as ST
from kgframe.operators.catalog import NAMED_ITEMS_SQL, PROPERTY_INFO_SQL
from kgframe.operators.dictionaries import ITEM_MAIN_SNAKS_SQL
from kgframe.sources.sinks import INDEX_TEXT_SQL

ID_KINDS = ("classes", "related", "properties")

# Reference SQL (DuckDB, over the input tables as views) for name requests.
# Item statements with a value: qid, property number, datatype name and the value as JSON.
_ITEM_VALUE_STATEMENTS_SQL = f"""
SELECT TRY_CAST(CASE WHEN regexp_full_match(id, 'Q[0-9]+') THEN substring(id, 2) END AS BIGINT) AS qid,
       TRY_CAST(CASE WHEN regexp_full_match(claim_key, 'P[0-9]+') THEN substring(claim_key, 2) END AS INTEGER)
           AS property_id,
       datatype, value_type, value
FROM ({ITEM_MAIN_SNAKS_SQL}) s WHERE snaktype = 'value' AND datatype IS NOT NULL AND has_value
"""

_ID_REQUESTS_SQL = """
SELECT DISTINCT request_id, TRY_CAST(t AS BIGINT) AS qid FROM (
  SELECT request_id, regexp_replace(subject, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t
  FROM lookup_requests WHERE kind = '{kind}') q
WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
"""

ENTITY_CLASSES_SQL = f"""
SELECT r.request_id, 'P' || CAST(s.property_id AS VARCHAR) AS relation, c.id AS target_id, c.name, c.description
FROM ({_ID_REQUESTS_SQL.format(kind="classes")}) r
JOIN ({_ITEM_VALUE_STATEMENTS_SQL}) s ON s.qid = r.qid AND s.property_id IN (31, 279)
JOIN (SELECT id, name, description FROM ({NAMED_ITEMS_SQL}) n
      UNION ALL SELECT id, name, description FROM ({PROPERTY_INFO_SQL}) p) c
  ON c.id = CASE json_extract_string(s.value, '$."entity-type"')
              WHEN 'item' THEN 'Q' || json_extract_string(s.value, '$."numeric-id"')
              WHEN 'property' THEN 'P' || json_extract_string(s.value, '$."numeric-id"') END
WHERE json_extract_string(s.value, '$."numeric-id"') IS NOT NULL
"""

RELATED_ENTITIES_SQL = f"""
SELECT r.request_id, s.property_id, n.num_id AS target_id, n.name, n.description
FROM ({_ID_REQUESTS_SQL.format(kind="related")}) r
JOIN ({_ITEM_VALUE_STATEMENTS_SQL}) s ON s.qid = r.qid
  AND s.datatype = 'wikibase-item' AND s.value_type = 'wikibase-entityid'
JOIN ({NAMED_ITEMS_SQL}) n ON n.num_id = TRY_CAST(json_extract_string(s.value, '$."numeric-id"') AS BIGINT)
"""

QUESTION_STATUS_SQL = f"""
WITH req AS (
  SELECT request_id, CASE WHEN subject <> '' THEN lower(subject) END AS skey,
         CASE WHEN relation <> '' THEN lower(relation) END AS rkey
  FROM (SELECT DISTINCT request_id, subject, relation FROM lookup_requests WHERE kind = 'question') q),
names AS ({NAMED_ITEMS_SQL}),
props AS ({PROPERTY_INFO_SQL}),
st AS ({_ITEM_VALUE_STATEMENTS_SQL}),
answers AS (
  SELECT r.request_id, count(*) AS n
  FROM req r JOIN names sn ON lower(sn.name) = r.skey
  JOIN props p ON lower(p.name) = r.rkey
  JOIN st ON st.qid = sn.num_id
    AND st.property_id = TRY_CAST(CASE WHEN regexp_full_match(p.id, 'P[0-9]+') THEN substring(p.id, 2) END AS INTEGER)
  LEFT JOIN names t ON st.datatype = 'wikibase-item'
    AND t.num_id = TRY_CAST(json_extract_string(st.value, '$."numeric-id"') AS BIGINT)
  WHERE st.datatype <> 'wikibase-item' OR t.num_id IS NOT NULL
  GROUP BY r.request_id)
SELECT r.request_id, CAST(coalesce(a.n, 0) AS BIGINT) AS answers,
       CAST(CASE WHEN r.skey IS NULL OR NOT EXISTS (SELECT 1 FROM names n WHERE lower(n.name) = r.skey) THEN 0
                 WHEN r.rkey IS NULL OR NOT EXISTS (SELECT 1 FROM props p WHERE lower(p.name) = r.rkey) THEN 1
                 WHEN coalesce(a.n, 0) = 0 THEN 2 END AS INTEGER) AS status_code
FROM req r LEFT JOIN answers a ON a.request_id = r.request_id
"""

# Decoding an item's bitmap gives exactly the distinct index positions of its claim keys,
# so the reference SQL takes those positions straight from the claims.
ENTITY_PROPERTIES_SQL = f"""
WITH ix AS ({INDEX_TEXT_SQL}),
pos AS (
  SELECT DISTINCT n.line_no, n.num_id AS qid, ix.index AS position
  FROM ({NAMED_ITEMS_SQL}) n, unnest(json_keys(n.json, '$.claims')) AS t(k)
  JOIN ix ON ix.pid = k)
SELECT r.request_id, p.position, ix.pid, pi.name, pi.description
FROM ({_ID_REQUESTS_SQL.format(kind="properties")}) r
JOIN pos p ON p.qid = r.qid
JOIN ix ON ix.index = p.position
JOIN ({PROPERTY_INFO_SQL}) pi ON pi.id = ix.pid
"""

ENTITIES_BY_NAME_SQL = f"""
SELECT r.request_id, n.id, n.name, n.description
FROM (SELECT DISTINCT request_id, subject FROM lookup_requests
      WHERE kind = 'name' AND subject IS NOT NULL AND subject <> '') r
JOIN ({NAMED_ITEMS_SQL}) n ON lower(n.name) = lower(r.subject)
"""


def unique_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    """Requests of the given kinds, resubmissions counted once.

    A resubmission repeats its request row exactly (same request_id, same fields), so a
    hash distinct over the fields a lookup needs removes it, with map-side combining."""
    return (requests.where(F.col("kind").isin(*kinds))
            .select("request_id", "kind", "subject", "relation").distinct())


# Name matching modes: 'lower' compares lower-cased texts (the default), 'exact' compares
# texts as they are, 'ci_ai' ignores case and accents through the UNICODE_CI_AI collation.
MATCH_MODES = ("lower", "exact", "ci_ai")


def name_key(c, mode: str = "lower") -> Column:
    """Match key of a name; null for a null or empty text, which never matches."""
    c = F.col(c) if isinstance(c, str) else c
    if mode == "lower":
        key = F.lower(c)
    elif mode == "exact":
        key = c
    elif mode == "ci_ai":
        key = F.collate(c, "UNICODE_CI_AI")
    else:
        raise ValueError(f"match mode must be one of {MATCH_MODES}")
    return F.when(c.isNotNull() & (c != ""), key)


def id_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    """(request_id, qid) for requests whose subject is only digits once trimmed."""
    req = unique_requests(requests, *kinds)
    return (req.select("request_id", "kind", digits_only("subject").alias("qid"))
            .where(F.col("qid").isNotNull()))


# So many requests with one key are joined with its answers at a time.
REQUESTS_AT_ONCE = 250


def fan_out(requests: DataFrame, answers: DataFrame, key: list[str]) -> DataFrame:
    """Every request with every answer to its key.

    A key that many ask and that has many answers gives their product in rows. Its requests are cut into
    parts and its answers repeated for each, so that all tasks share these rows."""
    parts = requests.groupBy(*key).agg(F.ceil(F.count("*") / REQUESTS_AT_ONCE).cast("int").alias("parts"))
    asked = requests.join(parts, key).withColumn("part", F.pmod(F.xxhash64("request_id"), "parts").cast("int")).drop("parts")
    repeated = answers.join(parts, key).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    # A fixed number of tasks: by the few bytes they read, they would be merged again.
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = [df.repartition(tasks, *key, "part") for df in (asked, repeated)]
    return shared[0].join(shared[1], [*key, "part"]).drop("part")


def entities_by_name(requests: DataFrame, names: DataFrame, mode: str = "lower") -> DataFrame:
    """For each name request, every catalogue row whose name equals the subject, ignoring case
    (or as ``mode`` says).

    ``names`` has columns id, name, description (one row per catalogue row)."""
    req = (unique_requests(requests, "name")
           .select("request_id", name_key("subject", mode).alias("key")).where(F.col("key").isNotNull()))
    keys = req.select("key").distinct()
    matches = (names.select(name_key("name", mode).alias("key"), "id", "name", "description")
               .join(keys, "key", "left_semi"))
    return fan_out(req, matches, ["key"]).select("request_id", "id", "name", "description")


def entity_classes(requests: DataFrame, snaks: DataFrame, item_names: DataFrame,
                   property_names: DataFrame) -> DataFrame:
    """For each class request, targets of the item's P31 then P279 statements, one hop,
    resolved in the item or property catalogue by the target's entity type.

    ``snaks`` are item value snaks (qid, property_id, members); the catalogues have
    id, name, description."""
    req = id_requests(requests, "classes").select("request_id", "qid")
    m = F.col("members")
    kind = F.try_element_at(m, F.lit("entity-type"))
    num = F.try_element_at(m, F.lit("numeric-id"))
    edges = (snaks.where(F.col("property_id").isin(31, 279) & kind.isNotNull() & num.isNotNull())
             .join(req.select("qid").distinct(), "qid", "left_semi")
             .select("qid", F.concat(F.lit("P"), F.col("property_id").cast("string")).alias("relation"),
                     F.when(kind == "item", F.concat(F.lit("Q"), num))
                     .when(kind == "property", F.concat(F.lit("P"), num)).alias("target_id")))
    targets = edges.select("target_id").distinct()
    catalogue = (item_names.select("id", "name", "description")
                 .unionByName(property_names.select("id", "name", "description"))
                 .join(targets.withColumnRenamed("target_id", "id"), "id", "left_semi"))
    resolved = edges.join(catalogue, edges["target_id"] == catalogue["id"]).drop("id")
    return (req.join(resolved, "qid")
            .select("request_id", "relation", "target_id", "name", "description"))


def related_entities(requests: DataFrame, statements: DataFrame, item_names: DataFrame) -> DataFrame:
    """For each related request, the items named by the asked item's item-valued statements.

    ``statements`` are coded item statements with members (qid, property_id, datatype_code,
    value_type_code, members); ``item_names`` has num_id, name, description."""
    req = id_requests(requests, "related").select("request_id", "qid")
    edges = (statements.where((F.col("datatype_code") == 5) & (F.col("value_type_code") == 3))
             .join(req.select("qid").distinct(), "qid", "left_semi")
             .select("qid", "property_id",
                     F.try_element_at("members", F.lit("numeric-id")).try_cast("bigint").alias("target_id"))
             .where(F.col("target_id").isNotNull()))
    targets = edges.select(F.col("target_id").alias("num_id")).distinct()
    names = (item_names.select("num_id", "name", "description").join(targets, "num_id", "left_semi")
             .withColumnRenamed("num_id", "target_id"))
    return (req.join(edges.join(names, "target_id"), "qid")
            .select("request_id", "property_id", "target_id", "name", "description"))


def entity_properties(requests: DataFrame, decoded: DataFrame, index: DataFrame,
                      property_names: DataFrame) -> DataFrame:
    """For each properties request, the properties set in the asked item's bitmap.

    ``decoded`` has (qid, position) per set bit and bitmap row; ``index`` maps pid to its
    position; ``property_names`` has id, name, description."""
    req = id_requests(requests, "properties").select("request_id", "qid")
    pos = index.select("pid", F.col("index").cast("int").alias("position"))
    names = property_names.select(F.col("id").alias("pid"), "name", "description")
    resolved = decoded.join(pos, "position").join(names, "pid")
    return (req.join(resolved, "qid")
            .select("request_id", "position", "pid", "name", "description"))


def entity_statements(requests: DataFrame, typed: DataFrame) -> DataFrame:
    """For each properties request, the asked item's statements with their typed values."""
    req = id_requests(requests, "properties").select(
        "request_id", F.concat(F.lit("Q"), F.col("qid").cast("string")).alias("entity_id"))
    st = typed.join(req.select("entity_id").distinct(), "entity_id", "left_semi")
    return (req.join(st, "entity_id")
            .select("request_id", "statement_id", "property_id", "rank", "snaktype", "datatype", "raw_value"))


def item_versions(entities: DataFrame) -> DataFrame:
    """``(id, since, until, line_no)``: which version of an item counts in which time, the start excluded
    and the end included. Of the versions modified before a moment, the highest revision counts, on a tie
    the later line; rows without a time never do."""
    best = F.struct(F.coalesce("lastrevid", F.lit(-(1 << 63))).alias("rev"), "line_no")
    times = entities.where("type = 'item' and modified is not null").groupBy("id", F.col("modified").alias("since")).agg(F.max(best).alias("best"))
    in_time = Window.partitionBy("id").orderBy("since")
    return times.select("id", "since", F.lead("since").over(in_time).alias("until"), F.max("best").over(in_time)["line_no"].alias("line_no"))


def request_replay(requests: DataFrame, entities: DataFrame) -> DataFrame:
    """Every id request with the statements of the item as it stood when asked: ``request_id, line_no,
    statement_id, property_id, rank, snaktype, raw_value``.

    An item's few versions become spans of time first, so a request meets one of them by an equality
    join, and an item that many requests ask for has no task of its own."""
    asked = (requests.where(F.col("kind").isin(*ID_KINDS)).select("request_id", "asked_at", digits_only("subject").alias("qid")).distinct()
             .where("qid is not null").select("request_id", "asked_at", F.concat(F.lit("Q"), F.col("qid").cast("string")).alias("id")))
    versions = item_versions(entities).join(asked.select("id").distinct(), "id", "left_semi")
    seen = (asked.join(versions, "id").where((F.col("asked_at") > F.col("since")) & (F.col("until").isNull() | (F.col("asked_at") <= F.col("until"))))
            .select("request_id", "line_no"))
    used = entities.where("type = 'item'").join(versions.select("line_no").distinct(), "line_no", "left_semi")
    statements = ST.typed_statements(used, "line_no").select("line_no", "statement_id", "property_id", "rank", "snaktype", "raw_value")
    return seen.join(statements, "line_no").select("request_id", "line_no", "statement_id", "property_id", "rank", "snaktype", "raw_value")


# Answer rendering ------------------------------------------------------------------------

def render_answer(datatype_code: Column, members: Column, values: Column, target_name: Column) -> Column:
    """The answer text of one statement by its datatype code."""
    def mem(name: str) -> Column:
        return F.try_element_at(members, F.lit(name))

    amount = F.concat_ws(" ", F.concat(F.lit("amount:"), mem("amount")),
                         F.when(mem("upperBound").isNotNull(), F.concat(F.lit("upperBound:"), mem("upperBound"))),
                         F.when(mem("lowerBound").isNotNull(), F.concat(F.lit("lowerBound:"), mem("lowerBound"))))
    return (F.when(datatype_code == 1, F.concat(F.lit("latitude:"), F.coalesce(mem("latitude"), F.lit("")),
                                                F.lit(" longtitude:"), F.coalesce(mem("longitude"), F.lit(""))))
            .when(datatype_code == 2, amount)
            .when(datatype_code == 4, values)
            .when(datatype_code == 5, target_name)
            .when(datatype_code == 7, F.concat(F.lit("time: "), F.coalesce(mem("time"), F.lit(""))))
            .otherwise(F.concat(F.lit("Unknow type: "), F.coalesce(values, F.lit("")))))


def _question_keys(requests: DataFrame) -> DataFrame:
    return unique_requests(requests, "question").select(
        "request_id", name_key("subject").alias("skey"), name_key("relation").alias("rkey"))


def asked_subjects(requests: DataFrame, item_names: DataFrame) -> DataFrame:
    """Distinct ``qid`` of the items that questions name."""
    keys = _question_keys(requests).select("skey").where("skey is not null").distinct()
    return (item_names.select(name_key("name").alias("skey"), F.col("num_id").alias("qid"))
            .join(keys, "skey", "left_semi").select("qid").distinct())


def _pair_answers(pairs: DataFrame, statements: DataFrame, item_names: DataFrame,
                  property_names: DataFrame) -> DataFrame:
    """Answers per distinct (subject key, relation key) pair."""
    subjects = (item_names.select(name_key("name").alias("skey"), F.col("num_id").alias("qid"))
                .join(pairs.select("skey").distinct(), "skey", "left_semi"))
    relations = (property_names.select(name_key("name").alias("rkey"),
                                       numeric_id("id", "P").cast("int").alias("property_id"))
                 .join(pairs.select("rkey").distinct(), "rkey", "left_semi"))
    resolved = pairs.join(subjects, "skey").join(relations, "rkey")
    st = statements.join(resolved.select("qid", "property_id").distinct(), ["qid", "property_id"], "left_semi")
    hits = resolved.join(st, ["qid", "property_id"])
    target = F.try_element_at("members", F.lit("numeric-id")).try_cast("bigint")
    # Answers that are no item get negative numbers, which match no item and spread over all tasks.
    no_item = -1 - F.pmod(F.xxhash64("qid", "property_id", "values"), F.lit(1 << 20))
    hits = hits.withColumn("target_id", F.coalesce(F.when(F.col("datatype_code") == 5, target), no_item))
    target_names = (item_names.select(F.col("num_id").alias("target_id"), F.col("name").alias("target_name"))
                    .join(hits.select("target_id").where("target_id >= 0").distinct(),
                          "target_id", "left_semi"))
    hits = hits.join(target_names, "target_id", "left")
    hits = hits.where((F.col("datatype_code") != 5) | F.col("target_name").isNotNull())
    return hits.select("skey", "rkey", F.col("qid").alias("subject_id"), "property_id",
                       render_answer(F.col("datatype_code"), F.col("members"), F.col("values"),
                                     F.col("target_name")).alias("answer"))


def answer_questions(requests: DataFrame, statements: DataFrame, item_names: DataFrame,
                     property_names: DataFrame) -> DataFrame:
    """Answer every subject-plus-relation question from the item statements.

    ``statements``: coded item statements with members; ``item_names``: num_id, name;
    ``property_names``: id ('P<n>'), name."""
    req = _question_keys(requests).where(F.col("skey").isNotNull() & F.col("rkey").isNotNull())
    pairs = req.select("skey", "rkey").distinct()
    answers = _pair_answers(pairs, statements, item_names, property_names)
    return (fan_out(req, answers, ["skey", "rkey"])
            .select("request_id", "subject_id", "property_id", "answer"))


def question_status(requests: DataFrame, statements: DataFrame, item_names: DataFrame,
                    property_names: DataFrame, answers: DataFrame | None = None) -> DataFrame:
    """Each question's answer count and status: 0 unknown subject, 1 unknown relation,
    2 no answer, null when answered.

    Without ``answers`` the counts are taken per distinct (subject, relation) pair; given the
    answer rows already produced for the same requests, they are counted from those."""
    req = _question_keys(requests)
    if answers is None:
        pairs = req.select("skey", "rkey").where(F.col("skey").isNotNull() & F.col("rkey").isNotNull()).distinct()
        pair_counts = (_pair_answers(pairs, statements, item_names, property_names)
                       .groupBy("skey", "rkey").agg(F.count(F.lit(1)).alias("answers")))
        with_counts = req.join(pair_counts, ["skey", "rkey"], "left")
    else:
        counts = answers.groupBy("request_id").agg(F.count(F.lit(1)).alias("answers"))
        with_counts = req.join(counts, "request_id", "left")
    known_s = (item_names.select(name_key("name").alias("skey")).where(F.col("skey").isNotNull())
               .join(req.select("skey").distinct(), "skey", "left_semi").distinct()
               .withColumn("has_subject", F.lit(True)))
    known_r = (property_names.select(name_key("name").alias("rkey")).where(F.col("rkey").isNotNull())
               .join(req.select("rkey").distinct(), "rkey", "left_semi").distinct()
               .withColumn("has_relation", F.lit(True)))
    out = with_counts.join(known_s, "skey", "left").join(known_r, "rkey", "left")
    n = F.coalesce(F.col("answers"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("has_subject").isNull(), F.lit(S.STATUS_UNKNOWN_SUBJECT))
              .when(F.col("has_relation").isNull(), F.lit(S.STATUS_UNKNOWN_RELATION))
              .when(n == 0, F.lit(S.STATUS_NO_ANSWER)))
    return out.select("request_id", n.alias("answers"), status.cast("int").alias("status_code"))
