"""Named jobs on published facts and the item graph, and the upkeep of the built statement table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.functions.text import trim_control
from kgframe.operators import catalog as C
from kgframe.operators import facts, links
from kgframe.operators import statements as ST
from kgframe.plans.builds import STATEMENT_COLUMNS
from kgframe.session import scratch_path, stored
from kgframe.sources import triples
from kgframe.sources.inputs import Inputs

REVISION_COLUMNS = ["id", "lastrevid", "line_no"]
#: Item numbers that a shard of the updated statement table spans.
SHARD_WIDTH = 100_000
SHARD_SCHEMAS = {
    "revisions": "id string, lastrevid long, line_no long, shard long",
    "statements": "id string, line_no long, qid long, property_id int, snak_code tinyint, datatype_code tinyint, value_type_code tinyint,"
                  " names string, values string, shard long",
}


def best_statements(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the valid facts of every entity's newest revision as a table and return it."""
    out = out or scratch_path(spark, "best-statements")
    facts.best_statements(Inputs(spark, folder).entities()).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def triples_export(spark: SparkSession, folder: str, out: str | None = None, base: str = "https://kb.example.net/entity/") -> DataFrame:
    """Write all valid facts and labels as N-Triples files under ``out``, for graph databases to load,
    and return the triples read back."""
    out = out or scratch_path(spark, "triples")
    triples.write_triples(facts.entity_triples(Inputs(spark, folder).entities(), base), out)
    return triples.read_triples(spark, out)


def missing_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Items and properties that statements mention but the dump lacks."""
    return facts.missing_entities(Inputs(spark, folder).entities())


def shared_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """External identifiers that several items claim, the usual sign of duplicate items."""
    return facts.shared_identifiers(Inputs(spark, folder).entities())


def property_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How the names, descriptions and aliases of properties differ between the dump and the later
    property table. A property of which the later table has broken rows only is left out."""
    inp = Inputs(spark, folder)
    rows = inp.parsed_property_items().groupBy(trim_control("pid").alias("id")).agg(F.bool_or("accepted").alias("accepted"))
    is_property = F.col("type") == "property"
    return facts.term_changes(inp.entities().where(is_property), inp.property_entities().where(is_property), rows.where("not accepted"))


def request_entity_linking(spark: SparkSession, folder: str) -> DataFrame:
    """The item that every asked name most likely means."""
    inp = Inputs(spark, folder)
    return links.request_entity_linking(inp.lookup_requests, inp.entities())


def property_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten properties for every item that its classes' members have and it lacks."""
    return links.property_suggestions(Inputs(spark, folder).entities())


def _sharded(rows: DataFrame, number: str, width: int) -> DataFrame:
    return rows.withColumn("shard", F.expr(f"{number} div {width}"))


def _statements(items: DataFrame, width: int) -> DataFrame:
    return _sharded(ST.item_statements(items, keep_line=True).select("id", "line_no", *STATEMENT_COLUMNS), "qid", width)


def _read_shards(spark: SparkSession, places: dict[int, str], name: str) -> DataFrame:
    """Rows of the listed shards, each from its folder."""
    parts = [spark.createDataFrame([], SHARD_SCHEMAS[name])]
    for folder in sorted(set(places.values())):
        here = [shard for shard, place in places.items() if place == folder]
        parts.append(spark.read.schema(SHARD_SCHEMAS[name]).parquet(f"{folder}/{name}").where(F.col("shard").isin(here)))
    return reduce(DataFrame.unionByName, parts)


def _write_shards(rows: DataFrame, path: str) -> None:
    rows.repartition("shard").write.mode("overwrite").partitionBy("shard").parquet(path)


def _write_places(spark: SparkSession, places: dict[int, str], width: int, out: str) -> None:
    """The last step of a build or an update: without it, there is no table in ``out``."""
    rows = [(None, None, width), *((shard, folder, width) for shard, folder in places.items())]
    spark.createDataFrame(rows, "shard long, folder string, width long").coalesce(1).write.mode("overwrite").parquet(f"{out}/shards")


def _places(spark: SparkSession, table: str) -> tuple[dict[int, str], int]:
    """The folder of each shard, and how many item numbers a shard spans."""
    rows = spark.read.parquet(f"{table}/shards").collect()
    return {r["shard"]: r["folder"] for r in rows if r["shard"] is not None}, rows[0]["width"]


def read_statement_table(spark: SparkSession, table: str) -> DataFrame:
    """All statements of the table that a build or an update wrote to ``table``."""
    return _read_shards(spark, _places(spark, table)[0], "statements")


def build_statement_table(items: DataFrame, out: str, width: int = SHARD_WIDTH) -> None:
    """Write the statements of every item's newest revision under ``out``, with those revisions beside
    them, in shards of ``width`` item numbers each."""
    newest = _sharded(facts.newest_revisions(items), "num_id", width)
    _write_shards(newest.select(*REVISION_COLUMNS, "shard"), f"{out}/revisions")
    _write_shards(_statements(newest, width), f"{out}/statements")
    shards = items.sparkSession.read.schema(SHARD_SCHEMAS["revisions"]).parquet(f"{out}/revisions").select("shard").distinct().collect()
    _write_places(items.sparkSession, {r["shard"]: out for r in shards}, width, out)


def update_statement_table(spark: SparkSession, built: str, items: DataFrame, out: str) -> None:
    """Bring the table under ``built`` up to date with ``items`` and write what changes under ``out``.

    Only rows newer than the stored revision of their item count, so older rows, and rows applied
    before, change nothing. Shards without a new row are not written again: ``out`` names the folder
    that they lie in, which has to stay until the table is built anew. ``out`` differs from ``built``:
    a stopped update leaves that as it was."""
    places, width = _places(spark, built)
    items = _sharded(items, "num_id", width)
    seen = _read_shards(spark, places, "revisions").select(F.col("id").alias("__id"), facts.revision_age().alias("__age"))
    is_seen = (F.col("id") == F.col("__id")) & (facts.revision_age() <= F.col("__age"))
    fresh = stored(items.select(*REVISION_COLUMNS, "shard").join(seen, is_seen, "left_anti"), "new-revisions")
    touched = [r["shard"] for r in fresh.select("shard").distinct().collect()]
    before = {shard: places[shard] for shard in touched if shard in places}

    old = _read_shards(spark, before, "revisions")
    _write_shards(facts.newest_revisions(old.unionByName(fresh)), f"{out}/revisions")
    current = spark.read.schema(SHARD_SCHEMAS["revisions"]).parquet(f"{out}/revisions").select("id", "line_no")
    superseded = old.select("id", "line_no").join(current, ["id", "line_no"], "left_anti")
    kept = _read_shards(spark, before, "statements").join(superseded, ["id", "line_no"], "left_anti")
    new = fresh.select("id", "line_no").join(current, ["id", "line_no"], "left_semi")
    added = _statements(items.join(new, ["id", "line_no"], "left_semi"), width)
    _write_shards(kept.unionByName(added), f"{out}/statements")
    _write_places(spark, places | dict.fromkeys(touched, out), width, out)


def statement_table_update(spark: SparkSession, folder: str, out: str | None = None, cut: int | None = None) -> DataFrame:
    """Build the statement table from the dump lines up to ``cut`` (half of them if not given), apply
    the later lines as an update, and return the updated table."""
    out = out or scratch_path(spark, "statement-update")
    items = C.numbered_items(Inputs(spark, folder).entities())
    if cut is None:
        cut = (items.agg(F.max("line_no")).first()[0] or 0) // 2
    build_statement_table(items.where(F.col("line_no") <= cut), f"{out}/built")
    update_statement_table(spark, f"{out}/built", items.where(F.col("line_no") > cut), f"{out}/updated")
    return read_statement_table(spark, f"{out}/updated").select(*STATEMENT_COLUMNS)
