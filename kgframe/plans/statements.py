"""Named statement, dictionary, bitmap and class jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.functions.text import numeric_id, trim_control
from kgframe.operators import bitmaps as B
from kgframe.operators import catalog as C
from kgframe.operators import closure
from kgframe.operators import dictionaries as DI
from kgframe.operators import statements as ST
from kgframe.schema import DEFAULT_ID_BOUND
from kgframe.sources import sinks
from kgframe.sources.dump import ACCEPTED_ENTITIES_SQL
from kgframe.sources.inputs import Inputs

# Reference SQL (DuckDB, over the input tables as views) for the claim keys found in the
# property index file.
PROPERTY_INDEX_JOIN_SQL = f"""
SELECT e.line_no, TRY_CAST(CASE WHEN regexp_full_match(e.id, 'Q[0-9]+') THEN substring(e.id, 2) END AS BIGINT) AS qid,
       k AS pid, ix.index
FROM ({ACCEPTED_ENTITIES_SQL}) e, unnest(json_keys(e.json, '$.claims')) AS t(k)
JOIN ({sinks.INDEX_TEXT_SQL}) ix ON ix.pid = k
WHERE e.type = 'item'
"""


def item_statements(spark: SparkSession, folder: str) -> DataFrame:
    return ST.item_statements(Inputs(spark, folder).entities())


def property_statements(spark: SparkSession, folder: str, keep_unknown: bool = False) -> DataFrame:
    return ST.property_statements(Inputs(spark, folder).property_entities(), keep_unknown)


def typed_statements(spark: SparkSession, folder: str) -> DataFrame:
    return ST.typed_statements(Inputs(spark, folder).entities())


def statement_qualifiers(spark: SparkSession, folder: str) -> DataFrame:
    return ST.statement_qualifiers(Inputs(spark, folder).entities())


def statement_references(spark: SparkSession, folder: str) -> DataFrame:
    return ST.statement_references(Inputs(spark, folder).entities())


def dictionary_encode(spark: SparkSession, folder: str) -> DataFrame:
    return DI.dictionary_encode(Inputs(spark, folder).entities())


def distinct_datatypes(spark: SparkSession, folder: str) -> DataFrame:
    return DI.distinct_datatypes(Inputs(spark, folder).entities())


def distinct_value_types(spark: SparkSession, folder: str) -> DataFrame:
    return DI.distinct_value_types(Inputs(spark, folder).entities())


def _halves(entities: DataFrame, bound: int) -> list[DataFrame]:
    """The entity rows of each half of the id split, as two separate inputs."""
    items = C.numbered_items(entities)
    return [items.where(half).drop("num_id") for half in (F.col("num_id") < bound, F.col("num_id") >= bound)]


def datatype_dict(spark: SparkSession, folder: str, bound: int = DEFAULT_ID_BOUND) -> DataFrame:
    """Datatype dictionary merged from the partial lists of the two id halves."""
    parts = [DI.distinct_datatypes(h) for h in _halves(Inputs(spark, folder).entities(), bound)]
    return DI.datatype_dict(*parts)


def value_type_dict(spark: SparkSession, folder: str, bound: int = DEFAULT_ID_BOUND) -> DataFrame:
    """Value-type dictionary merged from the partial lists of the two id halves."""
    parts = [DI.distinct_value_types(h) for h in _halves(Inputs(spark, folder).entities(), bound)]
    return DI.value_type_dict(*parts)


def dictionary_extend(spark: SparkSession, folder: str) -> DataFrame:
    """The stored value-type dictionary plus the value types only properties use."""
    inp = Inputs(spark, folder)
    stored = value_type_dict(spark, folder)
    return DI.dictionary_extend(stored, DI.seen_value_types(inp.property_entities()))


def property_index_file(inp: Inputs) -> DataFrame:
    """(index, pid) from the property index file; malformed lines are left out."""
    good, _ = sinks.parse_index_lines(inp.property_index_lines)
    return good


def property_index_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each item row's claim keys with their number from the property index file."""
    inp = Inputs(spark, folder)
    it = inp.entities().where(F.col("type") == "item")
    keys = it.select("line_no", numeric_id("id", "Q").alias("qid"), F.explode(F.map_keys("claims")).alias("pid"))
    idx = property_index_file(inp)
    return keys.join(idx, "pid").select("line_no", "qid", "pid", "index")


def item_bitmaps(entities: DataFrame, index: DataFrame, base: int = 0, words: int | None = None) -> DataFrame:
    """One bitmap per numbered item row: (id, words)."""
    pos = B.positions(index, base)
    w = B.layout_words(pos, words)
    rows = C.numbered_items(entities).select("line_no", F.col("num_id").alias("id"), "claims")
    return B.build_bitmaps(rows, ["line_no", "id"], pos, w).select("id", "words")


def item_bitmap(spark: SparkSession, folder: str, base: int = 0, words: int | None = None) -> DataFrame:
    inp = Inputs(spark, folder)
    return item_bitmaps(inp.entities(), property_index_file(inp), base, words)


def property_bitmap(spark: SparkSession, folder: str, base: int = 1, words: int | None = None) -> DataFrame:
    """One bitmap per row of the raw property table, with 1-based index positions."""
    inp = Inputs(spark, folder)
    pos = B.positions(property_index_file(inp), base)
    w = B.layout_words(pos, words)
    rows = (inp.property_entities().withColumn("row", F.monotonically_increasing_id())
            .select("row", trim_control("pid").alias("pid"), "claims"))
    return B.build_bitmaps(rows, ["row", "pid"], pos, w).select("pid", "words")


def class_closure(spark: SparkSession, folder: str) -> DataFrame:
    return closure.class_closure(Inputs(spark, folder).entities())
