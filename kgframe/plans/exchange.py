"""Named exchange jobs: exports that round-trip, loaders of exported text folders, and the
database publish / export pair."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.operators import catalog as C
from kgframe.session import scratch_path, stored
from kgframe.sources import exports as X
from kgframe.sources import jdbc
from kgframe.sources import sinks
from kgframe.sources.inputs import Inputs

ITEM_INFO_SCHEMA = "index bigint, id string, name string, description string"
# Declared column types of the published catalogue table. Text columns take the database's own
# type for text of any length.
ITEM_INFO_COLUMN_TYPES = "index BIGINT"
# An in-process database: it lives inside this JVM only, needs no server and opens no port.
EMBEDDED_DB_URL = "jdbc:derby:memory:kgframe;create=true"


def index_text_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse the bracketed property index text, write it back as bracketed lines, and return
    the rows parsed from the written folder."""
    good, _ = sinks.parse_index_lines(Inputs(spark, folder).property_index_lines)
    out = out or scratch_path(spark, "index-text")
    sinks.write_text(sinks.index_lines(good), out)
    back, _ = sinks.parse_index_lines(sinks.read_text_lines(spark, out))
    return back


def csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the item catalogue as a headerless CSV folder and return it read back."""
    out = out or scratch_path(spark, "item-info-csv")
    sinks.write_csv(C.item_info(Inputs(spark, folder).entities()), out)
    return sinks.read_csv(spark, out, ITEM_INFO_SCHEMA)


def delimited_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write property id, name and description joined by '&&&&' and return the lines read back."""
    out = out or scratch_path(spark, "property-text")
    df = C.property_info_text(Inputs(spark, folder).entities())
    sinks.write_text(sinks.delimited_lines(df, ["id", "name", "description"]), out)
    return sinks.read_text_lines(spark, out)


def _publish_item_info(spark: SparkSession, folder: str, url: str, table: str) -> None:
    df = C.item_info(Inputs(spark, folder).entities())
    jdbc.publish(df, url, table, ITEM_INFO_COLUMN_TYPES)


def jdbc_publish(spark: SparkSession, folder: str, url: str = EMBEDDED_DB_URL,
                 table: str | None = None) -> DataFrame:
    """Publish the item catalogue into a database table (truncate and reload) and return the
    table read back."""
    table = table or f"ITEM_INFO_{uuid.uuid4().hex[:8].upper()}"
    _publish_item_info(spark, folder, url, table)
    back = spark.read.format("jdbc").option("url", url).option("dbtable", table).load()
    return jdbc.lower_columns(back)


def jdbc_export(spark: SparkSession, folder: str, url: str = EMBEDDED_DB_URL, table: str | None = None,
                out: str | None = None, partitions: int = 8) -> DataFrame:
    """Scan the published catalogue table in parallel ranges, write it as a headerless CSV
    folder, and return that folder read back."""
    table = table or f"ITEM_INFO_{uuid.uuid4().hex[:8].upper()}"
    _publish_item_info(spark, folder, url, table)
    scanned = jdbc.lower_columns(jdbc.scan(spark, url, table, "index", partitions))
    out = out or scratch_path(spark, "jdbc-export")
    sinks.write_csv(scanned.select("index", "id", "name", "description"), out)
    return sinks.read_csv(spark, out, ITEM_INFO_SCHEMA)


def item_info_load(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = X.item_info_load(Inputs(spark, folder).text_exports)
    return good


def bitmap_load(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = X.bitmap_load(Inputs(spark, folder).text_exports)
    return good


def alias_load(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = X.alias_load(Inputs(spark, folder).text_exports)
    return good


def statement_load(spark: SparkSession, folder: str) -> DataFrame:
    good, _, _ = X.statement_load(Inputs(spark, folder).text_exports)
    return good


def delimited_scan(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = X.delimited_scan(Inputs(spark, folder).text_exports)
    return good


def property_profile(spark: SparkSession, folder: str) -> DataFrame:
    return X.property_profile(Inputs(spark, folder).text_exports)


def rebuilt_records(text_exports: DataFrame) -> DataFrame:
    """The records of all CSV folders, rebuilt once and stored for every loader."""
    return stored(X.folder_records(text_exports, *X.CSV_FOLDERS), "csv-records")


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the exported folders that the loaders set aside, for review."""
    text_exports = Inputs(spark, folder).text_exports
    return X.load_rejects(text_exports, rebuilt_records(text_exports))


def load_serving_tables(spark: SparkSession, text_exports: DataFrame, out: str) -> DataFrame:
    """Load every exported folder into typed tables under ``out`` with their rejects beside
    them; return one summary row per table: table, rows, rejected, dropped."""
    records = rebuilt_records(text_exports)
    item_info, item_info_bad = X.item_info_load(records)
    bitmaps, bitmaps_bad = X.bitmap_load(records)
    aliases, aliases_bad = X.alias_load(records)
    stmts, stmts_bad, dropped = X.statement_load(records)
    texts, texts_bad = X.delimited_scan(text_exports)
    tables = {
        "item_info": (item_info, item_info_bad, None),
        "item_bitmap": (bitmaps, bitmaps_bad, None),
        "alias_index": (aliases, aliases_bad, None),
        "item_statements": (stmts, stmts_bad, dropped),
        "entity_text": (texts, texts_bad.withColumnRenamed("line", "record"), None),
    }
    summary = []
    for name, (good, bad, drop) in tables.items():
        good.write.mode("overwrite").parquet(f"{out}/{name}")
        bad.write.mode("overwrite").parquet(f"{out}/{name}_rejects")
        n_drop = 0
        if drop is not None:
            n_drop = int(drop.agg(F.coalesce(F.sum("dropped"), F.lit(0))).first()[0])
        summary.append((name, spark.read.parquet(f"{out}/{name}").count(),
                        spark.read.parquet(f"{out}/{name}_rejects").count(), n_drop))
    return spark.createDataFrame(summary, "table string, rows bigint, rejected bigint, dropped bigint")


def serving_tables_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "serving-tables")
    return load_serving_tables(spark, Inputs(spark, folder).text_exports, out)
