"""The input folder of a run and the parsed entity tables derived from it.

A folder holds one Parquet table per input: ``dump_lines``, ``property_items``,
``property_index_lines``, ``lookup_requests`` and ``text_exports``. Parsing the dump is the
expensive step, so the parsed table is written once per session under the checkpoint root
and every later job of the session reads it back instead of parsing again.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe import schema as S
from kgframe.session import scratch_path
from kgframe.sources import dump as D

_LOCK = threading.Lock()
_MATERIALISED: dict[tuple, tuple] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """Identify a table's current content by its files' names, sizes and modification times, on
    any file system that Spark reads."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = system.listFiles(root, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().getName(), status.getLen(), status.getModificationTime()))
    return (path, *sorted(found))


class Inputs:
    """Tables of one input folder, read lazily with column pruning left to the scan."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def identity(self, name: str) -> tuple:
        """Changes whenever the table's files do."""
        return _fingerprint(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def dump_lines(self) -> DataFrame:
        return self.table("dump_lines")

    @property
    def property_items(self) -> DataFrame:
        return self.table("property_items")

    @property
    def property_index_lines(self) -> DataFrame:
        return self.table("property_index_lines")

    @property
    def lookup_requests(self) -> DataFrame:
        return self.table("lookup_requests")

    @property
    def text_exports(self) -> DataFrame:
        return self.table("text_exports")

    # Parsed tables -------------------------------------------------------------------

    def _materialise(self, kind: str, build, partition_by: tuple[str, ...]) -> DataFrame:
        """Write ``build()`` once per session and input, partitioned so that readers of one
        kind of row (accepted items, properties, rejects) prune the others at the scan."""
        key = (self.spark.sparkContext.applicationId, kind, self.identity("dump_lines" if kind == "dump" else "property_items"))
        with _LOCK:
            hit = _MATERIALISED.get(key)
            if hit is None:
                out = scratch_path(self.spark, f"parsed-{kind}")
                df = build()
                df.write.mode("overwrite").partitionBy(*partition_by).parquet(out)
                hit = (out, df.schema)
                _MATERIALISED[key] = hit
        out, schema = hit
        # The declared schema keeps partition values as written (no type inference).
        return self.spark.read.schema(schema).parquet(out)

    def parsed_dump(self) -> DataFrame:
        """Every cleaned dump line with ``accepted``, ``reason`` and the entity columns."""
        return self._materialise("dump", lambda: D.parse_dump(D.spread(self.dump_lines)).drop("json"),
                                 ("accepted", "type"))

    def entities(self) -> DataFrame:
        """The entity table: one row per accepted dump line."""
        return D.accepted_entities(self.parsed_dump())

    def dump_rejects(self) -> DataFrame:
        """Rejected dump lines: ``(line_no, line, reason)``."""
        return D.rejected_lines(self.parsed_dump())

    def parsed_property_items(self) -> DataFrame:
        """Every property_items row parsed: ``pid``, ``accepted``, ``reason``, entity columns.

        Rows with a null item are rejected as well."""
        def build():
            src = D.spread(self.property_items.select("pid", F.col("item").alias("json")))
            parsed = D.parse_json_entities(src)
            return parsed.withColumn(
                "reason", F.when(F.col("json").isNull(), F.lit("no entity text")).otherwise(F.col("reason"))
            ).withColumn("accepted", F.col("reason").isNull())
        return self._materialise("property_items", build, ("accepted",))

    def property_entities(self) -> DataFrame:
        """Accepted rows of the raw property table with their entity columns."""
        return (self.parsed_property_items().where("accepted")
                .select("pid", *[c for c in S.ENTITY_COLUMNS if c != "line_no"]))

    def property_item_rejects(self) -> DataFrame:
        return self.parsed_property_items().where(~F.col("accepted")).select("pid", F.col("json").alias("item"), "reason")
