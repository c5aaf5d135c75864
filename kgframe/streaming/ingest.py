"""Incremental ingest of dump lines with Structured Streaming.

Dump line files arriving in a folder are read as a stream; each micro-batch is cleaned and
parsed with the same code as the batch ingest, and written to the entity table and the
rejects table under a folder named after the batch id. Rewriting a batch folder replaces
it, and the checkpoint records which files and batches are done, so a stop and restart at
any point neither loses nor duplicates a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kgframe.session import scratch_path
from kgframe.sources import dump as D

DUMP_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


# A batch takes all files that have arrived, up to this size: its fixed costs are then small beside its work.
BATCH_BYTES = 1 << 30


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = D.parse_dump(D.spread(batch)).drop("json")
        parsed.write.mode("overwrite").parquet(f"{out}/parsed/batch={batch_id}")
        written = batch.sparkSession.read.parquet(f"{out}/parsed/batch={batch_id}")
        D.entity_table_view(D.accepted_entities(written)).write.mode("overwrite").parquet(
            f"{out}/entities/batch={batch_id}")
        D.rejected_lines(written).write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")
    return write


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """The folder and the file pattern under which a stream finds a Parquet table of ``folder``."""
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # A stream reads folders only, so a single file is found in the folder it lies in.
    return (table.toString(), "*.parquet") if files.getFileStatus(table).isDirectory() else (folder, table.getName())


def stream_files(spark: SparkSession, source_dir: str, schema, glob: str = "*.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """The Parquet files of a folder as a stream, in batches of so many files; None: of ``BATCH_BYTES``."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).option("pathGlobFilter", glob).parquet(source_dir)


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows that a stream has written under ``path`` so far, in folders named after its batches."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def start_dump_stream(spark: SparkSession, source_dir: str, out: str, checkpoint: str,
                      glob: str = "*.parquet", files_per_batch: int | None = None, available_now: bool = True):
    """Start the streaming ingest of the Parquet dump line files in ``source_dir``."""
    lines = stream_files(spark, source_dir, DUMP_LINE_SCHEMA, glob, files_per_batch)
    writer = (lines.writeStream.foreachBatch(_write_batch(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The entity table written by the stream so far."""
    no_lines = D.entity_table_view(D.accepted_entities(D.parse_dump(spark.createDataFrame([], DUMP_LINE_SCHEMA))))
    return read_batches(spark, f"{out}/entities", no_lines.schema)


def dump_stream_ingest(spark: SparkSession, folder: str, out: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Stream the folder's dump line table into the entity table until all lines have
    arrived, and return the entity table."""
    out = out or scratch_path(spark, "stream-ingest")
    source_dir, glob = table_files(spark, folder, "dump_lines")
    start_dump_stream(spark, source_dir, out, checkpoint or f"{out}/_checkpoint", glob=glob).awaitTermination()
    return read_ingested(spark, out)
