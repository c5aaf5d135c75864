"""Lookup requests answered as they arrive, from tables built beforehand.

Each micro-batch is answered by the same lookups as a whole request log. The stream remembers the ids
of all requests it has seen, so one that is sent again, however much later, is not answered again.
Every batch writes a folder named after its number and replaces what a stopped try has left there,
and the checkpoint records which batches are done: a stop at any point neither loses nor repeats an
answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kgframe.plans.lookups import answer_requests
from kgframe.plans.tables import LookupTables, build_lookup_tables
from kgframe.session import scratch_path
from kgframe.streaming.ingest import read_batches, stream_files, table_files

REQUEST_SCHEMA = "request_id bigint, asked_at timestamp, kind string, subject string, relation string"
ANSWER_SCHEMA = "request_id bigint, kind string, id string, text string, description string"


def _answer_batch(built: str, out: str):
    def answer(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Stored first: the lookups read the batch several times, its state may move only once.
        batch.write.mode("overwrite").parquet(f"{out}/requests/batch={batch_id}")
        requests = spark.read.schema(REQUEST_SCHEMA).parquet(f"{out}/requests/batch={batch_id}")
        answers = answer_requests(requests, LookupTables(spark, built)).drop("subject_id")
        answers.write.mode("overwrite").parquet(f"{out}/answers/batch={batch_id}")
    return answer


def start_answer_stream(requests: DataFrame, built: str, out: str, checkpoint: str, available_now: bool = True):
    """Start answering a stream of requests from the tables under ``built`` into ``out``."""
    writer = (requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(_answer_batch(built, out))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def request_stream_answers(spark: SparkSession, folder: str, out: str | None = None, built: str | None = None) -> DataFrame:
    """Build the lookup tables unless ``built`` holds them, stream the folder's request log until all
    requests have arrived, and return the answers: ``request_id, kind, id, text, description``."""
    out = out or scratch_path(spark, "stream-answers")
    built = built or f"{out}/tables"
    build_lookup_tables(spark, folder, built)
    source_dir, glob = table_files(spark, folder, "lookup_requests")
    requests = stream_files(spark, source_dir, REQUEST_SCHEMA, glob, files_per_batch=None)
    start_answer_stream(requests, built, out, f"{out}/_checkpoint").awaitTermination()
    return read_batches(spark, f"{out}/answers", ANSWER_SCHEMA)
