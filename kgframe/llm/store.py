"""Tables that an operator writes to the shared folder and reads back, to cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kgframe.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows under ``spark.checkpoint.dir`` and return the table read from there.

    Later steps neither compute the rows again nor depend on the executors that made them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
