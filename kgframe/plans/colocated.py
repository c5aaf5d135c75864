"""Lookups that leave the statement table where it is.

The table is stored in buckets by item. A join on the item then reads bucket after bucket as they lie,
and only the requests, a few bytes each, are sent to them. That suits request logs about so many items
that the shards to read can't be narrowed down.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.operators import lookups as L
from kgframe.operators import statements as ST
from kgframe.plans.builds import STATEMENT_COLUMNS
from kgframe.session import scratch_path
from kgframe.sources.inputs import Inputs

#: An item that more than one in so many requests ask for is answered apart; there are fewer such items than this.
HOT_ONE_IN = 100


def write_buckets(rows: DataFrame, path: str, key: str = "qid", buckets: int | None = None) -> None:
    """Write rows under ``path`` in sorted buckets by ``key``; as many as the session has shuffle partitions, if not given."""
    spark = rows.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"kgframe_{uuid.uuid4().hex}"
    (rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet")
     .option("path", f"{path}/rows").saveAsTable(name))
    layout = [(key, buckets, rows.schema.toDDL())]
    spark.createDataFrame(layout, "key string, buckets int, columns string").coalesce(1).write.parquet(f"{path}/layout")


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`write_buckets` wrote, in this session or another, with its buckets known to joins."""
    layout = spark.read.parquet(f"{path}/layout").first()
    name = f"kgframe_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    location = f"{path}/rows".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({layout['columns']}) USING parquet CLUSTERED BY (`{layout['key']}`) SORTED BY (`{layout['key']}`) "
              f"INTO {layout['buckets']} BUCKETS LOCATION '{location}'")
    return spark.table(name)


def join_in_place(requests: DataFrame, table: DataFrame, key: str = "qid") -> DataFrame:
    """``requests`` joined with a bucketed table on ``key``, without moving the table.

    All requests for one key meet in its bucket. Those for the few keys that many requests share stay
    where they are instead, and the rows of these keys are sent to them."""
    counts = requests.groupBy(key).count()
    total = requests.count()
    hot = [r[0] for r in counts.where((F.col("count") * HOT_ONE_IN > total) & F.col(key).isNotNull()).select(key).collect()]
    is_hot = F.col(key).isin(hot)
    usual = requests.where(~is_hot).join(table.where(~is_hot), key)
    return usual.unionByName(requests.where(is_hot).join(F.broadcast(table.where(is_hot)), key)) if hot else usual


def colocated_item_statements(spark: SparkSession, folder: str, built: str | None = None) -> DataFrame:
    """The item statements of every id request, joined in place. ``built`` is a folder that
    :func:`write_buckets` wrote the item statements to; without one, they are written first."""
    inputs = Inputs(spark, folder)
    if built is None:
        built = scratch_path(spark, "statement-buckets")
        write_buckets(ST.item_statements(inputs.entities()).select(*STATEMENT_COLUMNS).where("qid is not null"), built)
    requests = L.id_requests(inputs.lookup_requests, *L.ID_KINDS).select("request_id", "qid")
    return join_in_place(requests, read_buckets(spark, built)).select("request_id", *STATEMENT_COLUMNS)
