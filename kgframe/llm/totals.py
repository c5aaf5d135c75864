"""Running totals inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders.
BUCKET_ROWS = 10_000


def with_running_total(rows: DataFrame, group: str, keys: Sequence[str], value: str, seed: str,
                       about: DataFrame | None = None) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows stand in an order drawn from the hash of ``seed`` and ``keys``. A group is cut into
    hash buckets whose totals are added up first, so even a group that holds most rows is
    numbered by many tasks. ``rows`` is read twice and has to be a stored table; ``group`` is
    never null. about: one row per group whose columns are added to the group's rows.
    """
    buckets = rows.count() // BUCKET_ROWS + 1
    place: Column = F.xxhash64(F.lit(seed), *keys)
    placed = rows.withColumns({"__place": place, "__bucket": F.pmod(place, F.lit(buckets))})
    sums = placed.groupBy(group, "__bucket").agg(F.sum(value).alias("__sum"))
    earlier = lambda *order, by: F.coalesce(F.sum(order[0]).over(Window.partitionBy(*by).orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = sums.select(group, "__bucket", earlier("__sum", "__bucket", by=[group]).alias("__start"))
    if about is not None:
        sums = sums.join(about, group)
    inside = earlier(value, "__place", *keys, by=[group, "__bucket"])
    return placed.withColumn("before", inside).join(sums, [group, "__bucket"]).withColumn("before", F.col("before") + F.col("__start")).drop("__place", "__bucket", "__start")

