"""Dump sampling: the first or last N entities in file order.

``orderBy(...).limit(n)`` plans as a distributed top-k (each task keeps its best n, one
merge of at most tasks x n rows), so no full sort of the dump is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


from kgframe.sources.dump import ACCEPTED_ENTITIES_SQL

# Reference SQL (DuckDB, over the input tables as views) for samples of 10 entities.
DUMP_HEAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS pos, line_no, id, json
FROM ({ACCEPTED_ENTITIES_SQL}) e ORDER BY line_no LIMIT 10
"""

DUMP_TAIL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line_no DESC) - 1 AS INTEGER) AS pos, line_no, id, json
FROM ({ACCEPTED_ENTITIES_SQL}) e ORDER BY line_no DESC LIMIT 10
"""


def _sample(entities: DataFrame, scanned: DataFrame, n: int, descending: bool) -> DataFrame:
    if n < 0:
        raise ValueError("n must be >= 0")
    order = F.col("line_no").desc() if descending else F.col("line_no").asc()
    top = entities.select("line_no", "id").orderBy(order).limit(n)
    # The sample holds at most n rows: numbering it in one ordered window is bounded by n.
    numbered = top.select("line_no", "id", (F.row_number().over(Window.orderBy(order)) - 1).cast("int").alias("pos"))
    # Only the part of the dump between the first and the last line of the sample is read again.
    ends = top.agg(F.min("line_no").alias("first"), F.max("line_no").alias("last")).first()
    texts = scanned.where(F.col("line_no").between(ends["first"], ends["last"]))
    return numbered.join(texts, "line_no").select("pos", "line_no", "id", "json")


def dump_head(entities: DataFrame, scanned: DataFrame, n: int) -> DataFrame:
    """The first ``n`` accepted entities by line_no: pos (from 0), line_no, id, json."""
    return _sample(entities, scanned, n, descending=False)


def dump_tail(entities: DataFrame, scanned: DataFrame, n: int) -> DataFrame:
    """The last ``n`` accepted entities, last first: pos (0 for the last), line_no, id, json."""
    return _sample(entities, scanned, n, descending=True)
