"""Removal of boilerplate: lines that many sites have.

A HyperLogLog sketch per line estimates on how many distinct sites it stands; sketches of the
same line merge, so no task sees all of its places. Only lines whose estimate is near the
threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.llm.store import stored

#: Base-2 logarithm of a sketch's registers, and its relative error at three standard deviations.
REGISTERS = 12
MARGIN = 3 * 1.04 / 2 ** (REGISTERS / 2)


def _line_hash(line: Column) -> Column:
    """Null for a blank line. White space around a line doesn't count."""
    body = F.btrim(line, F.lit(" \t\r\v\f"))
    return F.when(body != "", F.xxhash64(body))


def boilerplate_lines(docs: DataFrame, least_sites: int, site: str = "source") -> DataFrame:
    """``line``: hashes of the lines that stand on ``least_sites`` sites or more. Null sites don't count."""
    lines = docs.select(F.col(site).alias("site"), F.explode(F.split("text", "\n")).alias("text")).select("site", _line_hash(F.col("text")).alias("line")).where("line is not null and site is not null")
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS))).alias("sites"))
    spread = stored(spread.where(F.col("sites") >= least_sites * (1 - MARGIN)), "line-spread")
    near = spread.where(F.col("sites") <= least_sites * (1 + MARGIN)).select("line")
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").count().where(F.col("count") >= least_sites)
    return spread.where(F.col("sites") > least_sites * (1 + MARGIN)).select("line").union(exact.select("line"))


def remove_boilerplate(docs: DataFrame, least_sites: int = 10, site: str = "source") -> DataFrame:
    """``(doc_id, n_lines, n_removed, kept)`` for every row; ``kept`` is the text without boilerplate.

    Blank lines stay. A null text stays null and has no lines. Ids may be missing or shared by different texts.
    """
    common = stored(boilerplate_lines(docs, least_sites, site), "boilerplate")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    places = rows.select("doc_id", "text_hash", F.explode(F.split("text", "\n")).alias("line")).select("doc_id", "text_hash", _line_hash(F.col("line")).alias("line"))
    removed = (places.join(common, "line", "left_semi").groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
               .agg(F.collect_set("line").alias("removed")))
    lines = F.split("text", "\n")
    stays = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("removed", _line_hash(line)), F.lit(False)))
    left = F.when(F.col("removed").isNull(), lines).otherwise(stays)
    return (rows.join(removed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
            .select("doc_id", "text", F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"), "removed", left.alias("left"))
            .select("doc_id", "n_lines", F.when(F.col("removed").isNull(), 0).otherwise(F.col("n_lines") - F.size("left")).cast("long").alias("n_removed"),
                    F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")).alias("kept")))
