"""Property-presence bitmaps: one fixed-width array of signed 64-bit words per entity.

Position ``p`` of a property sets bit ``p mod 64`` of word ``p div 64`` (bit 63 is the sign
bit). Claim keys are matched to positions with a hash join against the property index,
then one aggregation per entity row ORs the bits of each word. The index is a dictionary
with one row per property; it is broadcast only after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.operators.catalog import NAMED_ITEMS_SQL
from kgframe.sources.dump import ACCEPTED_PROPERTY_ROWS_SQL
from kgframe.sources.sinks import INDEX_TEXT_SQL


def _bitmap_sql(rows: str, key: str, base: int) -> str:
    """Reference SQL (DuckDB): one bitmap per row of ``rows`` (columns row_key, out_key, json),
    positions index - base, words just enough for the largest position. Bit 63 is written
    as the sign bit (DuckDB refuses to shift a one into it)."""
    bit = ("CASE WHEN p % 64 = 63 THEN CAST(-9223372036854775808 AS BIGINT) "
           "ELSE CAST(1 AS BIGINT) << CAST(p % 64 AS BIGINT) END")
    return f"""
WITH ix AS (SELECT pid, index - {base} AS p FROM ({INDEX_TEXT_SQL}) i),
w AS (SELECT max(p) // 64 + 1 AS words FROM ix),
r AS ({rows}),
bits AS (
  SELECT r.row_key, ix.p // 64 AS word, bit_or({bit}) AS b
  FROM r, unnest(json_keys(r.json, '$.claims')) AS t(k) JOIN ix ON ix.pid = k
  GROUP BY r.row_key, ix.p // 64),
per_row AS (SELECT row_key, map_from_entries(list({{'key': word, 'value': b}})) AS m FROM bits GROUP BY row_key)
SELECT r.out_key AS {key},
       list_transform(range(w.words), lambda i: coalesce(element_at(pr.m, i)[1], CAST(0 AS BIGINT))) AS words
FROM r CROSS JOIN w LEFT JOIN per_row pr ON pr.row_key = r.row_key
"""


ITEM_BITMAP_SQL = _bitmap_sql(f"SELECT line_no AS row_key, num_id AS out_key, json FROM ({NAMED_ITEMS_SQL}) n",
                              "id", 0)
PROPERTY_BITMAP_SQL = _bitmap_sql(
    "SELECT row_number() OVER () AS row_key, "
    "regexp_replace(pid, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS out_key, json "
    f"FROM ({ACCEPTED_PROPERTY_ROWS_SQL}) p", "pid", 1)


class BitmapLayoutError(ValueError):
    """An index position does not fit the bitmap's words."""


def positions(index: DataFrame, base: int = 0) -> DataFrame:
    """(pid, position) with position = index - base."""
    return index.select("pid", (F.col("index") - base).cast("int").alias("position"))


def layout_words(pos: DataFrame, words: int | None = None) -> int:
    """The word count: given, or just enough for the largest position. Raises when a
    position falls outside 0 .. 64 * words - 1."""
    r = pos.agg(F.min("position").alias("lo"), F.max("position").alias("hi")).first()
    lo, hi = r["lo"], r["hi"]
    if words is None:
        words = (hi // 64 + 1) if hi is not None and hi >= 0 else 1
    if lo is not None and (lo < 0 or hi > 64 * words - 1):
        raise BitmapLayoutError(f"positions {lo}..{hi} do not fit {words} words")
    return words


def split_fitting(pos: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """Index entries that fit ``words`` words, and those that do not."""
    fits = (F.col("position") >= 0) & (F.col("position") <= 64 * words - 1)
    return pos.where(fits), pos.where(~fits)


def build_bitmaps(rows: DataFrame, key_cols: list[str], pos: DataFrame, words: int) -> DataFrame:
    """One bitmap per row of ``rows`` (identified by ``key_cols``, which must be unique per
    row) from the keys of its ``claims`` map. Rows without claims get all-zero words."""
    keys = rows.select(*key_cols, F.explode_outer(F.map_keys("claims")).alias("__key"))
    hits = keys.join(pos.withColumnRenamed("pid", "__key"), "__key", "left")
    word = F.floor(F.col("position") / 64).cast("int")
    bit = F.expr("shiftleft(CAST(1 AS BIGINT), CAST(position % 64 AS INT))")
    aggs = [F.coalesce(F.bit_or(F.when(word == w, bit)), F.lit(0).cast("bigint")).alias(f"w{w}")
            for w in range(words)]
    per_row = hits.groupBy(*key_cols).agg(*aggs)
    return per_row.select(*key_cols, F.array(*[F.col(f"w{w}") for w in range(words)]).alias("words"))


def decode_bitmap(bitmaps: DataFrame, *keep: str) -> DataFrame:
    """One row per set bit: ``keep`` columns and position = 64 * word + bit."""
    w = bitmaps.select(*keep, F.posexplode("words").alias("word_no", "word")).where(F.col("word") != 0)
    bits = w.select(*keep, "word_no", "word", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
    return (bits.where(F.expr("bit_get(word, bit)") == 1)
            .select(*keep, (F.col("word_no") * 64 + F.col("bit")).cast("int").alias("position")))
