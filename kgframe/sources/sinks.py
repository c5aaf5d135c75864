"""Writers for the exchange formats, each with the matching reader so outputs round-trip.

- CSV folders: headerless, every field quoted with doubled quotes inside, nulls written as
  ``\\N``; read back with the same options (multi-line records, no white-space trimming).
- Delimited text: fields joined by ``&&&&``, a null field written empty.
- Bracketed index text: ``[<index>,P<n>]`` per property.
- Plain text folders of JSON lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe import schema as S

CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

INDEX_LINE = "^\\[([0-9]+),(P[0-9]+)\\]\\z"

# Reference SQL (DuckDB, over a view ``property_index_lines``) for the parsed index lines.
INDEX_TEXT_SQL = """
SELECT index, pid FROM (
  SELECT TRY_CAST(regexp_extract(line, '^\\[([0-9]+),(P[0-9]+)\\]$', 1) AS INTEGER) AS index,
         regexp_extract(line, '^\\[([0-9]+),(P[0-9]+)\\]$', 2) AS pid
  FROM property_index_lines WHERE regexp_full_match(line, '\\[[0-9]+,P[0-9]+\\]')
) p WHERE index IS NOT NULL
"""


def _map_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    return df.select(*[F.regexp_replace(F.col(c), pattern, replacement).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headerless CSV folder, replacing an earlier one.

    A text that is the null marker, or the marker after more backslashes, gets one backslash more."""
    df = _map_text(df, r"^(\\+N)\z", r"\\$1")
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema."""
    return _map_text(spark.read.options(**CSV_OPTIONS).schema(schema).csv(path), r"^\\(\\+N)\z", "$1")


def delimited_lines(df: DataFrame, cols: list[str], sep: str = S.LIST_SEPARATOR) -> DataFrame:
    """One text line per row: the fields joined by ``sep``, nulls written as empty fields and
    line breaks inside a field as spaces."""
    return df.select(F.concat_ws(sep, *[F.coalesce(F.regexp_replace(F.col(c).cast("string"), "[\r\n]+", " "), F.lit("")) for c in cols]).alias("value"))


def write_text(df: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as a text folder, replacing an earlier one."""
    df.write.mode("overwrite").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def parse_index_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bracketed index lines ``[<index>,P<n>]`` as (index, pid), and the lines that are not."""
    ok = F.col("line").rlike(INDEX_LINE)
    idx = F.regexp_extract("line", INDEX_LINE, 1).try_cast("int")
    flagged = lines.select("line", ok.alias("__ok"), idx.alias("index"),
                           F.regexp_extract("line", INDEX_LINE, 2).alias("pid"))
    good = flagged.where(F.col("__ok") & F.col("index").isNotNull()).select("index", "pid")
    bad = flagged.where(~(F.col("__ok") & F.col("index").isNotNull())).select("line")
    return good, bad


def index_lines(index: DataFrame) -> DataFrame:
    """The bracketed text form of (index, pid) rows."""
    return index.select(F.concat(F.lit("["), F.col("index").cast("string"), F.lit(","), F.col("pid"),
                                 F.lit("]")).alias("value"))
