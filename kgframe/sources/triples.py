"""N-Triples text files, and their reader: every triple comes back exactly as it was.

A triple is a row ``subject, predicate, object, kind, language``. Kind is ``iri`` or ``literal``;
language is ``''`` where a literal has none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRIPLE_LINE = r'(?s)^<([^>]*)> <([^>]*)> (?:<([^>]*)>|"(.*)"(?:@([A-Za-z0-9-]+)|\^\^<([^>]*)>)?) \.\z'
LANGUAGE_TAG = r"^[A-Za-z]+(-[A-Za-z0-9]+)*\z"
#: Datatype of texts whose language is no valid tag: this, then the language.
OTHER_LANGUAGE = "https://www.w3.org/ns/i18n#"
# Characters that an IRI must not hold as they are; the backslash starts their escapes.
NOT_IN_IRI = ["\\", *map(chr, range(0x21)), *'<>"{}|^`']
LITERAL_ESCAPES = {'"': '\\"', "\n": "\\n", "\r": "\\r"}


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def _iri(text: Column) -> Column:
    escaped = _replaced(text, [(c, f"\\u{ord(c):04X}") for c in NOT_IN_IRI])
    return F.concat(F.lit("<"), F.when(text.rlike(r'[\x00-\x20<>"{}|^`\\]'), escaped).otherwise(text), F.lit(">"))


def _read_iri(text: Column) -> Column:
    plain = _replaced(text, [(f"\\u{ord(c):04X}", c) for c in reversed(NOT_IN_IRI)])
    return F.when(text.contains("\\"), plain).otherwise(text)


def _read_literal(text: Column) -> Column:
    """Two backslashes stand for one; between such pairs, every backslash starts another escape."""
    parts = F.transform(F.split(text, r"\\\\", -1), lambda part: _replaced(part, [(e, c) for c, e in LITERAL_ESCAPES.items()]))
    return F.when(text.contains("\\"), F.array_join(parts, "\\")).otherwise(text)


def triple_lines(triples: DataFrame) -> DataFrame:
    """One line of N-Triples per row."""
    language = F.col("language")
    suffix = (F.when(language == "", "").when(language.rlike(LANGUAGE_TAG), F.concat(F.lit("@"), language))
              .otherwise(F.concat(F.lit("^^"), _iri(F.concat(F.lit(OTHER_LANGUAGE), language)))))
    text = F.concat(F.lit('"'), _replaced(F.col("object"), [("\\", "\\\\"), *LITERAL_ESCAPES.items()]), F.lit('"'), suffix)
    thing = F.when(F.col("kind") == "iri", _iri(F.col("object"))).otherwise(text)
    return triples.select(F.concat_ws(" ", _iri(F.col("subject")), _iri(F.col("predicate")), thing, F.lit(".")).alias("value"))


def write_triples(triples: DataFrame, path: str) -> None:
    """Write a folder of N-Triples files, replacing an earlier one."""
    triple_lines(triples).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_triples(spark: SparkSession, path: str) -> DataFrame:
    """The triples of a folder that :func:`write_triples` wrote."""
    lines = spark.read.option("lineSep", "\n").text(path)
    part = [F.regexp_extract("value", TRIPLE_LINE, i) for i in range(7)]
    is_iri = F.regexp_extract("value", r"^<[^>]*> <[^>]*> (.)", 1) == "<"
    other = F.substring(_read_iri(part[6]), len(OTHER_LANGUAGE) + 1, 1 << 30)
    return lines.select(_read_iri(part[1]).alias("subject"), _read_iri(part[2]).alias("predicate"),
                        F.when(is_iri, _read_iri(part[3])).otherwise(_read_literal(part[4])).alias("object"),
                        F.when(is_iri, "iri").otherwise("literal").alias("kind"),
                        F.when(part[6] != "", other).otherwise(part[5]).alias("language"))
