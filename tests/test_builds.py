"""Each build publishes exactly the rows of the job it is built from."""

import re
import tempfile
from collections import Counter

import pytest

import brute
from conftest import data_root
from kgframe.plans import builds, catalog, exchange, statements


def folder():
    return f"{data_root()}/sf0.01"


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols))
                   for r in df.select(*cols).collect())


def out():
    return tempfile.mkdtemp(prefix="kgframe-build-")


def test_type_dictionary_build(spark):
    got = builds.type_dictionary_build(spark, folder(), out=out())
    dts = {n: c for d, c, n in got.collect() if d == "datatype"}
    vts = {n: c for d, c, n in got.collect() if d == "value_type"}
    assert sorted(dts) == sorted(r[0] for r in statements.distinct_datatypes(spark, folder()).collect())
    assert sorted(vts) == sorted(r[0] for r in statements.distinct_value_types(spark, folder()).collect())
    assert [dts[n] for n in sorted(dts)] == [i if i < 10 else i + 1 for i in range(1, len(dts) + 1)]
    assert [vts[n] for n in sorted(vts)] == list(range(1, len(vts) + 1))


def test_property_catalogue_build(spark):
    got = builds.property_catalogue_build(spark, folder(), out=out())
    index = {p: i for p, i in catalog.property_index(spark, folder()).collect()}
    expected = Counter((index.get(i), i, n, d) for i, n, d in brute.property_info(folder()))
    assert bag(got, ["index", "id", "name", "description"]) == expected


def test_serving_tables_load_counts(spark):
    summary = {r["table"]: r for r in exchange.serving_tables_load(spark, folder(), out=out()).collect()}
    assert summary["item_info"]["rows"] == exchange.item_info_load(spark, folder()).count()
    assert summary["alias_index"]["rows"] == exchange.alias_load(spark, folder()).count()
    assert summary["item_bitmap"]["rows"] == exchange.bitmap_load(spark, folder()).count()
    assert summary["item_statements"]["rows"] == exchange.statement_load(spark, folder()).count()
    assert summary["entity_text"]["rows"] == exchange.delimited_scan(spark, folder()).count()
    dropped = sum(1 for i in range(1, 11) for r in brute.csv_records_of(folder(), f"statements_{i}")
                  if not r or not re.fullmatch(r"[+-]?[0-9]+", r[0]))
    assert summary["item_statements"]["dropped"] == dropped
