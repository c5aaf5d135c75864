"""Exports that must read back unchanged, restartable jobs, and laws of the sharded build."""

import os
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_root
from kgframe.operators import bitmaps as B
from kgframe.plans import builds, catalog, exchange
from kgframe.sources import sinks


def folder():
    return f"{data_root()}/sf0.01"


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_csv_export_round_trip(spark):
    out = tempfile.mkdtemp(prefix="kgframe-csv-") + "/item_info"
    back = exchange.csv_export(spark, folder(), out=out)
    assert bag(back) == bag(catalog.item_info(spark, folder()))
    n = back.count()
    again = exchange.csv_export(spark, folder(), out=out)
    assert again.count() == n
    with open([os.path.join(out, f) for f in os.listdir(out) if f.startswith("part-")][0]) as fh:
        first = fh.readline()
    assert first.startswith('"') and not first.lower().startswith('"index"')


def test_csv_round_trip_of_awkward_text(spark):
    # Invented rows that stress quoting: commas, quotes, newlines, padding, empty and null.
    rows = [(1, "Q1", 'a,b "c"', " pad "), (2, "Q2", "line\nbreak", ""), (3, "Q3", None, "é\U0001F600")]
    df = spark.createDataFrame(rows, exchange.ITEM_INFO_SCHEMA)
    out = tempfile.mkdtemp(prefix="kgframe-csv-") + "/t"
    sinks.write_csv(df, out)
    assert bag(sinks.read_csv(spark, out, exchange.ITEM_INFO_SCHEMA)) == bag(df)


def test_delimited_export(spark):
    lines = [r["line"] for r in exchange.delimited_export(spark, folder()).collect()]
    expected = ["&&&&".join("" if v is None else v for v in (r["id"], r["name"], r["description"]))
                for r in catalog.property_info_text(spark, folder()).collect()]
    expected = [piece for text in expected for piece in text.split("\n")]
    assert Counter(lines) == Counter(expected)


def test_index_text_round_trip(spark):
    back = exchange.index_text_roundtrip(spark, folder())
    good = [line for line in brute.load(folder(), "property_index_lines")["line"]
            if re.fullmatch(r"\[[0-9]+,P[0-9]+\]", line)]
    assert Counter(f"[{r['index']},{r['pid']}]" for r in back.collect()) == Counter(good)


def test_jdbc_publish_truncates_and_export_reads_every_row(spark):
    table = "GOLDEN_ITEM_INFO"
    first = exchange.jdbc_publish(spark, folder(), table=table)
    second = exchange.jdbc_publish(spark, folder(), table=table)
    expected = bag(catalog.item_info(spark, folder()))
    assert bag(first) == expected and bag(second) == expected
    out = tempfile.mkdtemp(prefix="kgframe-jdbc-") + "/csv"
    assert bag(exchange.jdbc_export(spark, folder(), table=table, out=out, partitions=3)) == expected


def test_statement_shards_laws(spark):
    out = tempfile.mkdtemp(prefix="kgframe-shards-")
    st = builds.statement_shard_build(spark, folder(), out=out, shards=10)
    rows = st.select("qid", "shard").collect()
    by_item = {}
    for q, s in rows:
        by_item.setdefault(q, set()).add(s)
    assert all(len(s) == 1 for s in by_item.values())
    ordered = sorted((q, next(iter(s))) for q, s in by_item.items())
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))
    cols = ["qid", "property_id", "snak_code", "datatype_code", "value_type_code", "names", "values"]
    three = builds.statement_shard_build(spark, folder(), out=tempfile.mkdtemp(prefix="kgframe-shards-"), shards=3)
    assert bag(st, cols) == bag(three, cols)
    assert os.path.isdir(out + "/shard_stats") and os.path.isdir(out + "/rejects")


def test_bitmap_positions_63_and_64(spark):
    # Invented index and claim keys placed on the word boundaries.
    index = spark.createDataFrame([("P1", 0), ("P2", 63), ("P3", 64), ("P4", 127)], "pid string, index int")
    rows = spark.createDataFrame(
        [(1, {"P2": [], "P3": []}), (2, {}), (3, {"P4": [], "P9": []}), (4, {"P1": [], "P2": [], "P3": [], "P4": []})],
        "id bigint, claims map<string,array<string>>")
    pos = B.positions(index)
    words = B.layout_words(pos)
    assert words == 2
    maps = dict((r["id"], r["words"]) for r in B.build_bitmaps(rows, ["id"], pos, words).collect())
    assert maps[1] == [-(1 << 63), 1] and maps[2] == [0, 0] and maps[3] == [0, -(1 << 63)]
    decoded = B.decode_bitmap(B.build_bitmaps(rows, ["id"], pos, words), "id").collect()
    assert sorted((r["id"], r["position"]) for r in decoded) == [
        (1, 63), (1, 64), (3, 127), (4, 0), (4, 63), (4, 64), (4, 127)]
    with pytest.raises(B.BitmapLayoutError):
        B.layout_words(pos, 1)


def test_item_lookups_read_only_their_shards(spark):
    out = tempfile.mkdtemp(prefix="kgframe-shards-")
    built = builds.statement_shard_build(spark, folder(), out=out)
    some = [r["qid"] for r in built.select("qid").distinct().orderBy("qid").limit(3).collect()]
    asked = spark.createDataFrame([(q,) for q in some] + [(10 ** 15,)], "qid bigint")
    got = builds.statements_of_items(spark, out, asked)
    cols = ["qid", "property_id", "snak_code", "datatype_code", "value_type_code", "names", "values", "shard"]
    assert bag(got, cols) == bag(built.where(F.col("qid").isin(some)), cols)
    got.write.format("noop").mode("overwrite").save()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[shard#\d+ IN \(", plan)
