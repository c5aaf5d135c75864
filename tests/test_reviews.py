"""Jobs whose rows people review: set-aside records, shared identifiers and changed properties."""

import csv
import json
import re
from collections import Counter, defaultdict

import pytest

from conftest import folders
from kgframe.plans import exchange, facts
from kgframe.sources.inputs import Inputs

FOLDERS = folders()[1:]
LOADED = {"item_info": exchange.item_info_load, "item_bitmap": exchange.bitmap_load, "alias_index": exchange.alias_load}
INTEGER = re.compile("[+-]?[0-9]+")


def test_records_set_aside(spark, tmp_path):
    """Every kind of broken record, made up for the test."""
    words = ",".join(["0"] * 27)
    files = {
        ("item_info", "a"): ['1,Q1,"a ""b""\n\nc",d', "1,Q1,x", "x,Q1,a,b", "", "2,q2,a,b", '3,Q3,a"b"c,d', "2,Q2,a,b"],
        ("item_info", "b"): ['4,Q4,"open', "", "5,Q5,a,b"],
        ("item_bitmap", "a"): [f"1,{words}", f"x,{words}", words],
        ("alias_index", "a"): ["a,1&&&&2", "a,1&&&&x", "a,1&&&&", "a"],
        ("statements_3", "a"): ["1,2,0,1,1,a,b", "QID,2,0,1,1,a,b", "1.5", ",", "1,2,0,300,1,a,b", '7,a"b"c', "1,2", "1,2"],
        ("item_text", "a"): ["Q1&&&&a&&&&", "Q1&&&&a", "", "Q1&&&&a****b"],
        ("property_text", "a"): ["P1&&&&a****b", "P1****a****b****c"],
    }
    lines, good = [], {("item_info", "a", 0), ("item_info", "a", 8), ("item_bitmap", "a", 0), ("alias_index", "a", 0), ("statements_3", "a", 0), ("item_text", "a", 0), ("property_text", "a", 0)}
    expected = []
    for (folder, file), records in files.items():
        at = 0
        for record in records:
            parts = record.split("\n")
            lines += [(folder, file, at + i, part) for i, part in enumerate(parts)]
            empty = record == "" and not folder.endswith("text") and file != "b"
            if (folder, file, at) not in good and not empty:
                expected.append((folder, file, at, record, folder == "statements_3" and not INTEGER.fullmatch(record.split(",")[0])))
            at += len(parts)
    spark.createDataFrame(lines, "folder string, file_name string, line_no long, line string").write.parquet(f"{tmp_path}/text_exports.parquet")
    found = exchange.load_rejects(spark, str(tmp_path)).collect()
    assert Counter(tuple(r)[:5] for r in found) == Counter(expected)
    assert all(r.reason for r in found)
    summary = {r.table: (r.rows, r.rejected, r.dropped) for r in exchange.serving_tables_load(spark, str(tmp_path)).collect()}
    assert summary["item_info"] == (2, 7, 0) and summary["item_statements"] == (1, 4, 3)


@pytest.mark.parametrize("folder", FOLDERS)
def test_loaded_and_rejected_records_are_all_records(spark, folder):
    files = defaultdict(list)
    for r in Inputs(spark, folder).text_exports.orderBy("folder", "file_name", "line_no").collect():
        files[r.folder, r.file_name].append(r.line)
    records, rejected = Counter(), Counter(r.folder for r in exchange.load_rejects(spark, folder).collect())
    for (name, _), text in files.items():
        records[name] += len(text) if name.endswith("_text") else sum(1 for row in csv.reader(line + "\n" for line in text) if row)
    for name, load in LOADED.items():
        assert load(spark, folder).count() + rejected[name] == records[name]
    loaded = Counter(f"statements_{r.shard + 1}" for r in exchange.statement_load(spark, folder).collect()) + Counter(r.folder for r in exchange.delimited_scan(spark, folder).collect())
    for name in set(records) - set(LOADED):
        assert loaded[name] + rejected[name] == records[name]


@pytest.mark.parametrize("folder", FOLDERS)
def test_shared_identifiers(spark, folder):
    claims = defaultdict(set)
    for r in facts.best_statements(spark, folder).collect():
        if re.fullmatch("Q[0-9]+", r.entity_id) and r.datatype == "external-id" and r.snaktype == "value" and r.value_type == "string" and r.raw_value and isinstance(text := json.loads(r.raw_value), str):
            claims[r.property_id, text].add(int(r.entity_id[1:]))
    expected = Counter((*key, qid, len(items)) for key, items in claims.items() if len(items) > 1 for qid in items)
    assert Counter(map(tuple, facts.shared_identifiers(spark, folder).collect())) == expected
