"""Each job compared with its brute-force Python version on the small test tables."""

import re
from collections import Counter
from decimal import Decimal

import pytest

import brute
from conftest import folders
from kgframe.plans import catalog, exchange, statements

FOLDERS = folders()


def bag(rows):
    return Counter(tuple(r) for r in rows)


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


NUMBER = re.compile(r"[-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?")


def norm_text(s):
    return None if s is None else NUMBER.sub(lambda m: str(Decimal(m.group(0)).normalize()), s)


@pytest.mark.parametrize("folder", FOLDERS)
def test_item_info(spark, folder):
    assert bag(spark_rows(catalog.item_info(spark, folder))) == bag(brute.item_info(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_item_statements(spark, folder):
    got = [(q, p, s, d, v, n, tuple(brute.norm_num(x) for x in vals.split("&&&&")) if n != "value"
            else (brute.norm_num(vals),))
           for q, p, s, d, v, n, vals in spark_rows(statements.item_statements(spark, folder))]
    assert bag(got) == bag(brute.item_statements(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_property_statements(spark, folder):
    def norm(row):
        row = list(row)
        row[6] = norm_text(row[6])
        row[7] = norm_text(row[7])
        return tuple(row)
    got = [norm(r) for r in spark_rows(statements.property_statements(spark, folder))]
    assert bag(got) == bag(norm(r) for r in brute.property_statements(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_property_info(spark, folder):
    assert bag(spark_rows(catalog.property_info(spark, folder))) == bag(brute.property_info(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_item_bitmap(spark, folder):
    got = [(i, tuple(w)) for i, w in spark_rows(statements.item_bitmap(spark, folder))]
    assert bag(got) == bag(brute.item_bitmap(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_class_closure(spark, folder):
    assert bag(spark_rows(statements.class_closure(spark, folder))) == bag(brute.class_closure(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_item_info_load(spark, folder):
    expected = []
    for rec in brute.csv_records_of(folder, "item_info"):
        if len(rec) == 4 and re.fullmatch(r"[+-]?[0-9]+", rec[0]) and re.fullmatch(r"Q[0-9]+", rec[1]):
            expected.append((int(rec[0]), int(rec[1][1:]), rec[2], rec[3]))
    assert bag(spark_rows(exchange.item_info_load(spark, folder))) == bag(expected)
