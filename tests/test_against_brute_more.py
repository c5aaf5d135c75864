"""More jobs compared with literal Python versions of their definitions."""

import json
import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pytest

import brute
from conftest import folders
from kgframe.plans import catalog, exchange, statements

FOLDERS = folders()


def bag(rows):
    return Counter(tuple(r) for r in rows)


def rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def _normalise(v):
    if isinstance(v, Decimal):
        return str(v.normalize())
    if isinstance(v, dict):
        return {k: _normalise(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_normalise(x) for x in v]
    return v


def jnorm(text):
    """Parse JSON text with exact decimals so numbers compare by value."""
    if text is None:
        return None
    return json.dumps(_normalise(json.loads(text, parse_float=Decimal, parse_int=Decimal)), sort_keys=True)


def jvalue(v):
    return None if v is None else jnorm(json.dumps(v))


def dec(s):
    if s is None:
        return None
    try:
        d = Decimal(s)
    except (InvalidOperation, ValueError):
        return None
    d = d.quantize(Decimal("1e-10"))
    return d if len(d.as_tuple().digits) <= 38 else None


def entity_rows(folder, kinds=("item", "property")):
    return [(ln, e) for ln, _, e in brute.entities(folder) if e["type"] in kinds]


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_statements(spark, folder):
    expected = []
    for _, e in entity_rows(folder):
        for k, s in brute.statements(e):
            ms, dv = brute.value_snak(s)
            vt = dv.get("type") if isinstance(dv, dict) else None
            v = dv.get("value") if isinstance(dv, dict) else None
            m = v if isinstance(v, dict) else {}
            has = v is not None

            def only(kind, x):
                return x if vt == kind and has else None
            t = m.get("time") if vt == "time" else None
            tm = re.match(r"^([+-]?[0-9]+)-([0-9]+)-([0-9]+)", t) if isinstance(t, str) else None
            target = None
            if vt == "wikibase-entityid" and has:
                target = m.get("numeric-id")
                if target is None and isinstance(m.get("id"), str):
                    dm = re.search(r"[0-9]+", m["id"])
                    target = int(dm.group(0)) if dm else None
            expected.append((
                e["id"], s.get("id"), brute.num(k, "P"), s.get("rank") or "normal", ms.get("snaktype"),
                ms.get("datatype"), vt, jvalue(v),
                v if vt == "string" and isinstance(v, str) else (m.get("text") if vt == "monolingualtext" else None),
                only("monolingualtext", m.get("language")), only("wikibase-entityid", m.get("entity-type")),
                None if target is None else int(target),
                only("quantity", dec(m.get("amount"))), only("quantity", dec(m.get("upperBound"))),
                only("quantity", dec(m.get("lowerBound"))), only("quantity", m.get("unit")),
                only("time", t), int(tm.group(1)) if tm else None, int(tm.group(2)) if tm else None,
                int(tm.group(3)) if tm else None, only("time", m.get("precision")),
                only("globecoordinate", None if m.get("latitude") is None else float(m["latitude"])),
                only("globecoordinate", None if m.get("longitude") is None else float(m["longitude"])),
            ))
    got = rows(statements.typed_statements(spark, folder))
    got = [r[:7] + (jnorm(r[7]),) + r[8:] for r in got]
    assert bag(got) == bag(expected)


def snak_row(sn):
    dv = sn.get("datavalue") if isinstance(sn, dict) else None
    return (sn.get("snaktype"), sn.get("datatype"), dv.get("type") if isinstance(dv, dict) else None,
            jvalue(dv.get("value")) if isinstance(dv, dict) else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_qualifiers_and_references(spark, folder):
    quals, refs = [], []
    for _, e in entity_rows(folder):
        for _, s in brute.statements(e):
            for qp, snaks in brute.as_map(s.get("qualifiers")).items():
                for pos, sn in enumerate(snaks or []):
                    quals.append((e["id"], s.get("id"), qp, pos) + snak_row(sn))
            for rpos, ref in enumerate(s.get("references") or []):
                for rp, snaks in brute.as_map(ref.get("snaks")).items():
                    for pos, sn in enumerate(snaks or []):
                        refs.append((e["id"], s.get("id"), rpos, ref.get("hash"), rp, pos) + snak_row(sn))
    q = [r[:7] + (jnorm(r[7]),) for r in rows(statements.statement_qualifiers(spark, folder))]
    assert bag(q) == bag(quals)
    r = [x[:9] + (jnorm(x[9]),) for x in rows(statements.statement_references(spark, folder))]
    assert bag(r) == bag(refs)


@pytest.mark.parametrize("folder", FOLDERS)
def test_terms_and_sitelinks(spark, folder):
    terms, links = [], []
    for _, _, e in brute.entities(folder):
        for lang, t in brute.as_map(e.get("labels")).items():
            terms.append((e["id"], "label", lang, 0, t["value"]))
        for lang, t in brute.as_map(e.get("descriptions")).items():
            terms.append((e["id"], "description", lang, 0, t["value"]))
        for lang, lst in brute.as_map(e.get("aliases")).items():
            for pos, a in enumerate(lst):
                terms.append((e["id"], "alias", lang, pos, a.get("value")))
        for site, s in brute.as_map(e.get("sitelinks")).items():
            links.append((e["id"], site, s.get("title"), s.get("url"), tuple(s.get("badges") or [])))
    assert bag(rows(catalog.entity_terms(spark, folder))) == bag(terms)
    got = [(a, b, c, d, tuple(x)) for a, b, c, d, x in rows(catalog.entity_sitelinks(spark, folder))]
    assert bag(got) == bag(links)


@pytest.mark.parametrize("folder", FOLDERS)
def test_alias_index_and_lengths(spark, folder):
    occ = defaultdict(list)
    for _, e, n in brute.numbered_items(folder):
        for a in brute.as_map(e.get("aliases")).get("en", []) or []:
            occ[a["value"]].append(n)
    expected = [(a, tuple(sorted(ids))) for a, ids in occ.items()]
    got = [(a, tuple(ids)) for a, ids in rows(catalog.alias_index(spark, folder))]
    assert bag(got) == bag(expected)
    longest = max((len(a) for a in occ), default=None)
    assert rows(catalog.max_alias_length(spark, folder)) == [(longest,)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_profiles(spark, folder):
    items = brute.numbered_items(folder)
    names = [x[2] for x in brute.item_names(folder)]
    visible = [len(x) for x in names if x.strip(brute.CTRL) != ""]
    ids = [n for _, _, n in items]
    assert rows(catalog.item_profile(spark, folder)) == [
        (len(ids), min(ids), max(ids), max(visible) if visible else None)]
    all_items = [e for _, _, e in brute.entities(folder) if e["type"] == "item"]
    total = sum(brute.statement_count(e) for e in all_items)
    r = rows(catalog.mean_statements(spark, folder))[0]
    assert r[:3] == (len(all_items), total, total // len(all_items))
    assert abs(r[3] - total / len(all_items)) < 1e-12
    props = brute.property_rows(folder)

    def first_alias(e):
        al = brute.as_map(e.get("aliases"))
        if al.get("en"):
            return al["en"][0]["value"]
        langs = sorted(k for k, v in al.items() if v)
        return al[langs[0]][0]["value"] if langs else None
    firsts = [len(a) for a in (first_alias(e) for _, e in props) if a is not None]
    assert rows(catalog.max_first_alias_length(spark, folder)) == [(max(firsts) if firsts else None,)]
    sids = [len(s.get("id")) for _, e in props for _, s in brute.statements(e) if s.get("id") is not None]
    assert rows(catalog.max_statement_id_length(spark, folder)) == [(max(sids) if sids else None,)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_dictionaries(spark, folder):
    pairs, dts, vts = set(), set(), set()
    for _, e in entity_rows(folder, ("item",)):
        for _, s in brute.statements(e):
            ms, dv = brute.value_snak(s)
            if ms.get("snaktype") != "value" or ms.get("datatype") is None or not isinstance(dv, dict):
                continue
            if dv.get("value") is not None:
                pairs.add((ms["datatype"], dv.get("type")))
            if dv.get("type") is not None:
                dts.add(ms["datatype"])
                vts.add(dv["type"])
    enc = rows(statements.dictionary_encode(spark, folder))
    assert bag(enc) == bag((d, v, brute.ITEM_DT.get(d, 10), brute.ITEM_VT.get(v)) for d, v in pairs)
    assert sorted(rows(statements.distinct_datatypes(spark, folder))) == sorted((d,) for d in dts)
    assert sorted(rows(statements.distinct_value_types(spark, folder))) == sorted((v,) for v in vts)

    def numbered(names, reserved=()):
        out, code = [], 0
        for n in sorted(names):
            code += 1
            while code in reserved:
                code += 1
            out.append((n, code))
        return out
    # The merged dictionaries come from the numbered items only (the two id halves).
    dd = dict(rows(statements.datatype_dict(spark, folder)))
    assert sorted(dd.values()) == [c for _, c in numbered(dd.keys(), (10,))]
    vd = dict(rows(statements.value_type_dict(spark, folder)))
    assert sorted(vd.items(), key=lambda x: x[1]) == numbered(vd.keys())
    ext = rows(statements.dictionary_extend(spark, folder))
    stored = {n: c for n, c, o in ext if o == "stored"}
    assert stored == vd
    seen = set()
    for _, e in brute.property_rows(folder):
        for _, s in brute.statements(e):
            _, dv = brute.value_snak(s)
            if isinstance(dv, dict) and dv.get("type") is not None:
                seen.add(dv["type"])
    added = sorted((n, c) for n, c, o in ext if o == "added")
    top = max(vd.values(), default=0)
    assert added == [(n, top + i + 1) for i, n in enumerate(sorted(seen - set(vd)))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_property_catalogue_jobs(spark, folder):
    props = brute.property_rows(folder)
    ids = sorted({p.strip(brute.CTRL) for p, _ in props if re.fullmatch(r"P[0-9]+", p.strip(brute.CTRL))},
                 key=lambda x: int(x[1:]))
    nums = [int(i[1:]) for i in ids]
    expected = [(i, sum(1 for n in nums if n < int(i[1:]))) for i in ids]
    assert bag(rows(catalog.property_index(spark, folder))) == bag(expected)
    aliases = [(p.strip(brute.CTRL), a["value"].strip(brute.CTRL)) for p, e in props
               for a in (brute.as_map(e.get("aliases")).get("en") or [])]
    assert bag(rows(catalog.property_aliases(spark, folder))) == bag(aliases)

    def text(m):
        v = brute.label(m)
        return "null" if v is None or v.strip(brute.CTRL) == "" else v
    pit = [(e["id"], text(e.get("labels")), text(e.get("descriptions")))
           for _, e in entity_rows(folder, ("property",))]
    assert bag(rows(catalog.property_info_text(spark, folder))) == bag(pit)


@pytest.mark.parametrize("folder", FOLDERS)
def test_property_bitmap(spark, folder):
    idx = brute.index_file(folder)
    positions = [i - 1 for v in idx.values() for i in v]
    words = max(positions) // 64 + 1
    expected = []
    for pid, e in brute.property_rows(folder):
        w = [0] * words
        for k in brute.as_map(e.get("claims")):
            for i in idx.get(k, []):
                w[(i - 1) // 64] |= 1 << ((i - 1) % 64)
        expected.append((pid.strip(brute.CTRL), tuple(x - (1 << 64) if x >= 1 << 63 else x for x in w)))
    got = [(p, tuple(w)) for p, w in rows(statements.property_bitmap(spark, folder))]
    assert bag(got) == bag(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_text_export_loaders(spark, folder):
    def ints(xs):
        return all(re.fullmatch(r"[+-]?[0-9]+", x) for x in xs)
    bm = [(int(r[0]), tuple(int(x) for x in r[1:])) for r in brute.csv_records_of(folder, "item_bitmap")
          if len(r) == 28 and ints(r) and all(-2 ** 63 <= int(x) < 2 ** 63 for x in r)]
    assert bag((i, tuple(w)) for i, w in rows(exchange.bitmap_load(spark, folder))) == bag(bm)
    al = [(r[0], tuple(int(x) for x in r[1].split("&&&&"))) for r in brute.csv_records_of(folder, "alias_index")
          if len(r) == 2 and ints(r[1].split("&&&&"))]
    assert bag((a, tuple(i)) for a, i in rows(exchange.alias_load(spark, folder))) == bag(al)
    st = []
    for i in range(1, 11):
        for r in brute.csv_records_of(folder, f"statements_{i}"):
            if not r or not re.fullmatch(r"[+-]?[0-9]+", r[0]):
                continue
            if len(r) == 7 and ints(r[1:5]) and all(-128 <= int(x) <= 127 for x in r[2:5]):
                st.append((i - 1, int(r[0]), int(r[1]), int(r[2]), int(r[3]), int(r[4]), r[5], r[6]))
    assert bag(rows(exchange.statement_load(spark, folder))) == bag(st)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delimited_scan_and_profile(spark, folder):
    df = brute.load(folder, "text_exports")
    kept, all_prop = [], 0
    for f, ln, line in zip(df["folder"], df["line_no"], df["line"]):
        if f not in ("item_text", "property_text"):
            continue
        parts = re.split(r"&&&&|\*\*\*\*" if f == "property_text" else r"&&&&", line)
        all_prop += f == "property_text"
        if len(parts) == 3:
            kept.append((f, int(ln), parts[0], parts[1], parts[2]))
    assert bag(rows(exchange.delimited_scan(spark, folder))) == bag(kept)
    prop = [k for k in kept if k[0] == "property_text"]
    assert rows(exchange.property_profile(spark, folder)) == [(
        len(prop), all_prop, max((len(k[2]) for k in prop), default=None),
        max((len(k[3]) for k in prop), default=None))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_property_index_join(spark, folder):
    idx = brute.index_file(folder)
    expected = []
    for ln, _, e in brute.entities(folder):
        if e["type"] != "item":
            continue
        for k in brute.as_map(e.get("claims")):
            for i in idx.get(k, []):
                expected.append((ln, brute.num(e["id"], "Q"), k, i))
    assert bag(rows(statements.property_index_join(spark, folder))) == bag(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_entities(spark, folder):
    best, count = {}, Counter()
    for ln, _, e in brute.entities(folder):
        rev = e.get("lastrevid")
        rev = int(rev) if isinstance(rev, int) or (isinstance(rev, str) and rev.isdigit()) else -1
        count[e["id"]] += 1
        if e["id"] not in best or (rev, ln) > best[e["id"]][0]:
            best[e["id"]] = ((rev, ln), e["type"])
    expected = [(i, k[1], t, count[i]) for i, (k, t) in best.items()]
    assert bag(rows(catalog.latest_entities(spark, folder), ["id", "line_no", "type", "versions"])) == bag(expected)
