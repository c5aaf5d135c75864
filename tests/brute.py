"""Brute-force versions of the jobs in plain Python, for comparison in tests.

These read the input tables with pandas and follow each job's definition literally, row by
row, without Spark. They are slow and only meant for small test tables.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pandas as pd

CTRL = "".join(chr(c) for c in range(0x21))
ITEM_DT = {"globe-coordinate": 1, "quantity": 2, "commonsMedia": 3, "string": 4, "wikibase-item": 5,
           "url": 6, "time": 7, "monolingualtext": 8, "wikibase-property": 9}
ITEM_VT = {"quantity": 1, "string": 2, "wikibase-entityid": 3, "time": 4, "monolingualtext": 5,
           "globecoordinate": 6}
PROP_DT = {"url": 0, "wikibase-item": 1, "wikibase-property": 2, "external-id": 3, "quantity": 4,
           "commonsMedia": 5, "wikibase-form": 6, "wikibase-lexeme": 7, "wikibase-sense": 8, "math": 9,
           "time": 10, "monolingualtext": 11, "string": 12}
PROP_VT = {"string": 0, "wikibase-entityid": 1, "monolingualtext": 2, "quantity": 3, "time": 4}


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def num(idstr, prefix):
    if isinstance(idstr, str) and re.fullmatch(prefix + r"[0-9]+", idstr):
        v = int(idstr[1:])
        return v if v < 2 ** 63 else None
    return None


def norm_num(text):
    """Compare numbers by value whatever their spelling; other texts as they are."""
    if text is None:
        return None
    try:
        d = Decimal(text)
        if d.is_finite():
            return ("n", d.normalize())
    except (InvalidOperation, ValueError):
        pass
    return ("s", text)


def scan(folder):
    lines = load(folder, "dump_lines").sort_values("line_no")
    out = []
    for ln, line in zip(lines["line_no"], lines["line"]):
        s = line
        if s.endswith("\r"):
            s = s[:-1]
        if s.endswith(","):
            s = s[:-1]
        if s in ("", "[", "]"):
            continue
        out.append((int(ln), s))
    return out


def _shape_ok(v):
    return v is None or isinstance(v, dict) or v == []


def accept(text):
    """(entity dict, None) when accepted, else (None, reason)."""
    try:
        e = json.loads(text)
    except Exception:
        return None, "json"
    if not isinstance(e, dict):
        return None, "json"
    if not isinstance(e.get("id"), str) or not isinstance(e.get("type"), str):
        return None, "id/type"
    for f in ("labels", "descriptions", "aliases", "sitelinks", "claims"):
        if not _shape_ok(e.get(f)):
            return None, "shape"
    for f in ("labels", "descriptions"):
        m = e.get(f)
        if isinstance(m, dict):
            for v in m.values():
                if not isinstance(v, dict) or v.get("value") is None:
                    return None, "term"
    return e, None


def as_map(v):
    return v if isinstance(v, dict) else {}


def entities(folder):
    """[(line_no, json_text, entity)] for accepted lines, with normalised type."""
    out = []
    for ln, text in scan(folder):
        e, _ = accept(text)
        if e is not None:
            e = dict(e)
            e["type"] = e["type"].strip(CTRL).lower()
            out.append((ln, text, e))
    return out


def rejects(folder):
    return [ln for ln, text in scan(folder) if accept(text)[0] is None]


def property_rows(folder):
    """[(pid, entity)] for accepted rows of the raw property table."""
    df = load(folder, "property_items")
    out = []
    for pid, item in zip(df["pid"], df["item"]):
        if item is None:
            continue
        e, _ = accept(item)
        if e is not None:
            e = dict(e)
            e["type"] = e["type"].strip(CTRL).lower()
            out.append((pid, e))
    return out


def label(m, pref="en"):
    m = as_map(m)
    if pref in m:
        return m[pref]["value"]
    if m:
        return m[min(m.keys())]["value"]
    return None


def statements(e):
    for key, stmts in as_map(e.get("claims")).items():
        for s in stmts or []:
            if isinstance(s, dict):
                yield key, s


def statement_count(e):
    return sum(len(v) for v in as_map(e.get("claims")).values() if isinstance(v, list))


def numbered_items(folder):
    return [(ln, e, num(e["id"], "Q")) for ln, _, e in entities(folder)
            if e["type"] == "item" and num(e["id"], "Q") is not None]


def stats(folder):
    ids = [n for _, _, n in numbered_items(folder)]
    return len(ids), (min(ids) if ids else None), (max(ids) if ids else None)


def scaled(n, c, m, x):
    if x == m:
        return 0
    return int((c / (x - m)) * float(n - m))


def item_info(folder):
    c, m, x = stats(folder)
    out = []
    for _, e, n in numbered_items(folder):
        name = label(e.get("labels"))
        desc = label(e.get("descriptions"))
        out.append((scaled(n, c, m, x), e["id"], "" if name is None else name, "" if desc is None else desc))
    return out


def item_names(folder):
    """[(num_id, id, name, description)] one per numbered item row."""
    out = []
    for _, e, n in numbered_items(folder):
        name = label(e.get("labels"))
        desc = label(e.get("descriptions"))
        out.append((n, e["id"], "" if name is None else name, "" if desc is None else desc))
    return out


def member_text(v):
    """A member value as text, the way the jobs render it (numbers compared by value)."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def value_snak(s):
    ms = s.get("mainsnak") or {}
    dv = ms.get("datavalue")
    return ms, dv


def item_statements(folder):
    out = []
    for _, _, e in entities(folder):
        if e["type"] != "item":
            continue
        qid = num(e["id"], "Q")
        for key, s in statements(e):
            ms, dv = value_snak(s)
            if ms.get("snaktype") != "value" or ms.get("datatype") is None or not isinstance(dv, dict) \
                    or dv.get("value") is None:
                continue
            v = dv["value"]
            if isinstance(v, dict):
                items = sorted((k, member_text(val)) for k, val in v.items() if val is not None)
                names = "&&&&".join(k for k, _ in items)
                values = tuple(norm_num(t) for _, t in items)
            else:
                names, values = "value", (norm_num(member_text(v)),)
            out.append((qid, num(key, "P"), 0, ITEM_DT.get(ms.get("datatype"), 10), ITEM_VT.get(dv.get("type")),
                        names, values))
    return out


def property_statements(folder):
    out = []
    for pid, e in property_rows(folder):
        for key, s in statements(e):
            ms, dv = value_snak(s)
            st = ms.get("snaktype")
            snak = 0 if st == "value" else 2 if st == "somevalue" else 1
            dt = ms.get("datatype")
            if dt is not None and dt not in PROP_DT:
                continue
            vt = dv.get("type") if isinstance(dv, dict) else None
            vcode = PROP_VT.get(vt)
            v = dv.get("value") if isinstance(dv, dict) else None
            pair = ("", "")
            if vcode is not None and v is not None:
                if vt == "string":
                    pair = (member_text(v), "")
                elif vt == "wikibase-entityid":
                    pair = (v.get("entity-type"), member_text(v.get("numeric-id", v.get("id"))))
                elif vt == "monolingualtext":
                    pair = (v.get("language"), v.get("text"))
                else:
                    items = sorted((k, member_text(val)) for k, val in v.items() if val is not None)
                    pair = (",".join(k for k, _ in items), ",".join(t for _, t in items))
            claim = 0 if s.get("type") == "statement" else 1
            out.append((s.get("id"), num(e["id"], "P"), num(key, "P"), snak, PROP_DT.get(dt) if dt else None,
                        vcode, pair[0] or "", pair[1] or "", claim))
    return out


def property_info(folder):
    out = []
    for pid, e in property_rows(folder):
        name = label(e.get("labels"))
        d = as_map(e.get("descriptions")).get("en")
        out.append((pid.strip(CTRL), "" if name is None else name.strip(CTRL),
                    None if d is None else d["value"].strip(CTRL)))
    return out


def index_file(folder):
    out = {}
    for line in load(folder, "property_index_lines")["line"]:
        mt = re.fullmatch(r"\[([0-9]+),(P[0-9]+)\]", line)
        if mt:
            out.setdefault(mt.group(2), []).append(int(mt.group(1)))
    return out


def item_bitmap(folder, base=0):
    idx = index_file(folder)
    positions = [i - base for v in idx.values() for i in v]
    words = max(positions) // 64 + 1
    out = []
    for _, e, n in numbered_items(folder):
        w = [0] * words
        for key in as_map(e.get("claims")):
            for i in idx.get(key, []):
                p = i - base
                w[p // 64] |= 1 << (p % 64)
        out.append((n, tuple(x - (1 << 64) if x >= 1 << 63 else x for x in w)))
    return out


def unique_requests(folder, *kinds):
    df = load(folder, "lookup_requests")
    df = df[df["kind"].isin(kinds)].drop_duplicates("request_id")
    return list(zip(df["request_id"], df["subject"], df["relation"]))


def digits(s):
    if s is None:
        return None
    t = s.strip(CTRL)
    return int(t) if re.fullmatch(r"[0-9]+", t) else None


def key(s):
    return None if s is None or s == "" else s.lower()


def entities_by_name(folder):
    names = item_names(folder)
    by = defaultdict(list)
    for _, i, name, desc in names:
        by[name.lower()].append((i, name, desc))
    out = []
    for rid, subj, _ in unique_requests(folder, "name"):
        k = key(subj)
        if k is None:
            continue
        for i, name, desc in by.get(k, []):
            out.append((rid, i, name, desc))
    return out


def coded_with_members(folder):
    """[(qid, pid, datatype_code, value_type_code, members dict or scalar, values tuple)]"""
    out = []
    for _, _, e in entities(folder):
        if e["type"] != "item":
            continue
        qid = num(e["id"], "Q")
        for k, s in statements(e):
            ms, dv = value_snak(s)
            if ms.get("snaktype") != "value" or ms.get("datatype") is None or not isinstance(dv, dict) \
                    or dv.get("value") is None:
                continue
            out.append((qid, num(k, "P"), ITEM_DT.get(ms["datatype"], 10), ITEM_VT.get(dv.get("type")), dv["value"]))
    return out


def entity_classes(folder):
    items = defaultdict(list)
    for n, i, name, desc in item_names(folder):
        items[i].append((name, desc))
    props = defaultdict(list)
    for i, name, desc in property_info(folder):
        props[i].append((name, desc))
    st = defaultdict(list)
    for qid, pid, _, _, v in coded_with_members(folder):
        if pid in (31, 279) and isinstance(v, dict) and "entity-type" in v and "numeric-id" in v:
            st[qid].append((pid, v["entity-type"], v["numeric-id"]))
    out = []
    for rid, subj, _ in unique_requests(folder, "classes"):
        q = digits(subj)
        if q is None:
            continue
        for pid, kind, n in st.get(q, []):
            if kind == "item":
                t, cat = f"Q{member_text(n)}", items
            elif kind == "property":
                t, cat = f"P{member_text(n)}", props
            else:
                continue
            for name, desc in cat.get(t, []):
                out.append((rid, f"P{pid}", t, name, desc))
    return out


def related_entities(folder):
    names = defaultdict(list)
    for n, i, name, desc in item_names(folder):
        names[n].append((name, desc))
    st = defaultdict(list)
    for qid, pid, dc, vc, v in coded_with_members(folder):
        if dc == 5 and vc == 3 and isinstance(v, dict) and v.get("numeric-id") is not None:
            st[qid].append((pid, int(v["numeric-id"])))
    out = []
    for rid, subj, _ in unique_requests(folder, "related"):
        q = digits(subj)
        if q is None:
            continue
        for pid, t in st.get(q, []):
            for name, desc in names.get(t, []):
                out.append((rid, pid, t, name, desc))
    return out


def render(dc, v, target_names):
    def m(k):
        return member_text(v.get(k)) if isinstance(v, dict) else None
    if isinstance(v, dict):
        items = sorted((k, member_text(val)) for k, val in v.items() if val is not None)
        values = "&&&&".join(t for _, t in items)
    else:
        values = member_text(v)
    if dc == 1:
        return [f"latitude:{m('latitude') or ''} longtitude:{m('longitude') or ''}"]
    if dc == 2:
        parts = [f"amount:{m('amount')}"]
        if m("upperBound") is not None:
            parts.append(f"upperBound:{m('upperBound')}")
        if m("lowerBound") is not None:
            parts.append(f"lowerBound:{m('lowerBound')}")
        return [" ".join(parts)]
    if dc == 4:
        return [values]
    if dc == 5:
        t = v.get("numeric-id") if isinstance(v, dict) else None
        return list(target_names.get(int(t), [])) if t is not None else []
    if dc == 7:
        return [f"time: {m('time') or ''}"]
    return ["Unknow type: " + (values or "")]


def questions(folder):
    """(answers rows, status rows) of the question requests."""
    names = item_names(folder)
    subj = defaultdict(list)
    tnames = defaultdict(list)
    for n, _, name, _ in names:
        if name != "":
            subj[name.lower()].append(n)
        tnames[n].append(name)
    rel = defaultdict(list)
    for i, name, _ in property_info(folder):
        if name != "":
            rel[name.lower()].append(num(i, "P"))
    st = defaultdict(list)
    for qid, pid, dc, vc, v in coded_with_members(folder):
        st[(qid, pid)].append((dc, v))
    answers, status = [], []
    for rid, s, r in unique_requests(folder, "question"):
        sk, rk = key(s), key(r)
        subjects = subj.get(sk, []) if sk else []
        relations = rel.get(rk, []) if rk else []
        n = 0
        for q in subjects:
            for p in relations:
                for dc, v in st.get((q, p), []):
                    for a in render(dc, v, tnames):
                        answers.append((rid, q, p, a))
                        n += 1
        code = 0 if not subjects else 1 if not relations else 2 if n == 0 else None
        status.append((rid, n, code))
    return answers, status


def class_closure(folder):
    ents = [e for _, _, e in entities(folder) if e["type"] == "item"]
    exists = {num(e["id"], "Q") for e in ents} - {None}
    p31, p279 = defaultdict(set), defaultdict(set)
    for e in ents:
        q = num(e["id"], "Q")
        if q is None:
            continue
        for k, s in statements(e):
            if k not in ("P31", "P279"):
                continue
            ms, dv = value_snak(s)
            if ms.get("snaktype") != "value" or not isinstance(dv, dict) or dv.get("type") != "wikibase-entityid":
                continue
            v = dv.get("value")
            if not isinstance(v, dict) or v.get("entity-type") != "item":
                continue
            t = v.get("numeric-id")
            t = int(t) if t is not None else num(v.get("id"), "Q")
            if t is None or t not in exists:
                continue
            (p31 if k == "P31" else p279)[q].add(t)
    out = {}
    for q, classes in p31.items():
        dist = {c: 1 for c in classes}
        frontier = list(classes)
        d = 1
        while frontier:
            d += 1
            nxt = []
            for c in frontier:
                for a in p279.get(c, ()):
                    if a not in dist:
                        dist[a] = d
                        nxt.append(a)
            frontier = nxt
        for c, dd in dist.items():
            out[(q, c)] = dd
    return [(q, c, d) for (q, c), d in out.items()]


def csv_records_of(folder, name):
    """Records of one export folder parsed with Python's csv module, file by file."""
    df = load(folder, "text_exports")
    df = df[df["folder"] == name].sort_values("line_no")
    out = []
    for fname, g in df.groupby("file_name"):
        text = "\n".join(g["line"])
        for rec in csv.reader(io.StringIO(text, newline=""), strict=True):
            out.append(rec)
    return out
