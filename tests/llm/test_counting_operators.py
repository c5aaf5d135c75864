"""Clusters, license notices and the divergence of sources against brute-force versions of their definitions."""

import hashlib
import math
import os
import random
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
import corpus

from kgframe.llm import clustering, divergence, licenses


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def clusters(rows, components, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    place = lambda row: (row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(kept, key=place)[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[j]) for x in zip(*members[j])] if members[j] else c for j, c in enumerate(centroids)]
    placed = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = Counter()
    for _, j, distance in placed:
        inertia[j] += distance
    return sorted(((i, j, d, inertia[j], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for i, j, d in placed), key=repr)


@pytest.mark.parametrize("n", [150, 3, 0])
def test_clusters(spark, n):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1, 1]) * rng.random() for _ in range(5)]) for i in range(n)]
    if n == 150:
        rows += [rows[3], rows[3], (None, rows[4][1]), (200, [0.5] * 5), (201, [0.5] * 5), (202, [0.5] * 4), (203, []), (204, None), (205, [0.1, None, 0.1, 0.1, 0.1]),
                 (206, [math.nan] * 5), (207, [0.1] * 4 + [math.inf]), (208, [0.1] * 4 + [-math.inf]), (209, [0.1] * 6)]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows], "vec_id long, embedding array<double>, cluster int, v string").repartition(3)
    found = clustering.cluster_vectors(table, components=5, clusters=7, rounds=3)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == clusters(rows, 5, 7, 3)


def test_licenses(spark):
    notice = licenses.NOTICES["mit"][0]
    mit, apache, cc = licenses.PHRASES
    texts = {
        1: None, 2: "", 3: "cc by", 4: "CC BY-NC 4.0", 5: f"x {mit} y {mit}, {apache}", 6: "cc cc by by nc", 7: f"a b c {notice} d",
        8: notice.replace("free of charge", "free of any charge at all").replace("merge, ", ""), 9: " ".join(notice.split()[:20]),
        10: "under the mit license", 11: "Under__the\nMIT-license!", 12: "cc by nc " * 3000 + "end", 13: "Licensed under the GNU General Public License, version 3.",
        14: "licensed under the gnu lesser general public license", 15: " ".join(random.Random(4).sample(notice.split(), len(notice.split()))),
        16: "Creative Commons Attribution-ShareAlike 4.0 International License",
    }
    data = [(i, text, "en", "s", "k", 1, 1) for i, text in texts.items()]
    odd = [(None, texts[4], "", "", "", 1, 1), (None, texts[7], "", "", "", 1, 1), data[4], data[4], (7, "other text", "", "", "", 1, 1)]
    rows = licenses.scan_licenses(corpus.table(spark, data + odd)).collect()
    assert len(rows) == len(data + odd)
    found = defaultdict(list)
    for row in rows:
        found[row.doc_id].append(row)
    for doc_id, text, *_ in data + odd:
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        expected = (len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None, ",".join(sorted({label for _, label in places})))
        assert expected in [tuple(r)[1:6] for r in found[doc_id]]
    labels = {i: found[i][0].labels for i in texts if i != 7}
    assert sorted(r.labels for r in found[7]) == ["", "mit"]
    assert labels == {1: "", 2: "", 3: "", 4: "cc-by-nc", 5: "apache-2,mit", 6: "", 8: "mit", 9: "", 10: "", 11: "mit", 12: "cc-by-nc", 13: "gpl", 14: "lgpl", 15: "", 16: "cc-by-sa"}
    assert found[4][0].score == 1 and 0.75 <= found[8][0].score < 1 and found[9][0].score == 0


def audit(rows, least_docs, top):
    docs, counts, sources = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [lower(t) for t in terms]
        sources.add((lang or "", source or ""))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang in {lang for lang, _ in sources}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def share(of):
            total = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 2) // (total + 2 * len(kept)) for t in kept}
        p = {s: share(counts[lang, s]) for of_lang, s in sources if of_lang == lang}
        q = share(sum((counts[lang, s] for s in p), Counter()))
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s in p:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode(), "pair") for o in p if o != s]
            terms = [(-far(p[s][t], q[t]), t.encode(), "term") for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for ranked in (sorted(pairs), sorted(terms)[:top]):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item, part) in enumerate(ranked)}
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_source_divergence(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(divergence, "PIECE", 500)
        monkeypatch.setattr(divergence, "BUCKET_ROWS", 20)
        monkeypatch.setattr(divergence, "CELLS", 30)
    rng = random.Random(9)
    lengths = ["ab", "Abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "é" * 8, "é" * 9, "x" * 33, "x" * 34, "漢字", "Ü"]
    data = [(i, " ".join(rng.choices(lengths, k=12)) + "1" + corpus.words(rng, 40, "abC"), rng.choice(["en", None, ""]), rng.choice(["a", "b", "c", None, "ß"]), "", 1, 1) for i in range(120)]
    data += [*corpus.rows(), (500, "only", "xx", "one", "", 1, 1), (501, None, "xx", "two", "", 1, 1), (502, "z" * 70_000, "en", "a", "", 1, 1), (503, "!", "en", "silent", "", 1, 1)]
    found = divergence.source_divergence(corpus.table(spark, data), least_docs=10, top_terms=10)
    assert sorted(map(tuple, found.collect())) == audit([r[1:4] for r in data], 10, 10)


def test_source_divergence_of_nothing(spark):
    assert divergence.source_divergence(corpus.table(spark, [])).count() == 0


def test_terms_sort_like_their_bytes():
    words = [b"", b"a", b"ab", b"b", "é".encode(), b"abcdefgh"]
    data = np.frombuffer(b"".join(w.ljust(16, b" ") for w in words), dtype=np.uint8)
    packed = divergence._packed(data, np.arange(1, len(words)) * 16, np.array([len(w) for w in words[1:]]))
    assert [words[1:][i] for i in divergence._radix_order([packed])] == sorted(words[1:])
