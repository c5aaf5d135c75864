"""Operators on texts against brute-force versions of their definitions."""

import hashlib
import math
import os
import random
import re
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
import corpus

from kgframe.llm import decontamination, language, lines, quality, simhash, substrings, tokens
from kgframe.session import checkpoint_root

WORD = re.compile("[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def by_id(result) -> dict:
    return {row["doc_id"]: row for row in result.collect()}


@pytest.mark.parametrize("common", [10, 2])
def test_remove_repeats(spark, monkeypatch, common):
    monkeypatch.setattr(substrings, "COMMON", common)  # with 2, nearly every anchor counts as common
    monkeypatch.setattr(substrings, "BLOCK", 1 << 7)
    found = by_id(substrings.remove_repeats(corpus.table(spark)))
    first: dict[tuple, int] = {}
    for doc_id, text in sorted({(r[0], r[1]) for r in corpus.rows()}):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i:i + 50]), doc_id) < doc_id:
                gone.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].kept) == (len(words), len(gone), kept)


def test_maximal_repeats(spark):
    found = Counter((r.doc_id, r.first_word, r.n_words) for r in substrings.maximal_repeats(corpus.table(spark), length=20).collect())
    first: dict[tuple, int] = {}
    expected = Counter()
    for doc_id, text in sorted({(r[0], r[1]) for r in corpus.rows()}):
        words = WORD.findall(text or "")
        repeated = [first.setdefault(tuple(words[i:i + 20]), doc_id) < doc_id for i in range(len(words) - 19)]
        starts = [i for i, r in enumerate(repeated) if r and not (i and repeated[i - 1])]
        for start in starts:
            n = next((n for n, r in enumerate(repeated[start:]) if not r), len(repeated) - start)
            expected[doc_id, start, n + 19] += 1
    assert found == expected and len(expected) > 20


def test_common_anchors_are_found_by_their_number(spark, monkeypatch):
    """A passage in one of forty texts is found however many texts there are."""
    monkeypatch.setattr(substrings, "SAMPLE", 10)
    monkeypatch.setattr(substrings, "LEAST_SHARE", 1.0)
    rng = random.Random(22)
    passage = corpus.words(rng, 50)
    texts = [passage if i % 40 == 0 else corpus.words(rng, 5) for i in range(40 * 26)]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "doc_id long, text binary")
    assert len(substrings._common_anchors(rows, 50)) == 1
    assert len(substrings._common_anchors(rows.where("doc_id >= 80"), 50)) == 0


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    rng = random.Random(21)
    first, second, fresh = corpus.words(rng, 60), corpus.words(rng, 90), corpus.words(rng, 55)
    texts = [(1, first), (1, second), (2, "x y " + first), (2, fresh), (2, f"{fresh} {second} z"), (2, "short"), (None, first)]
    found = substrings.remove_repeats(corpus.table(spark, [(i, t, "", "", "", 1, 1) for i, t in texts])).collect()
    kept = [(1, first), (1, second), (2, "x y"), (2, fresh), (2, f"{fresh} z"), (2, "short"), (None, first)]
    assert sorted((str(r.doc_id), r.kept) for r in found) == sorted((str(i), t) for i, t in kept)


def test_lines_of_texts_that_share_an_id(spark):
    """Forty sites have the first line, clearly more than ten."""
    common = [(i, f"menu\nown {i}", "", f"site{i % 40}", "", 1, 1) for i in range(200)]
    odd = [(7, "mine\nmenu\n\nmenu", "", "site1", "", 1, 1), (7, "mine only", "", "site1", "", 1, 1), (None, "menu\nx", "", "", "", 1, 1)]
    found = lines.remove_boilerplate(corpus.table(spark, common + odd), least_sites=10).collect()
    expected = [(i, 2, 1, f"own {i}") for i in range(200)] + [(7, 4, 2, "mine\n"), (7, 1, 0, "mine only"), (None, 2, 1, "x")]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_windows_match_only_if_their_whole_hashes_do():
    hashes = np.array([7, 7 + (1 << 40), 7 + (1 << 63), 7], dtype=np.uint64)
    one = np.ones(4, dtype=np.int64)
    found = substrings._extend([substrings._seed_rows(one, np.arange(4), 10 * one, one, hashes)])
    assert found.to_pylist() == [{"doc_id": 3, "first": 10, "count": 1}]


@pytest.mark.parametrize("block", [20_000, 3])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "KEY_BLOCK", block)
    found = by_id(simhash.near_duplicates(corpus.table(spark)))
    prints = {}
    for doc_id, text in {(r[0], r[1]) for r in corpus.rows()}:
        words = WORD.findall(lower(text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in found.items()} == {i: (prints[i], group[i]) for i in prints}


def test_dense_near_copies_stay_one_group(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) & 0xFFF for _ in range(900)}  # all within twelve bits
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.linked_fingerprints(rows).collect()
    assert len(links) < 64 * len(values)
    seen, todo = {min(values)}, [min(values)]
    near = defaultdict(set)
    for a, b in links:
        assert (a ^ b).bit_count() <= 4
        near[a].add(b), near[b].add(a)
    while todo:
        new = near[todo.pop()] - seen
        seen |= new
        todo += new
    assert seen == values


@pytest.mark.parametrize("block_words", [1_000_000, 40])
def test_find_contamination(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    texts = [r[1] for r in corpus.rows() if r[1] and len(r[1]) > 200]
    items = [(1, " ".join(texts[0].split()[5:40])), (2, texts[1].upper()), (2, "a"), (10, "zz zz"), (3, None), (4, ""), (None, "a b c"), (5, " ".join(texts[2].split()[:13]))]
    found = by_id(decontamination.find_contamination(corpus.table(spark), spark.createDataFrame(items, "item_id long, text string")))
    fold = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    for doc_id, text in {(r[0], r[1]) for r in corpus.rows()}:
        words, hit, names, longest = fold(text), set(), set(), 0
        for item, item_text in items:
            item_words = fold(item_text)
            size = min(13, len(item_words))
            for j in range(len(item_words) - size + 1 if size else 0):
                for i in range(len(words) - size + 1):
                    if words[i:i + size] == item_words[j:j + size]:
                        hit.update(range(i, i + size))
                        names.update([str(item)] if item is not None else [])
                        n = size
                        while i + n < len(words) and j + n < len(item_words) and words[i + n] == item_words[j + n]:
                            n += 1
                        longest = max(longest, n)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(found[doc_id])[1:7] == (len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words), longest)


def test_remove_boilerplate(spark):
    found = by_id(lines.remove_boilerplate(corpus.table(spark), least_sites=3))
    sites = defaultdict(set)
    for r in corpus.rows():
        for line in (r[1] or "").split("\n"):
            sites[line.strip(" \t\r\v\f")].update([r[3]] if r[3] else [])
    assert len(sites["same line here"]) == 3
    for doc_id, text in {(r[0], r[1]) for r in corpus.rows()}:
        kept = None if text is None else [x for x in text.split("\n") if not x.strip(" \t\r\v\f") or len(sites[x.strip(" \t\r\v\f")]) < 3]
        assert found[doc_id].kept == (None if text is None else "\n".join(kept))


def test_quality_measures(spark):
    docs = corpus.table(spark)
    model = quality.learn_quality(docs, docs.where("doc_id < 20"))
    found = by_id(quality.judge_quality(docs, model))
    for doc_id, text in {(r[0], r[1]) for r in corpus.rows()}:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered.update((i, i + 1, i + 2) if counts[w] > 1 else ())
        with_word = [x for x in text.split("\n") if WORD.search(x)]
        row = found[doc_id]
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(with_word) - len(set(with_word)), len(covered))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert row.kept == (not row.base_failed and row.score >= model.threshold)


def test_quality_scores_follow_the_likelihood_ratio(spark):
    docs = corpus.table(spark, [r for i, r in enumerate(corpus.rows()) if r not in corpus.rows()[:i]])
    trusted = docs.where("doc_id % 2 = 0")
    buckets = 1 << 10
    model = quality.learn_quality(docs, trusted, buckets=buckets, lost=0.25)
    half = {r.doc_id: r.counted for r in trusted.selectExpr("doc_id", "pmod(xxhash64('half', doc_id), 2) = 0 counted").collect()}
    found = {}
    for doc_id, text, *_ in corpus.rows():
        hashes = [xxhash.xxh64_intdigest(w.encode(), 42) for w in WORD.findall(text or "")]
        pair = lambda a, b: xxhash.xxh64_intdigest(b.to_bytes(8, "little"), xxhash.xxh64_intdigest(a.to_bytes(8, "little"), 42))
        found[doc_id] = [h % buckets for h in hashes + [pair(a, b) for a, b in zip(hashes, hashes[1:])]]
    every = Counter(b for some in found.values() for b in some)

    def scored(counted) -> dict:
        good = Counter(b for doc_id, some in found.items() if counted(doc_id) for b in some)
        scale = math.log((buckets + every.total()) / (buckets + good.total()))
        return {i: sum(math.log((good[b] + 1) / (every[b] + 1)) + scale for b in some) / max(1, len(some)) for i, some in found.items()}
    rows = by_id(quality.judge_quality(docs, model))
    assert {i: r.score for i, r in rows.items()} == pytest.approx(scored(lambda i: i in half), abs=1e-5)
    by_half = {h: scored(lambda i: half.get(i) == h) for h in (True, False)}
    assert model.threshold == pytest.approx(np.quantile([by_half[not h][i] for i, h in half.items()], 0.25), abs=1e-5)
    assert all(r.kept == (not r.base_failed and r.score >= model.threshold) for r in rows.values())


@pytest.mark.parametrize("bits_per_id", [1, 32])
def test_quality_marks_all_trusted_ids_and_few_others(spark, monkeypatch, bits_per_id):
    monkeypatch.setattr(quality, "BITS_PER_ID", bits_per_id)
    docs = spark.range(-3000, 3000).selectExpr("if(id = 7, null, id) doc_id", "'a' text")
    found = quality._marked(docs, docs.where("doc_id % 3 = 0").where("doc_id is not null").select("doc_id")).collect()
    assert len(found) == 6000 and all(r.marked for r in found if r.doc_id is not None and r.doc_id % 3 == 0)
    by_chance = sum(r.marked for r in found if r.doc_id is None or r.doc_id % 3)
    assert by_chance == pytest.approx(4000 * (1 - math.exp(-1 / bits_per_id)), rel=0.3)
    assert not any(r.marked for r in found if r.doc_id is None)


def test_quality_model_is_free_of_texts_marked_by_chance(spark, monkeypatch):
    docs = corpus.table(spark)
    model = quality.learn_quality(docs, docs.where("doc_id % 2 = 0"), buckets=1 << 10, lost=0.25)
    monkeypatch.setattr(quality, "BITS_PER_ID", 1)  # marks many of the others
    assert quality.learn_quality(docs, docs.where("doc_id % 2 = 0"), buckets=1 << 10, lost=0.25) == model


def test_quality_learns_without_a_copy_of_the_texts(spark):
    rng = random.Random(8)
    docs = corpus.table(spark, [(i, " ".join(f"{rng.getrandbits(64):x}" for _ in range(500)), "en", "s", "k", 1, 1) for i in range(100)])
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    size = lambda: sum(p.stat().st_size for p in root.rglob("*.parquet"))
    before = size()
    quality.learn_quality(docs, docs.where("doc_id < 90"))
    assert size() - before < 100_000  # the texts have 850 kB


@pytest.mark.parametrize("share", [0, 0.005, 0.3, 1])
def test_quantile_of_all_scores(spark, share):
    rng = random.Random(4)
    for scores in ([rng.gauss(0, 1) for _ in range(500)] + [0.25] * 300, [1.5], [-2.0, 3.0]):
        found = quality._quantile(spark.createDataFrame([(x,) for x in scores], "score double"), share)
        assert found == pytest.approx(np.quantile(scores, share), abs=1e-9)


def test_quality_tells_symbol_junk_from_prose(spark):
    rng = random.Random(5)
    prose = [(i, corpus.words(rng, 80, "abcd"), "en", "s", "k", 1, 1) for i in range(60)]
    junk = [(i + 60, " ".join(w + "$$$" for w in corpus.words(rng, 80, "abcd").split()), "en", "s", "k", 1, 1) for i in range(60)]  # junk made up for the test
    docs = corpus.table(spark, prose + junk)
    kept = by_id(quality.judge_quality(docs, quality.learn_quality(docs, docs.where("doc_id < 30"))))
    assert sum(kept[i].kept for i in range(30, 60)) >= 27
    assert not any(kept[i].kept for i in range(60, 120))


def test_languages(spark):
    rng = random.Random(7)
    alphabet = {"aa": "abcdef", "bb": "efghij", "cc": "klmnop"}
    data = [(i, corpus.words(rng, 60, alphabet[lang]), lang, "s", "k", 1, 1) for i, lang in enumerate(rng.choices(list(alphabet), k=240))]
    docs = corpus.table(spark, data + [(1000, None, "aa", "s", "k", 1, 1), (1001, "12 !?", None, "s", "k", 1, 1), (1002, "ЖЖ", None, "s", "k", 1, 1)])
    model = language.learn_languages(docs.where(~language.held_out(docs["doc_id"])), docs_per_language=40)
    found = by_id(language.identify_languages(docs, model).where(language.held_out(docs["doc_id"]) | (docs["doc_id"] >= 1000)))
    right = [found[i].lang_pred == lang for i, _, lang, *_ in data if i in found]
    assert sum(right) >= 0.95 * len(right) > 50
    assert [tuple(found[i])[-2:] for i in (1000, 1001)] == [("und", 0.0)] * 2
    assert found[1002].lang_pred in alphabet and all(0 <= r.score <= 1 for r in found.values())


def test_language_scores_follow_their_definition(spark):
    """Languages by the sets of n-grams that the definition gives them, without a filter."""
    rng = random.Random(8)
    alphabet = {"aa": "abcdef", "bb": "defghi", "cc": "ghijkl"}
    data = [(i, corpus.words(rng, 40, alphabet[lang]), lang, "s", "k", 1, 1) for i, lang in enumerate(rng.choices(list(alphabet), k=60))]
    found = by_id(language.identify_languages(corpus.table(spark, data), language.learn_languages(corpus.table(spark, data), least_rate=1e-3, contrast=0.5)))

    def grams(text: str) -> list[str]:
        padded = [f" {w} " for w in text.split()]
        joined = " " + "".join(w[1:] for w in padded)  # neighbouring words share their edge
        return [joined[i:i + n] for n in language.SIZES for i in range(len(joined) - n + 1) if " " not in joined[i + 1:i + n - 1]]

    uses = {lang: Counter(g for _, text, name, *_ in data if name == lang for g in grams(text)) for lang in alphabet}
    rate = {lang: {g: n / c.total() for g, n in c.items()} for lang, c in uses.items()}
    kept = {lang: {g for g, r in rates.items() if r >= 1e-3 and r >= 0.5 * max(x.get(g, 0) for x in rate.values())} for lang, rates in rate.items()}
    for doc_id, text, *_ in data:
        every = grams(text)
        shares = {lang: sum(g in kept[lang] for g in every) / len(every) for lang in kept}
        assert found[doc_id].score == pytest.approx(max(shares.values()), abs=0.03)
        if sorted(shares.values())[-2] < max(shares.values()) - 0.06:
            assert found[doc_id].lang_pred == max(shares, key=shares.get)


def test_filter_returns_all_languages_of_an_ngram():
    names = [f"l{i:03}" for i in range(130)]  # more than two machine words of languages
    grams = {name: language.ngrams(f"word{chr(0x4E00 + i)} common") for i, name in enumerate(names)}
    model = language.LanguageFilter.build(grams)
    hits = model.hits(language.ngrams("common"))
    assert (hits == len(language.ngrams("common"))).all()
    assert model.predict(f"{chr(0x4E00 + 129)}")[0] == names[129]


def test_long_text_without_breaks_is_encoded_a_few_times_only(spark):
    from tokenizers import Tokenizer

    class Counting:
        def __init__(self, inner):
            self.inner, self.characters = inner, 0

        def encode(self, text, **options):
            self.characters += len(text)
            return self.inner.encode(text, **options)

    plain = Tokenizer.from_str(tokens.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    for text in ("abcde" * 8_000, "a b " * 300 + "abcde" * 8_000 + " c d" * 300):
        counting = Counting(plain)
        assert tokens.count_in_chunks(counting, text, chunk=500, overlap=60, margin=20) == len(plain.encode(text, add_special_tokens=False))
        assert counting.characters <= 4 * len(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts(spark, name):
    from tokenizers import Tokenizer

    vocabulary = tokens.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    plain = Tokenizer.from_str(vocabulary)
    odd = ["it's we'll " * 40, "x<|endoftext|>y " * 30, "a" * 700, " " * 500 + "b", "é ́ä b\x1cc\x85" * 40, "12345!?" * 90, "漢字かな " * 60]
    for text in odd:
        expected = len(plain.encode(text, add_special_tokens=False))
        for chunk, overlap in ((300, 60), (120, 110), (5000, 100)):
            assert tokens.count_in_chunks(plain, text, chunk, overlap, margin=20) == expected
    docs = corpus.table(spark, [*corpus.rows(), *((100 + i, text, None, None, None, None, None) for i, text in enumerate(odd)), (200, "long text " * 9000, "", "", "", 1, 1)])
    found = by_id(tokens.token_counts(docs, vocabulary, limit=50))
    for row in docs.select("doc_id", "text").collect():
        n = len(plain.encode(row.text or "", add_special_tokens=False))
        assert tuple(found[row.doc_id])[1:] == (len((row.text or "").encode()), n, n > 50)
