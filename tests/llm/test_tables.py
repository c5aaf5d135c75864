"""Mixing, sharding, URL rules, the pipeline, and empty tables."""

import os
import random
import sys
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
import corpus

import corpus_pipeline
from kgframe.llm import decontamination, language, lines, mixing, quality, sharding, simhash, substrings, tokens, totals, urls


def highest_quotients(targets: dict[str, float], seats: int) -> Counter:
    """The Sainte-Laguë method seat by seat."""
    won = Counter()
    for _ in range(seats):
        won[min(targets, key=lambda g: (-Fraction(targets[g]) / (2 * won[g] + 1), g))] += 1
    return won


def test_block_quotas_follow_the_highest_quotients(spark):
    targets = {"a": 1000.0, "b": 350.0, "c": 349.0, "d": 12.0, "e": 0.0, "f": 2289.0}
    rows = mixing.block_quotas(spark.createDataFrame(list(targets.items()), "group string, target double"), block_words=10, shards=4).collect()
    upto = Counter()
    for shard in range(4):
        upto += Counter({r["group"]: r["blocks"] for r in rows if r["shard"] == shard})
        assert upto == highest_quotients(targets, round(400 * (shard + 1) / 4))


def filled(sizes: Counter, weights: dict) -> dict:
    """Share out one and a half times all sizes by weight; what is over twice a source's size goes round again."""
    given, left, open_ = dict.fromkeys(sizes, Fraction(0)), Fraction(3, 2) * sizes.total(), set(sizes)
    while left and open_:
        part = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        left = Fraction(0)
        for s, more in part.items():
            given[s] += more
            if given[s] >= 2 * sizes[s]:
                left += given[s] - 2 * sizes[s]
                given[s] = Fraction(2 * sizes[s])
                open_.discard(s)
    return {s: float(n) for s, n in given.items()}


def test_mix_reaches_its_targets(spark, monkeypatch):
    monkeypatch.setattr(totals, "BUCKET_ROWS", 7)
    docs = corpus.table(spark)
    found = mixing.mix_sources(docs, block_words=4).collect()
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5), block_words=4).collect())
    sizes, taken, targets, source = Counter(), Counter(), {}, {r[0]: r[3] for r in corpus.rows()}
    for row in found:
        assert 0 <= row.taken <= 2 * row.size
        sizes[source[row.doc_id]] += row.size
        taken[source[row.doc_id]] += row.taken
        targets[source[row.doc_id]] = row.target
    assert len(found) == len(corpus.rows())
    assert targets == pytest.approx(filled(sizes, dict(zip(["s1", "s2", "s3", None], (3, 1, 2, 3)))))
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    free = [targets[s] / w for s, w in zip(["s1", "s2", "s3", None], (3, 1, 2, 3)) if targets[s] < 2 * sizes[s] - 1e-6]
    assert max(free) == pytest.approx(min(free))
    assert all(abs(taken[s] - targets[s]) <= 4 for s in sizes)


def test_shards(spark, monkeypatch):
    monkeypatch.setattr(totals, "BUCKET_ROWS", 7)
    found = sharding.shard_table(corpus.table(spark), shards=3).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.doc_id, r.shard) for r in found}) == len({r.doc_id for r in found})
    texts = [(r[0], (r[1] or "").encode()) for r in corpus.rows()]
    assert Counter((r.doc_id, r.size, r.text_crc32, r.law) for r in found) == Counter((i, len(t) + 1, zlib.crc32(t), "key") for i, t in texts)


def test_shard_weights(spark):
    shard = sharding.rendezvous_shard(F.col("id"), [1, 0, 3])
    counts = {r[0]: r[1] for r in spark.range(20_000).groupBy(shard).count().collect()}
    assert set(counts) == {0, 2} and counts[2] / counts[0] == pytest.approx(3, rel=0.1)


def test_url_rules(spark):
    rules = {"net/": urls.BLOCK, "good.net/en/": urls.ALLOW}
    data = [(i, f"http://h{i}.good.net/{'en' if i % 2 else 'ads'}/{i}") for i in range(40)]
    odd = [(50, None), (51, "no scheme.net/"), (52, "HTTP://A.GOOD.NET/en/x?q://"), (53, "http://a.net"), (54, "http://xnet/"), (None, "http://b.org/ads/1"), (56, "http://b.org/en/1#/ads/"), (50, None)]
    found = urls.judge_urls(spark.createDataFrame(data + odd, "page_id long, url string").withColumn("host", F.lit("x")), rules).collect()
    seen = {r.page_id: tuple(r)[1:] for r in found}
    assert len(found) == 48
    assert seen[50] == seen[51] == ("", "", None, urls.ALLOW)
    assert seen[52] == ("a.good.net", "/en/x", "good.net/en/", urls.ALLOW)
    assert seen[53] == ("a.net", "", None, urls.BLOCK) or seen[53][:3] == ("a.net", "", None)
    assert seen[54][2] is None
    assert seen[None] == ("b.org", "/ads/1", None, urls.BLOCK)  # mined from the listed URLs
    assert seen[56] == ("b.org", "/en/1", None, urls.ALLOW)


def test_url_rules_reach_deep_segments(spark):
    data = [(f"http://{'bad' if i % 2 else 'good'}.net/a/b/c/d/e/f/g/h/{'ads' if i % 2 else 'en'}/{i}",) for i in range(40)]
    labels = urls.UrlList({"bad.net/": urls.BLOCK, "good.net/": urls.ALLOW})
    rules = urls.mine_rules(spark.createDataFrame(data, "url string"), labels, support=0.1)
    assert rules.judge(urls.url_tokens("x.org", "/ads/1")) == urls.BLOCK


def mined_by_hand(baskets, support, confidence) -> list[tuple]:
    """Every combination of tokens with its confidence and support, straight from the definition."""
    found = []
    tokens_ = sorted({t for tokens, _ in baskets for t in tokens})
    for size in range(1, len(tokens_) + 1):
        for some in map(set, combinations(tokens_, size)):
            fits = [verdict for tokens, verdict in baskets if some <= tokens]
            for verdict in set(fits):
                share = fits.count(verdict) / len(fits)
                if fits.count(verdict) >= support * len(baskets) and share >= confidence and share >= sum(v == verdict for _, v in baskets) / len(baskets):
                    found.append((-share, -fits.count(verdict), verdict, some))
    return found


def test_mined_rules_give_the_verdicts_of_their_definition(spark):
    rng = random.Random(4)
    listed = urls.UrlList({"bad.net/": urls.BLOCK, "good.net/": urls.ALLOW})
    data = [f"http://{rng.choice(['bad', 'good', 'good'])}.net/{'/'.join(rng.choice([['a', 'b'], ['a', 'b', 'c'], ['d'], ['c', 'd'], ['e']]))}" for _ in range(60)]
    baskets = [(set(urls.url_tokens(*urls.split_url(u))), listed.match(*urls.split_url(u))[1]) for u in data]
    rules = urls.mine_rules(spark.createDataFrame([(u,) for u in data], "url string"), listed, support=0.05, confidence=0.6)
    every = mined_by_hand(baskets, 0.05, 0.6)
    for size in range(1, 6):
        for path in combinations("abcde", size):
            tokens_ = set(urls.url_tokens("", "/".join(path)))
            best = min((r[:3] for r in every if r[3] <= tokens_), default=(0, 0, urls.ALLOW))
            assert rules.judge(sorted(tokens_)) == best[2]


def test_segments_that_all_urls_share_cost_little(spark):
    deep = "/".join(f"s{i}" for i in range(30))
    data = [(f"http://{'bad' if i % 2 else 'good'}.net/{deep}/{'ads' if i % 2 else 'en'}/{i}",) for i in range(40)]
    labels = urls.UrlList({"bad.net/": urls.BLOCK, "good.net/": urls.ALLOW})
    rules = urls.mine_rules(spark.createDataFrame(data, "url string"), labels, support=0.1)
    assert len(rules.rules) < 50
    assert rules.judge(urls.url_tokens("x.org", "/ads/1")) == urls.BLOCK and rules.judge(urls.url_tokens("x.org", "/en/1")) == urls.ALLOW


def test_shards_take_their_blocks_of_each_stream(spark):
    docs = corpus.table(spark)
    found = mixing.mix_sources(docs, block_words=4, shards=3)
    source = {r[0]: r[3] for r in corpus.rows()}
    streams, took, targets = defaultdict(list), defaultdict(Counter), {}
    for n, row in enumerate(sorted(found.collect(), key=lambda r: r.mix_start)):
        streams[source[row.doc_id]] += [n] * row.size
        targets[source[row.doc_id]] = row.target
        assert len(row.shard_words) == 3 and sum(row.shard_words) == row.taken
        for shard, words in enumerate(row.shard_words):
            took[source[row.doc_id], shard][n] += words
    names = {"" if s is None else f"={s}": s for s in targets}
    quotas = mixing.block_quotas(spark.createDataFrame([(g, targets[s]) for g, s in names.items()], "group string, target double"), block_words=4, shards=3)
    at = Counter()
    for row in sorted(quotas.collect(), key=lambda r: r.shard):
        s = names[row.group]
        words = (2 * streams[s])[at[s]:at[s] + 4 * row.blocks]
        at[s] += 4 * row.blocks
        assert +took[s, row.shard] == Counter(words)


def test_pipeline(spark):
    docs = corpus.table(spark)
    folder = None
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.where("text is null or not text rlike '[a-zA-Zéèü]'").collect()}.isdisjoint({r.doc_id for r in kept.collect()})
    single = corpus_pipeline.keep_one_of_near_copies(spark, docs, folder)
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert sorted(r.doc_id for r in single.collect()) == sorted(groups) and single.columns == docs.columns
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert corpus_pipeline.shard(spark, docs, folder).where("shard between 0 and 7").count() == docs.count()


def test_rows_without_an_id_are_removed_too(spark, tmp_path):
    """The texts are made up."""
    rng = random.Random(11)
    copied, leaked, clean = (corpus.words(rng, 80) for _ in range(3))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = corpus.table(spark, [(i, text, "en", "s", "k", 1, 1) for i, text in [(None, copied), (7, copied), (None, leaked), (None, leaked), (None, clean)]])
    single = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in single.collect()) == Counter([(7, copied), (None, leaked), (None, clean)])
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, copied), (7, copied), (None, clean)])


def test_rows_with_shared_and_missing_ids_stay_apart(spark):
    rng = random.Random(13)
    texts = [(1, corpus.words(rng, 80)), (1, corpus.words(rng, 80)), (2, corpus.words(rng, 80))] + [(None, corpus.words(rng, 10)) for _ in range(20)]
    docs = corpus.table(spark, [(i, text, "en", "s", "k", 1, 1) for i, text in texts])
    assert corpus_pipeline.keep_one_of_near_copies(spark, docs, "").count() == len(texts)
    copies = Counter(r.text for r in corpus_pipeline.mix(spark, docs.where("doc_id is null"), "").collect())
    assert 25 <= sum(copies.values()) <= 35  # half as much again as there is


def test_empty_tables(spark):
    docs, nothing = corpus.table(spark, []), spark.createDataFrame([], "item_id long, text string, page_id long, url string")
    model = language.learn_languages(docs)
    results = [language.identify_languages(docs, model), lines.remove_boilerplate(docs), substrings.remove_repeats(docs), mixing.mix_sources(docs),
               quality.judge_quality(docs, quality.learn_quality(docs, docs)), decontamination.find_contamination(docs, nothing), urls.judge_urls(nothing, {"net/": urls.BLOCK}),
               simhash.near_duplicates(docs), tokens.token_counts(docs, tokens.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))), sharding.shard_table(docs),
               *(stage(spark, docs, "") for name, stage in corpus_pipeline.STAGES if name != "benchmark")]
    assert [r.count() for r in results] == [0] * len(results)
    full = corpus.table(spark)
    assert {r.lang_pred for r in language.identify_languages(full, model).collect()} == {"und"}
    assert not any(r.n_hit for r in decontamination.find_contamination(full, nothing).collect())
