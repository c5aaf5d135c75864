"""Quality rules: simple text measures and a likelihood ratio of hashed n-grams.

Two multinomials over hashed n-gram buckets are estimated, one from documents labelled as
trusted and one from the whole corpus. A document's score is the mean log ratio of its n-grams,
so its length does not matter, and one threshold decides every document. Everything runs as
built-in column functions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Bits of the bitmaps in which trusted ids are marked, for each id.
BITS_PER_ID = 32


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where body uses it for each element."""
    return F.transform(F.array(value), body)[0]


def _text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def word_hashes(text: Column) -> Column:
    """A hash for each word; empty for a null text."""
    return F.transform(F.regexp_extract_all(_text(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def repeat_words(hashes: Column) -> Column:
    """How many words lie in windows of three words that the text has twice or more."""
    def covered(windows: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; their places give the words they cover.
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        equal = lambda all_, w, i: F.coalesce(w["hash"] == F.get(all_, i)["hash"], F.lit(False))
        repeated = _with(placed, lambda all_: F.filter(all_, lambda w, i: equal(all_, w, i - 1) | equal(all_, w, i + 1)))
        words = F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(words)

    windows = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return _with(F.slice(windows, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), covered)


def ngram_buckets(hashes: Column, buckets: int) -> Column:
    """Buckets, from 0, of the words and then of the pairs of neighbouring words."""
    bucket = lambda h: F.pmod(h, F.lit(buckets)).cast("int")
    pairs = F.transform(hashes, lambda h, i: bucket(F.xxhash64(h, F.get(hashes, i + 1))))
    return F.concat(F.transform(hashes, bucket), F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0))))


@dataclass(frozen=True)
class QualityModel:
    """``ratios[b]``: log of a bucket's share in trusted texts over its share in the corpus."""

    ratios: tuple[float, ...]
    threshold: float

    def score(self, hashes: Column) -> Column:
        """Mean log ratio of the n-grams; 0 without words."""
        ratios = F.from_json(F.lit(json.dumps(self.ratios)), "array<double>")
        total = _with(ratios, lambda r: F.aggregate(ngram_buckets(hashes, len(self.ratios)), F.lit(0.0), lambda total, b: total + F.get(r, b)))
        return F.when(F.size(hashes) == 0, 0.0).otherwise(total / F.greatest(2 * F.size(hashes) - 1, F.lit(1)))


def _quantile(scores: DataFrame, share: float) -> float | None:
    """The exact quantile of the column ``score``, between neighbours by proportion; None without rows.

    Scores are counted in narrow bins first, so only those beside the quantile meet in one task."""
    a_bin = F.floor(F.col("score") * 1000)
    bins = scores.groupBy(a_bin.alias("bin")).agg(F.count("*").alias("n")).orderBy("bin").collect()
    if not bins:
        return None
    at = share * (sum(b["n"] for b in bins) - 1)
    ends = list(accumulate(b["n"] for b in bins))
    first, last = (next(i for i, end in enumerate(ends) if end > place) for place in (math.floor(at), math.ceil(at)))
    before, size = ends[first] - bins[first]["n"], ends[last] - ends[first] + bins[first]["n"]
    near = scores.where(a_bin.between(bins[first]["bin"], bins[last]["bin"]))
    return near.agg(F.percentile("score", F.lit(min(1.0, (at - before) / max(1, size - 1))))).first()[0]


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``marked``: true where ``ids`` has the id, and for about one other id in ``BITS_PER_ID``.

    The hashes of the ids are set in bitmaps that go to every task, so the texts stay where they are.
    The bitmaps take 32 MB at most; beyond some 8 million ids, more of the others are marked."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(min(1 << 28, max(1, BITS_PER_ID * ids.count()))))
    part, at = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(at).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    marked = F.col("doc_id").isNotNull() & F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return docs.join(F.broadcast(bitmaps), part == F.col("part"), "left").select(*docs.columns, marked.alias("marked"))


def learn_quality(docs: DataFrame, trusted: DataFrame, buckets: int = 10_000, lost: float = 0.005) -> QualityModel:
    """Estimate both multinomials and the threshold from all documents.

    trusted: column ``doc_id``; all of them are counted for the trusted multinomial. The threshold is the
    score that the share ``lost`` of the trusted texts does not reach. For it, the texts are halved by a
    hash of the id and each half is scored by ratios from the other, which have not seen it. Without
    trusted texts everything passes.
    """
    ids = trusted.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).where("doc_id is not null").distinct()
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    texts = _marked(docs.select("doc_id", "text"), ids).withColumn("half", half)
    # Texts marked by chance are counted with the trusted ones and then taken off again: they are few,
    # so that hardly any text is shuffled.
    marked = texts.where("marked").drop("marked")
    others = stored(marked.select("doc_id").join(ids, "doc_id", "left_anti").distinct(), "marked-by-chance")
    by_chance = _marked(marked, others).where("marked").join(others, "doc_id", "left_semi")

    def counts(df: DataFrame) -> list:
        in_buckets = F.explode(_with(word_hashes(F.col("text")), lambda h: ngram_buckets(h, buckets)))
        in_half = [F.count_if(F.col("marked") & (F.col("half") == i)) for i in (0, 1)]
        return df.select("marked", "half", in_buckets.alias("bucket")).groupBy("bucket").agg(F.count("*"), *in_half).collect()

    every, first, second = ([1.0] * buckets for _ in range(3))
    for bucket, n, in_first, in_second in counts(texts):
        every[bucket] += n
        first[bucket] += in_first
        second[bucket] += in_second
    for bucket, _, in_first, in_second in counts(by_chance):
        first[bucket] -= in_first
        second[bucket] -= in_second
    both = [a + b - 1 for a, b in zip(first, second)]
    if sum(both) == buckets:
        return QualityModel((0.0,) * buckets, -math.inf)

    def model(good: list[float]) -> QualityModel:
        scale = math.log(sum(every) / sum(good))
        return QualityModel(tuple(round(math.log(g / e) + scale, 6) for g, e in zip(good, every)), 0.0)

    by_other = lambda h: F.when(F.col("half") == 0, model(second).score(h)).otherwise(model(first).score(h))
    scored = marked.select("doc_id", _with(word_hashes(F.col("text")), by_other).alias("score"))
    scores = stored(scored.join(ids, "doc_id", "left_semi").select("score"), "trusted-scores")
    threshold = _quantile(scores, lost)
    return QualityModel(model(both).ratios, -math.inf if threshold is None else threshold)


def judge_quality(docs: DataFrame, model: QualityModel, least_words: int = 50, most_repeated: float = 50) -> DataFrame:
    """The measures and verdict of every row of ``docs``, by its whole text; null counts as empty.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier one, ``n_repeat_words`` the words in
    windows of three words found twice or more. ``base_failed``: fewer than ``least_words`` words, or
    more than ``most_repeated`` percent of them repeated. ``kept``: not so, and ``score`` reaches the
    model's threshold.
    """
    text = _text(F.col("text"))
    by_words = _with(word_hashes(F.col("text")), lambda h: F.struct(F.size(h).cast("long").alias("n_words"), repeat_words(h).cast("long").alias("n_repeat_words"), model.score(h).alias("score")))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    repeated_lines = _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    blanks = F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))
    rows = docs.select("doc_id", by_words.alias("words"), (F.length(text) - blanks).cast("long").alias("word_chars"),
                       F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), repeated_lines.cast("long").alias("n_dup_lines"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (rows.select("doc_id", "words.n_words", "word_chars", "n_symbols", "n_dup_lines", "words.n_repeat_words", "words.score")
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= model.threshold))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"))
