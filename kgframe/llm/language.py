"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every learned language owns one bit. A filter row is a mask of languages; an n-gram sets its
language's bit in a few rows, so one lookup (the AND of those rows) returns all languages
that contain the n-gram. A text's language is the one with the most hits once the hits
expected from false positives are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.llm.store import stored

#: Label of a text that is null or has no letter.
UNDETERMINED = "und"

SIZES = (2, 3, 4)
HASHES = 3
#: Characters handled at once, so that memory does not follow the length of a text.
PIECE = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """True at each code point that is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _pieces(text: str) -> Iterator[str]:
    """Cut a long text at white space; only a word longer than a piece is cut inside."""
    start = 0
    while len(text) - start > PIECE:
        end = text.rfind(" ", start, start + PIECE)
        end = end if end > start else start + PIECE
        yield text[start:end]
        start = end
    yield text[start:]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def ngrams(text: str) -> np.ndarray:
    """Hashes of the character n-grams of the words, where a word's edge counts as a character."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    codes = np.concatenate(([np.uint64(0)], codes, [np.uint64(0)]))
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    inside, found = codes != 0, []
    for n in SIZES:
        if len(codes) < n:
            continue
        count = len(codes) - n + 1
        gram, whole = np.full(count, n, dtype=np.uint64), np.ones(count, dtype=bool)
        for i in range(n):
            gram = (gram << np.uint64(21) ^ gram >> np.uint64(43)) ^ codes[i:i + count]
            if 0 < i < n - 1:
                whole &= inside[i:i + count]
        found.append(gram[whole])
    return _mix(np.concatenate(found)) if found else np.zeros(0, dtype=np.uint64)


@dataclass(frozen=True)
class LanguageFilter:
    """``rows[w, r]`` is row ``r`` of the masks of languages ``64 * w`` to ``64 * w + 63``."""

    languages: tuple[str, ...]
    rows: np.ndarray
    false_rate: np.ndarray

    @staticmethod
    def build(grams: dict[str, np.ndarray]) -> LanguageFilter:
        """Build from the n-gram hashes of each language."""
        languages = tuple(sorted(grams))
        largest = max((len(g) for g in grams.values()), default=1)
        size = 1 << max(10, int(largest * 8).bit_length())
        rows = np.zeros((max(1, -(-len(languages) // 64)), size), dtype=np.uint64)
        false_rate = np.zeros(len(languages))
        for i, language in enumerate(languages):
            bit = np.uint64(1 << i % 64)
            for at in LanguageFilter._places(grams[language], size):
                rows[i // 64, at] |= bit
            false_rate[i] = np.mean((rows[i // 64] & bit) != 0) ** HASHES
        return LanguageFilter(languages, rows, false_rate)

    @staticmethod
    def _places(grams: np.ndarray, size: int) -> list[np.ndarray]:
        return [(grams >> np.uint64(20 * k) & np.uint64(size - 1)).astype(np.int64) for k in range(HASHES)]

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language contains, false positives included."""
        places, out = self._places(grams, self.rows.shape[1]), []
        for w, rows in enumerate(self.rows):
            masks = rows[places[0]]
            for at in places[1:]:
                masks &= rows[at]
            out += [np.count_nonzero(masks & np.uint64(1 << b)) for b in range(min(64, len(self.languages) - 64 * w))]
        return np.array(out, dtype=float)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it contains, corrected."""
        total, hits = 0, np.zeros(len(self.languages))
        for piece in _pieces(text or ""):
            grams = ngrams(piece)
            total += len(grams)
            hits += self.hits(grams)
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        share = (hits / total - self.false_rate) / np.maximum(1 - self.false_rate, 1e-9)
        best = int(np.argmax(share))
        return self.languages[best], float(min(1.0, max(0.0, share[best])))


def learn_languages(docs: DataFrame, docs_per_language: int = 2000, least_rate: float = 1e-4,
                    contrast: float = 0.3) -> LanguageFilter:
    """Learn the n-grams of each language from labelled texts.

    docs: has ``doc_id``, ``text`` and ``lang``; rows without a text or a language are skipped.
    docs_per_language: about so many documents of each language are read, chosen by a hash of
        their id; this bounds the work of learning, whatever the size of the corpus.
    least_rate: an n-gram belongs to a language if it makes up this share of its n-grams, so a
        language has at most ``1 / least_rate`` of them, and ``contrast`` times its share in the
        language that uses it most.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter.build({})
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language")), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found.setdefault(lang, []).extend(ngrams(piece) for piece in _pieces(text))
            for lang, grams in found.items():
                values, counts = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    counts = stored(labelled.where(draw < F.element_at(rates, F.col("lang"))).select("lang", "text")
                    .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "ngram-counts")
    by_gram = counts.groupBy("gram").agg(F.collect_list(F.struct("lang", "n")).alias("uses"))  # one entry a language at most
    totals_seen = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    totals = {r["lang"]: r["total"] for r in totals_seen.collect()}
    if not totals:
        return LanguageFilter.build({})
    total = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, float(n))])
    rated = by_gram.select("gram", F.transform("uses", lambda u: F.struct(u["lang"].alias("lang"), (u["n"] / F.element_at(total, u["lang"])).alias("rate"))).alias("uses"))
    most = F.array_max(F.transform("uses", lambda u: u["rate"]))
    kept = rated.select("gram", F.explode(F.filter("uses", lambda u: (u["rate"] >= least_rate) & (u["rate"] >= contrast * most))).alias("use"))
    grams: dict[str, list[int]] = {lang: [] for lang in totals}
    for row in kept.select("use.lang", "gram").collect():
        grams[row["lang"]].append(row["gram"])
    return LanguageFilter.build({lang: np.array(g, dtype=np.int64).view(np.uint64) for lang, g in grams.items()})


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, judged by its whole ``text``.

    ``lang_pred`` is a learned language, or ``und`` with score 0 if the text is null or has no
    letter or if nothing was learned. On a tie the first language by name wins. Other columns
    stay as they are; columns that already have these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by least_rate

    def judge(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["lang_pred", "score"])

    once = F.arrow_udf(judge, "lang_pred string, score double").asNondeterministic()  # else a filter would run it again
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, once("text").alias("__found")).select(*kept, "__found.lang_pred", "__found.score")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1
