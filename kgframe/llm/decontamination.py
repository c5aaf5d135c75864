"""Benchmark decontamination with suffix arrays.

Each shard of the corpus (an Arrow batch of documents) gets an array of its suffixes, sorted by
their first words. Every suffix of every test item is found in it by binary search, which gives
all verbatim matches with their places.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kgframe.llm.store import stored
from kgframe.session import scratch_path

#: Bytes of UTF-8 that belong to words: 0-9, a-z and all outside ASCII; A-Z become a-z, the rest space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Words of the test items that are searched in one pass.
BLOCK_WORDS = 2_000_000


def fold_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class TestSuffixes:
    """The distinct windows that start at the suffixes of test items, and who has them where."""

    __test__ = False  # not a test case

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.window = window
        self.ids = [item for item, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        places: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        for i, (_, text) in enumerate(items):
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in fold_words(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                places[tuple(words[at:at + window])].append((i, at))
        self.lengths = np.array([len(w) for w in places], dtype=np.int64)
        words = np.zeros((len(places), window), dtype=">u4")
        for row, w in zip(words, places):
            row[:len(w)] = w
        self.low = self._keys(words)
        self.high = self._keys(np.where(np.arange(window) < self.lengths[:, None], words, 0xFFFFFFFF).astype(">u4"))
        self.first = np.cumsum([0, *map(len, places.values())])
        self.places = np.array([p for found in places.values() for p in found], dtype=np.int64).reshape(-1, 2)

    def _keys(self, words: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings that sort like the rows."""
        return np.ascontiguousarray(words).view(f"S{4 * self.window}").reshape(-1)

    def matches(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(position, window number)`` of every occurrence. stream: word numbers, 0 for words of no item."""
        if not len(self.lengths):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        # Only a suffix that starts with enough known words can match.
        foreign = np.append(np.flatnonzero(stream == 0), len(stream))
        known = foreign[np.searchsorted(foreign, np.arange(len(stream)))] - np.arange(len(stream))
        suffixes = np.flatnonzero(known >= self.lengths.min())
        padded = np.append(stream, np.zeros(self.window, dtype=stream.dtype)).astype(">u4")
        keys = self._keys(np.where(np.arange(self.window) < known[suffixes, None], np.lib.stride_tricks.sliding_window_view(padded, self.window)[suffixes], 0).astype(">u4"))
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        low, high = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        counts = high - low
        number = np.repeat(np.arange(len(counts)), counts)
        return suffixes[np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts) + low[number]], number

    def longest(self, position: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(position, words)`` of the longest verbatim match that starts at each run of windows."""
        counts = np.diff(self.first)[number]
        where = np.repeat(self.first[number] + counts - np.cumsum(counts), counts) + np.arange(counts.sum())
        item, at = self.places[where].T
        position, length = np.repeat(position, counts), np.repeat(self.lengths[number], counts)
        order = np.lexsort((position, position - at, item))
        item, at, position, length = item[order], at[order], position[order], length[order]
        joins = (item[1:] == item[:-1]) & (at[1:] == at[:-1] + 1) & (position[1:] == position[:-1] + 1)
        starts = np.flatnonzero(np.append(True, ~joins)[:len(item)])
        return position[starts], np.diff(np.append(starts, len(item))) - 1 + length[starts]


def _search(batch: pa.RecordBatch, tests: TestSuffixes) -> dict[str, list]:
    number, zero = tests.vocabulary.get, repeat(0)
    docs = [np.fromiter(map(number, words, zero), dtype=np.int64, count=len(words)) for words in map(fold_words, batch["text"].to_pylist())]
    sizes = np.array([len(d) for d in docs], dtype=np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    stream = np.zeros(int(sizes.sum()) + len(docs), dtype=np.int64)  # a 0 ends each document
    for start, doc in zip(starts, docs):
        stream[start:start + len(doc)] = doc
    position, window = tests.matches(stream)
    covered = np.cumsum(np.bincount(position, minlength=len(stream) + 1) - np.bincount(position + tests.lengths[window], minlength=len(stream) + 1)) > 0
    doc = np.searchsorted(starts, position, "right") - 1
    items: dict[int, set[str]] = defaultdict(set)
    for d, w in np.unique(np.stack([doc, window], axis=1), axis=0).tolist():
        items[d].update(tests.ids[i] for i, _ in tests.places[tests.first[w]:tests.first[w + 1]] if tests.ids[i] is not None)
    longest = [(0, None)] * len(docs)
    for p, n in zip(*(x.tolist() for x in tests.longest(position, window))):
        d = int(np.searchsorted(starts, p, "right")) - 1
        longest[d] = max(longest[d], (n, p - int(starts[d])), key=lambda x: (x[0], -(x[1] or 0)))
    return {"n_words": sizes.tolist(), "hits": [np.packbits(covered[s:s + n]).tobytes() for s, n in zip(starts, sizes)],
            "items": [sorted(items.get(d, ())) for d in range(len(docs))], "longest": [n for n, _ in longest], "longest_at": [p for _, p in longest]}


_FOUND = [("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("hits", pa.binary()), ("items", pa.list_(pa.string())),
          ("longest", pa.int64()), ("longest_at", pa.int64())]
_SUMMARY = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string()),
            ("contaminated", pa.bool_()), ("longest", pa.int64()), ("longest_at", pa.int64())]


def _summary(found: dict[str, list], one_in: int) -> dict[str, list]:
    hit = [int.from_bytes(bits, "big").bit_count() for bits in found["hits"]]
    return {"n_words": found["n_words"], "n_hit": hit, "n_items": [len(x) for x in found["items"]],
            "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in found["items"]],
            "contaminated": [h > 0 and one_in * h >= n for h, n in zip(hit, found["n_words"])], "longest": found["longest"], "longest_at": found["longest_at"]}


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes | None]]]:
    block, words = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        block.append((row[0], bytes(row[1]) if row[1] is not None else None))
        words += len(fold_words(block[-1][1]))
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    yield block  # also the only one, empty, of an empty table


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """Match every document with every test item; one row per row of ``docs``.

    benchmark: ``item_id`` and ``text``; it is read in blocks of bounded size, and only one of them
    is held at a time. A word is hit if it lies in a window of an item; an item of fewer words is one
    window. Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items`` (distinct ids of the items found),
    ``items_sha256`` (of the sorted ids, comma-joined), ``contaminated`` (hit words are at least one in
    ``one_in``), and the longest verbatim match: ``longest`` words from word ``longest_at``. Null texts
    have no words; items without an id count as hits but are not named.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    blocks = _blocks(benchmark)
    first, second = next(blocks), next(blocks, None)
    if second is not None:
        return _search_in_blocks(rows, chain([first, second], blocks), window, one_in)
    tests = context.broadcast(TestSuffixes(first, window))  # bounded by BLOCK_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **_summary(_search(batch, tests.value), one_in)}, pa.schema(_SUMMARY))

    return rows.mapInArrow(run, from_arrow_schema(pa.schema(_SUMMARY)))


def _search_in_blocks(rows: DataFrame, blocks: Iterable[list[tuple[str | None, bytes | None]]], window: int, one_in: int) -> DataFrame:
    """Search for one block of test items after the other; the matches of each are stored before the next."""
    spark = rows.sparkSession
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    path = scratch_path(spark, "benchmark-matches")

    def matches(tests: Broadcast, every_row: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = pa.RecordBatch.from_pydict({"row": batch["row"], "doc_id": batch["doc_id"], **_search(batch, tests.value)}, pa.schema(_FOUND))
                yield found if every_row else found.filter(pc.greater(found["longest"], 0))
        return run

    for number, block in enumerate(blocks):
        tests = spark.sparkContext.broadcast(TestSuffixes(block, window))
        # The first block's matches list every row, so that rows without any match are there too.
        rows.mapInArrow(matches(tests, number == 0), from_arrow_schema(pa.schema(_FOUND))).write.mode("append").parquet(path)
        tests.destroy()

    longest = F.max(F.struct("longest", (-F.col("longest_at")).alias("nearest")))
    found = (spark.read.schema(from_arrow_schema(pa.schema(_FOUND))).parquet(path).groupBy("row", "doc_id", "n_words")
             .agg(F.collect_list("hits").alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), longest.alias("most"))
             .select("doc_id", "n_words", "hits", "items", "most.longest", (-F.col("most.nearest")).alias("longest_at")))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = {name: batch[name].to_pylist() for name in ("n_words", "hits", "items", "longest", "longest_at")}
            merged["hits"] = [np.bitwise_or.reduce([np.frombuffer(bits, dtype=np.uint8) for bits in parts]).tobytes() for parts in merged["hits"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **_summary(merged, one_in)}, pa.schema(_SUMMARY))

    return found.mapInArrow(summarise, from_arrow_schema(pa.schema(_SUMMARY)))
