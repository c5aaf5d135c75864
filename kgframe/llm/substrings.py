"""Removal of long word sequences that an earlier document has too.

Seed and extend: of every ``length`` consecutive words, the k-gram with the smallest hash is an
anchor, so two documents that share such a sequence share its anchor too. Documents meet on
their anchors, and from each anchor the match is extended to both sides, window by window, as
far as the anchor reaches; neighbouring anchors carry it on. Consecutive windows that match an earlier
document form a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Words of an anchor. Shorter ones are less selective, longer ones lie closer together.
ANCHOR_WORDS = 10
#: Windows of a document handled at once, so that memory does not follow the length of a text.
BLOCK = 1 << 18
#: Very common anchors are looked for in so many documents or this share of them, whichever is more, and
#: have to be in so many of those. In large tables, an anchor of 25,000 documents is expected to be common.
SAMPLE, LEAST_SHARE, COMMON = 5_000, 0.001, 25

#: Bits of a place in a text. The bits above hold a part of the text's hash, as texts may share an id.
PLACE_BITS = 33

_BASE = 0x9E3779B97F4A7C15 | 1
_SEEDS = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64()), ("count", pa.int64()), ("windows", pa.binary())])
_REPEATS = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("count", pa.int64())])


def _powers(n: int, base: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Windows:
    """Anchors and hashes of all windows of ``length`` words."""

    def __init__(self, length: int):
        self.length, self.anchor_words = length, min(ANCHOR_WORDS, length)
        self.up = _powers(BLOCK + length, _BASE)
        self.down = _powers(BLOCK + length, pow(_BASE, -1, 1 << 64))

    def _hashes(self, sums: np.ndarray, words: int) -> np.ndarray:
        return _mix((sums[words:] - sums[:-words]) * self.down[:len(sums) - words])

    def blocks(self, text: bytes | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first window, anchor of each window, hash of each window)``"""
        words = (text or b"").split()
        if len(words) < self.length:
            return
        digest = xxhash.xxh3_64_digest
        hashes = np.frombuffer(b"".join([digest(w) for w in words]), dtype=np.uint64)
        for at in range(0, len(words) - self.length + 1, BLOCK):
            some = hashes[at:at + BLOCK + self.length - 1]
            sums = np.concatenate(([np.uint64(0)], np.cumsum(some * self.up[:len(some)], dtype=np.uint64)))
            least, covered, grams = self._hashes(sums, self.anchor_words), 1, self.length - self.anchor_words + 1
            while covered < grams:  # the smallest of the next `covered` k-grams
                step = min(covered, grams - covered)
                least = np.minimum(least[:-step], least[step:])
                covered += step
            yield at, least, self._hashes(sums, self.length)


def _ranges(doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows: ``(doc, first, count)``. Sorted by document and window."""
    starts = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1))[:len(doc)])
    return doc[starts], at[starts], np.diff(np.append(starts, len(doc)))


def _seed_rows(key: np.ndarray, doc: np.ndarray, first: np.ndarray, count: np.ndarray, hashes: np.ndarray | None) -> pa.RecordBatch:
    """hashes: of all windows, run after run; None if the windows are known to be repeats."""
    if hashes is None:
        windows = pa.nulls(len(key), pa.binary())
    else:
        data = np.ascontiguousarray(hashes.astype("<u8"))  # whole, as parts of hashes would match by chance in large tables
        offsets = np.append(0, np.cumsum(count) * data.itemsize).astype(np.int32)
        windows = pa.Array.from_buffers(pa.binary(), len(key), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    columns = [pa.array(np.ascontiguousarray(c).view(np.int64)) for c in (key, doc, first, count)]
    return pa.RecordBatch.from_arrays([*columns, windows], schema=_SEEDS)


def _seeds(batch: pa.RecordBatch, windows: _Windows, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each run of windows with the same anchor.

    Windows at common anchors get rows of their own, keyed by the whole window, so that the
    documents of a widespread passage do not all meet in one place; of those in this batch only
    the smallest document is sent on.
    """
    shared: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        tag = xxhash.xxh64_intdigest(text or b"", 42) >> PLACE_BITS + 1 << PLACE_BITS
        for at, anchors, hashes in windows.blocks(text) if doc is not None else ():
            at += tag
            hot = np.isin(anchors, common) if len(common) else np.zeros(len(anchors), dtype=bool)
            if hot.any():
                shared.append((hashes[hot], np.full(np.count_nonzero(hot), doc), np.flatnonzero(hot) + at))
            starts = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (hot[1:] != hot[:-1])))
            count = np.diff(np.append(starts, len(anchors)))
            cold = ~hot[starts]
            if cold.any():
                yield _seed_rows(anchors[starts[cold]], np.full(np.count_nonzero(cold), doc), starts[cold] + at, count[cold], hashes[~hot])
    if shared:
        hashes, doc, at = (np.concatenate(x) for x in zip(*shared))
        order = np.lexsort((at, doc, hashes))
        hashes, doc, at = hashes[order], doc[order], at[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        later = doc > np.repeat(doc[starts], np.diff(np.append(starts, len(doc))))
        yield _seed_rows(hashes[~later], doc[~later], at[~later], np.ones(np.count_nonzero(~later), dtype=np.int64), hashes[~later])
        order = np.lexsort((at[later], doc[later]))
        doc, first, count = _ranges(doc[later][order], at[later][order])
        yield _seed_rows(_mix(doc.astype(np.uint64)), doc, first, count, None)


def _extend(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Windows that a smaller document has at the same key. batches: all rows of their keys, sorted."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    known = rows["windows"].is_null().to_numpy()
    key, doc, first, count = (rows[c].to_numpy() for c in ("key", "doc_id", "first", "count"))
    same = key[1:] == key[:-1]
    meets = np.flatnonzero((np.append(same, False) | np.append(False, same)[:len(key)]) & ~known)
    window = np.frombuffer(b"".join(rows["windows"].take(pa.array(meets)).to_pylist()), dtype="<u8")
    row = np.repeat(meets, count[meets])
    at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count[meets]) - count[meets], count[meets])
    order = np.lexsort((doc[row], window, key[row]))
    row, window, at = row[order], window[order], at[order]
    starts = np.flatnonzero(np.append(True, (window[1:] != window[:-1]) | (key[row][1:] != key[row][:-1]))[:len(row)])
    later = doc[row] > np.repeat(doc[row[starts]], np.diff(np.append(starts, len(row))))
    found, at = doc[row[later]], at[later]
    order = np.lexsort((at, found))
    runs = _ranges(found[order], at[order])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(runs, (doc[known], first[known], count[known]))], schema=_REPEATS)


def find_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, tag, first, count)``: runs of windows that also start in a smaller document.

    A window is ``length`` consecutive words, split at ASCII white space; ``first`` is its first
    word's place. A run may be split over several rows. Rows without a text or a ``doc_id`` have no
    windows. Texts that share a ``doc_id`` count as one document, and ``tag`` tells them apart.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    common = spark.sparkContext.broadcast(_common_anchors(rows, length))  # one for thousands of anchors in texts, at most

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(length)
        for batch in batches:
            yield from _together(_seeds(batch, windows, common.value))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of the last key, which may go on
        for batch in batches:
            if batch.num_rows:
                keys = batch["key"].to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut:
                    yield _extend([*held, batch.slice(0, cut)])
                    held = []
                held.append(batch.slice(cut))
        if held:
            yield _extend(held)

    seeds = rows.mapInArrow(seed, from_arrow_schema(_SEEDS))
    runs = seeds.repartition("key").sortWithinPartitions("key").mapInArrow(extend, from_arrow_schema(_REPEATS))
    return runs.select("doc_id", F.shiftright("first", PLACE_BITS).alias("tag"), F.col("first").bitwiseAND((1 << PLACE_BITS) - 1).alias("first"), "count")


def _together(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Small batches joined to larger ones."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _common_anchors(rows: DataFrame, length: int) -> np.ndarray:
    """Anchors that many documents of a sample share. They only decide how work is dealt out: the documents
    that meet at any other anchor don't become more as the table grows."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(length)
        for batch in batches:
            found = [np.unique(a) for text in batch["text"].to_pylist() for _, a, _ in windows.blocks(text)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, dtype=np.uint64), *found]).view(np.int64))], ["anchor"])

    share = min(1.0, max(LEAST_SHARE, SAMPLE / max(1, rows.count())))
    draw = F.pmod(F.xxhash64(F.lit("anchors"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counts = rows.where(draw < share).mapInArrow(anchors, "anchor long").groupBy("anchor").count()
    common = counts.where(F.col("count") >= COMMON).select("anchor").collect()
    return np.sort(np.array([r[0] for r in common], dtype=np.int64).view(np.uint64))


def maximal_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, tag, first_word, n_words)``: the passages that a smaller document has too.

    Each is as long as it can be: the window that starts one word before it and the one that ends one
    word after it are in no smaller document. Two passages may overlap if different documents have them.
    """
    order = Window.partitionBy("doc_id", "tag").orderBy("first")
    end = F.col("first") + F.col("count")
    apart = F.coalesce(F.col("first") > F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    runs = find_repeats(docs, length).withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("doc_id", "tag", "passage").agg(F.min("first").alias("first_word"), (F.max(end) - F.min("first") + length - 1).alias("n_words"))
            .drop("passage"))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row; ``kept`` is the text that stays.

    Every word in a window that also starts in a document with a smaller ``doc_id`` goes. Matches
    are judged on the input, not on what is left. The words that stay are joined by one space.
    """
    passages = maximal_repeats(docs, length).groupBy("doc_id", "tag").agg(F.collect_list("first_word").alias("first"), F.collect_list("n_words").alias("count"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = rows.withColumn("tag", F.shiftrightunsigned(F.xxhash64("text"), PLACE_BITS + 1)).join(passages, ["doc_id", "tag"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, first, count in zip(*(batch[c].to_pylist() for c in ("text", "first", "count"))):
                words = (text or b"").split()
                sizes.append(len(words))
                if first:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, np.array(first), 1)
                    np.add.at(edges, np.array(first) + np.array(count), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    return rows.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary").withColumn("kept", F.col("kept").cast("string"))
