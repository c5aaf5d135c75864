"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is cut into so few segments that two linked fingerprints have a segment that
differs by one bit at most. Each segment is indexed once for each of its bits with that bit
left out; such a pair then shares a key, so an equality match on keys finds every link and
a bit count confirms it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.llm.components import connected_components
from kgframe.llm.store import stored

SEED = 42
BITS = 64
#: Shingles hashed at once, so that memory does not follow the length of a text.
BLOCK = 1 << 15
#: Fingerprints under one key that one task compares; larger keys are dealt out in blocks.
KEY_BLOCK = 20_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a UTF-8 text; 0 without words."""
    words = (text or b"").lower().split()  # on bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:len(words) - width])]
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts[at:at + BLOCK], ends[at + width - 1:])])
        ones += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; a null text has fingerprint 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _masks(max_distance: int) -> list[int]:
    """For each bit, its segment without that bit, as a signed long."""
    segments = max_distance // 2 + 1
    cuts = [BITS * i // segments for i in range(segments + 1)]
    masks = []
    for low, high in zip(cuts, cuts[1:]):
        segment = (1 << high) - (1 << low)
        masks += [segment & ~(1 << b) for b in range(low, high)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(keys: np.ndarray, values: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between values of equal keys, enough to connect all that are linked. keys: sorted."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat((sizes > 1) & (sizes <= 8), sizes)
    k, v = keys[small], values[small]
    for lag in range(1, 8):
        near = (k[lag:] == k[:-lag]) & (np.bitwise_count(v[lag:] ^ v[:-lag]) <= max_distance)
        yield v[:-lag][near], v[lag:][near]
    for i in np.flatnonzero(sizes > 8):
        rest = np.unique(values[starts[i]:starts[i] + sizes[i]])
        queue: list[np.uint64] = []
        while len(rest):  # breadth first: each value is reached once, over one link
            if not queue:
                queue, rest = [rest[0]], rest[1:]
            one = queue.pop(0)
            near = np.bitwise_count(rest ^ one) <= max_distance
            if near.any():
                found = rest[near]
                yield np.full(len(found), one), found
                queue.extend(found)
                rest = rest[~near]


def linked_fingerprints(values: DataFrame, max_distance: int = 4) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct ``fingerprint`` values that connect all linked ones.

    Not every link is listed: within one key, a link between values that others already
    connect is left out, so a dense group of n near copies gives about n pairs, not n * n.
    """
    masks = F.array(*[F.lit(m) for m in _masks(max_distance)])
    masked = lambda bit: F.xxhash64(bit, F.col("fingerprint").bitwiseAND(F.element_at(masks, bit + 1)))
    keyed = values.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1)))).select(masked(F.col("bit")).alias("key"), "fingerprint")

    # A key has no more members than the values of its segment with the bit set or cleared.
    segments = F.array(*[F.lit(m) for m in sorted({m | (1 << b) if b < 63 else m - (1 << 63) for b, m in enumerate(_masks(max_distance))})])
    common = (values.select(F.explode(segments).alias("segment"), "fingerprint")
              .groupBy("segment", F.col("fingerprint").bitwiseAND(F.col("segment")).alias("fingerprint")).count().where(F.col("count") > KEY_BLOCK // 2))
    bit = F.posexplode(masks).alias("bit", "mask")
    hot = (common.select("segment", "fingerprint", "count", bit).where(F.col("mask").bitwiseAND(F.col("segment")) == F.col("mask"))
           .groupBy(F.xxhash64("bit", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key")).agg(F.ceil(F.sum("count") / KEY_BLOCK).alias("blocks")).where("blocks > 1"))
    hot = stored(hot, "hot-keys")
    keyed = keyed.withColumn("part", F.lit(0))
    if not hot.isEmpty():
        # Every two blocks of a hot key meet in a task of their own.
        block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))
        dealt = keyed.join(hot, "key").select("key", "fingerprint", "blocks", block.alias("block"), other.alias("other"))
        dealt = dealt.select("key", "fingerprint", (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).cast("int").alias("part"))
        keyed = keyed.join(hot, "key", "left_anti").union(dealt)
        keyed = keyed.withColumn("key", F.when(F.col("part") > 0, F.xxhash64("key", "part")).otherwise(F.col("key")))
    keyed = keyed.select("key", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the last key, which may go on

        def links(k: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
            pairs = np.concatenate([np.stack(p, axis=1) for p in _links(k, v, max_distance)])
            pairs = np.unique(pairs, axis=0).view(np.int64) if len(pairs) else pairs.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            k, v = batch["key"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
            if not len(k):
                continue
            cut = int(np.searchsorted(k, k[-1]))
            if cut:
                yield links(np.concatenate([x for x, _ in held] + [k[:cut]]), np.concatenate([x for _, x in held] + [v[:cut]]))
                held = []
            held.append((k[cut:].copy(), v[cut:].copy()))
        if held:
            yield links(np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held]))

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Two documents are linked if their fingerprints differ by ``max_distance`` bits or fewer;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the own one included.
    Null and empty texts have fingerprint 0 and link like any other. Equal rows get equal
    results. A null ``doc_id`` is never a ``component_id`` unless its component has no other.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
