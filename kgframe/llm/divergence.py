"""How far the vocabularies of a language's sources lie apart, and the terms that set a source off.

Terms are counted by packing: a term of up to 16 bytes becomes one or two machine words, which are
radix-sorted and counted in runs; longer terms are sorted as bytes, in buckets of similar length. Each
task counts its texts in pieces, and Spark adds up the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgframe.llm.store import stored

#: Bytes of text that are counted together.
PIECE = 1 << 23
#: Rows of term counts that one task compares, and cells of its table that it fills at once.
BUCKET_ROWS, CELLS = 200_000, 1 << 22
#: Terms listed for each source.
TOP_TERMS = 10

_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_COUNTS = "lang string, source string, term binary, count long, docs long"


def _packed(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start as one number that sorts like the bytes."""
    loaded = np.lib.stride_tricks.sliding_window_view(data, 8)[starts].view(">u8").ravel().astype(np.uint64)
    unused = (64 - 8 * sizes).astype(np.uint64)
    return loaded >> unused << unused


def _radix_order(words: list[np.ndarray]) -> np.ndarray:
    """A stable order by the words, the first one leading, 16 bits at a time."""
    order = None
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = np.argsort(digit, kind="stable") if order is None else order[np.argsort(digit[order], kind="stable")]
    return np.arange(len(words[0])) if order is None else order


def _runs(columns: list[np.ndarray], group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal neighbours: the first place of each run, its length and the number of its documents."""
    new = np.ones(len(doc), dtype=bool)
    new[1:] = group[1:] != group[:-1]
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    new_doc = new.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(doc))), np.add.reduceat(new_doc, first, dtype=np.int64) if len(first) else first


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(group, term, occurrences, documents)`` of all terms in texts that are sorted by group.

    A term is a run of letters A-Z, a-z and characters beyond ASCII, with A-Z lower-cased.
    """
    data = _LOWER[np.frombuffer(b" ".join([*texts, bytes(16)]), dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(_IN_TERM[data], prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum([len(text) + 1 for text in texts])
    doc = np.searchsorted(ends, starts, side="right")
    group = groups[doc]

    for least, most in ((1, 8), (9, 16)):
        some = np.flatnonzero((sizes >= least) & (sizes <= most))
        if len(some):
            words = [_packed(data, starts[some] + at, np.minimum(sizes[some] - at, 8)) for at in range(0, most, 8)]
            order = _radix_order(words)
            words = [word[order] for word in words]
            first, count, docs = _runs(words, group[some][order], doc[some][order])
            terms = np.ascontiguousarray(np.stack([word[first] for word in words], axis=1).astype(">u8")).view(f"S{most}").ravel()
            yield group[some][order][first], terms, count, docs
    most = 16
    while (sizes > most).any():
        least, most = most + 1, 2 * most
        some = np.flatnonzero((sizes >= least) & (sizes <= most))
        if len(some):
            terms = np.array([data[at:at + size].tobytes() for at, size in zip(starts[some], sizes[some])], dtype=f"S{most}")
            order = np.argsort(terms, kind="stable")
            terms = terms[order]
            first, count, docs = _runs([terms], group[some][order], doc[some][order])
            yield group[some][order][first], terms[first], count, docs


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, codes = {}, []
        for name in zip(batch["lang"].to_pylist(), batch["source"].to_pylist()):
            codes.append(names.setdefault(name, len(names)))
        order = np.argsort(codes, kind="stable")
        codes, texts = np.array(codes, dtype=np.int64)[order], batch["text"].take(pa.array(order))
        pieces = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // PIECE
        langs, sources = (pa.array([name[i] for name in names], pa.string()) for i in (0, 1))
        for rows in np.split(np.arange(len(codes)), np.flatnonzero(np.diff(pieces)) + 1):
            if len(rows):
                for group, term, count, docs in count_terms(texts.slice(rows[0], len(rows)).to_pylist(), codes[rows]):
                    group = pa.array(group)
                    yield pa.RecordBatch.from_arrays([langs.take(group), sources.take(group), pa.array(term, pa.binary()), pa.array(count, pa.int64()), pa.array(docs, pa.int64())],
                                                     ["lang", "source", "term", "count", "docs"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in parts of a thousand million, at least 1. Decimals keep it exact for any count."""
    part = ((count + 2).cast("decimal(28,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")).alias("part")
    whole = (total + 2 * terms).cast("decimal(28,0)")
    return F.when(whole > 0, F.call_function("div", part, whole).cast("long") + 1)


def _compare(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums of divergences over some terms of a language, for each two of its sources."""
    names, absent = sources["source"].to_pylist(), sources["absent"].to_numpy()
    place = {name: i for i, name in enumerate(names)}
    of_term = terms["term"].combine_chunks().dictionary_encode()
    column, row = of_term.indices.to_numpy(), np.array([place[s] for s in terms["source"].to_pylist()], dtype=np.int64)
    share, total = terms["share"].to_numpy(), np.zeros((len(names), len(names)), dtype=np.int64)
    width = max(1, CELLS // max(1, len(names)))
    for at in range(0, len(of_term.dictionary), width):
        some = (column >= at) & (column < at + width)
        shares = np.repeat(absent[:, None], min(width, len(of_term.dictionary) - at), axis=1)
        shares[row[some], column[some] - at] = share[some]
        for i in range(len(names) - 1):
            difference = shares[i + 1:] - shares[i]
            total[i, i + 1:] += (difference * difference // (shares[i + 1:] + shares[i])).sum(axis=1)
    total += total.T
    first, second = np.nonzero(~np.eye(len(names), dtype=bool))
    texts = pa.array(names, pa.string())
    return pa.table({"lang": pa.array([sources["lang"][0].as_py()] * len(first), pa.string()), "source": texts.take(pa.array(first)),
                     "item": texts.take(pa.array(second)), "value": pa.array(total[first, second])})


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: for every source of every language

    - part ``pair``: each other source of the language with the divergence of the two vocabularies,
    - part ``term``: the ``top_terms`` terms that are most overrepresented against the language.

    A language keeps the terms that ``least_docs`` of its documents have. A term's share p in a source,
    or q in the whole language, is smoothed and in parts of 10**9; the divergence is the sum of
    ``(p - q)**2 / (p + q)`` over the terms, each rounded down. Ranks start at 1 with the largest value;
    ties go by the item's bytes. Null texts, languages and sources count as empty texts. A source
    without terms still has its pairs.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = (rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count, _COUNTS)
              .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    of_term = Window.partitionBy("lang", "term")  # one row for each source
    kept = stored(counts.select("lang", "source", F.col("term").cast("string").alias("term"), "count", F.sum("count").over(of_term).alias("lang_count"),
                                F.sum("docs").over(of_term).alias("lang_docs"), (F.min("source").over(of_term) == F.col("source")).alias("once"))
                  .where(F.col("lang_docs") >= least_docs).drop("lang_docs"), "terms")

    langs = kept.groupBy("lang").agg(F.count_if("once").alias("terms"), F.sum("count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    sources = stored(sources.withColumn("absent", F.coalesce(_share(F.lit(0), F.col("total"), F.col("terms")), F.lit(1))), "sources")

    shares = kept.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("count"), F.col("total"), F.col("terms")))
    expected = _share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    over = shares.select("lang", "source", F.col("term").alias("item"), "share", expected.alias("expected")).where("share > expected")
    over = over.selectExpr("lang", "source", "item", "(share - expected) * (share - expected) div (share + expected) as value")

    buckets = kept.count() // BUCKET_ROWS + 1
    bucket = F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket")
    everywhere = sources.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket"))
    pairs = (shares.select("lang", bucket, "source", "term", "share").groupBy("lang", "bucket")
             .cogroup(everywhere.groupBy("lang", "bucket")).applyInArrow(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")).alias("rank")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", rank]
    return pairs.select(*columns("pair")).union(over.select(*columns("term")).where(F.col("rank") <= top_terms))
