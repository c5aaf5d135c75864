"""Exact token counts of whole texts, however long.

A huge text is encoded in overlapping chunks. Two neighbouring chunks are spliced where both
start a new piece of text (a word, in most vocabularies) at the same character. Pieces are
found from left to right and encoded one by one, so from a common start on both chunks agree
with the encoding of the whole text. If an overlap has no such place, it is widened, up to the
whole chunk, which then doubles.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of a chunk, and of the overlap of two chunks at first.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: Characters beside a cut whose pieces may differ from those of the whole text.
MARGIN = 64
#: Words whose counts a task remembers, in each of two generations.
REMEMBERED = 500_000
#: Texts whose new words are encoded together.
TOGETHER = 256


def _piece_starts(encoding, begin: int) -> tuple[np.ndarray, np.ndarray]:
    """The characters where pieces start and the index of each piece's first token."""
    pieces = np.array([-1 if w is None else w for w in encoding.word_ids], dtype=np.int64)
    first = np.flatnonzero(np.diff(pieces, prepend=-1))
    return np.array([start for start, _ in encoding.offsets], dtype=np.int64)[first] + begin, first


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP, margin: int = MARGIN) -> int:
    """Number of tokens of ``text``, encoded about ``chunk`` characters at a time."""
    total = counted = begin = 0  # counted: tokens of the current chunk that are in the total already
    end = chunk
    left = tokenizer.encode(text[:end], add_special_tokens=False)
    while end < len(text):
        wide, next_end = overlap, end + chunk
        ends, in_left = _piece_starts(left, begin)
        while True:
            next_begin = max(begin, end - wide)
            if next_begin == begin:  # no splice: the same chunk again, twice as long
                next_end = end + max(chunk, end - begin)
                right = tokenizer.encode(text[begin:next_end], add_special_tokens=False)
                at, next_counted = counted, counted
                break
            safe = (ends >= next_begin + margin) & (ends < end - margin) & (in_left >= counted)
            if safe.any():  # else the next chunk has nothing to meet there
                right = tokenizer.encode(text[next_begin:next_end], add_special_tokens=False)
                starts, in_right = _piece_starts(right, next_begin)
                _, i, j = np.intersect1d(ends[safe], starts, return_indices=True)
                if len(i):
                    at, next_counted = int(in_left[safe][i[-1]]), int(in_right[j[-1]])
                    break
            wide *= 2
        total += at - counted
        left, begin, counted, end = right, next_begin, next_counted, next_end
    return total + len(left) - counted


class TokenCounter:
    """Counts tokens as the tokenizer of the given JSON would, without added special tokens."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pieces = self.tokenizer.pre_tokenizer
        #: True if white space ends up in no token, so that words can be encoded alone.
        self.words_apart = pieces is not None and not pieces.pre_tokenize_str(" \t\n\v\f\r ") and len(pieces.pre_tokenize_str("a a")) == 2 and pieces.pre_tokenize_str("a a")[1][0] == pieces.pre_tokenize_str("a")[0][0]
        self.known: dict[bytes, int] = {}
        self.older: dict[bytes, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        out = [0] * len(texts)
        short = [i for i, text in enumerate(texts) if len(text) <= CHUNK]
        for i in set(range(len(texts))).difference(short):
            out[i] = count_in_chunks(self.tokenizer, texts[i])
        for at in range(0, len(short), TOGETHER):
            some = short[at:at + TOGETHER]
            counts = self._by_word([texts[i] for i in some]) if self.words_apart else map(len, self.tokenizer.encode_batch_fast([texts[i] for i in some], add_special_tokens=False))
            for i, n in zip(some, counts):
                out[i] = n
        return out

    def _by_word(self, texts: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        split = [text.encode("utf-8", "surrogatepass").split() for text in texts]
        new = set().union(*split).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        new = list(new - again)
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast([w.decode("utf-8", "surrogatepass") for w in new], add_special_tokens=False))))
        return [sum(map(self.known.__getitem__, words)) for words in split]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The JSON of a tokenizer file, read where the query starts; tasks get its text."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row; a null text counts as empty.

    Special tokens' strings inside a text are handled as the tokenizer does by default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            counts = counter.count(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
