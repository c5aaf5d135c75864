"""Sharding by rendezvous hashing.

Every shard draws a score from the record's key and its own number, and the highest score
takes the record. A shard that joins or leaves changes no other shard's scores, so only
the records that it wins or held move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.llm.store import stored
from kgframe.llm.totals import with_running_total


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that takes a record; a shard's share follows its weight.

    key: any column that never changes for a record. Null keys all go to one shard. A shard of
    weight 0 takes nothing.
    """
    def score(shard: int, weight: float) -> Column:
        # A draw in (0, 1); the logarithm makes the chance to win proportional to the weight.
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(-float(weight)) / F.log(draw)).alias("score"), F.lit(-shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights) if w > 0]
    if not scores:
        raise ValueError("at least one shard needs a weight over 0")
    return (-F.array_max(F.array(*scores))["shard"]).cast("int")


def shard_table(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Where each document goes: one row per row of ``docs``, with ``doc_id`` as its key.

    ``size`` is the UTF-8 length of the text plus 1, ``text_crc32`` the checksum of its bytes (0
    for a null text), ``slot`` the record's place in its shard, without gaps from 0, and
    ``grown_shard`` its shard if there were one more. Rows that share a ``doc_id`` share a shard.
    """
    key = F.col("doc_id").cast("string")
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = stored(docs.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
                                rendezvous_shard(key, [1.0] * shards).alias("shard"), rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"), F.lit(1).alias("one")), "shards")
    slots = with_running_total(placed, "shard", ["doc_id", "text_crc32", "size"], "one", "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", F.col("before").cast("long").alias("slot"), "grown_shard")
