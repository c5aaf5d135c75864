"""Mixing sources to target weights with integer quotas of equal-token blocks.

Targets come from the sources' weights. The Sainte-Laguë method then hands out blocks one by
one to the source with the highest quotient ``target / (2 * blocks so far + 1)``. As it never
takes a block back when more are handed out, the blocks also split into shards that each hold
the mix. Every source's documents stand in a seeded order and are read block by block, from the
start again once all are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgframe.llm.store import stored
from kgframe.llm.totals import with_running_total

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Add ``target``: the words wanted from each source.

    sources: ``source`` and ``source_size``. The weights go to the sources by name in code point
    order, null last, and repeat. Together the targets are ``share`` times all sizes; a target
    stops at ``most_repeats`` times its source's size and the excess goes to the others by weight.
    """
    every = Window.partitionBy()
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1))
    weighted = weighted.withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    # In order of the ratio at which a source is full, the level of the others rises up to the last full one.
    filling = every.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    return levels.withColumn("target", F.least("most", F.col("weight") * F.max("level").over(every))).drop("weight", "most", "level")


def block_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """``(group, shard, blocks)``: whole blocks that each source gives to each shard.

    targets: ``group`` and ``target``. Shard s ends where the first (s + 1) / shards of all blocks
    do. For each such end, all blocks that no other source can contest are handed out at once and
    only the last few, about two a source, are ranked by their quotients.
    """
    every = Window.partitionBy()
    ends = (targets.withColumns({"total": F.sum("target").over(every), "sources": F.count("*").over(every)}).where("total > 0")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .withColumn("end", F.round(F.round(F.col("total") / block_words) * (F.col("shard") + 1) / shards)))
    seats = lambda blocks: F.floor(F.col("target") / F.col("total") * F.greatest(blocks, F.lit(0)) + 0.5)
    ends = ends.withColumns({"sure": seats(F.col("end") - F.col("sources") / 2 - 1), "most": seats(F.col("end") + F.col("sources") / 2 + 1)})
    ends = ends.withColumn("open", F.col("end") - F.sum("sure").over(Window.partitionBy("shard")))
    contested = ends.where("most > sure").select("group", "shard", "open", "target", F.explode(F.sequence("sure", F.col("most") - 1)).alias("has"))
    quotient = F.col("target") / (2 * F.col("has") + 1)
    won = (contested.withColumn("rank", F.row_number().over(Window.partitionBy("shard").orderBy(quotient.desc(), "group", "has")))
           .where("rank <= open").groupBy("group", "shard").agg(F.count("*").alias("won")))
    upto = ends.join(won, ["group", "shard"], "left").withColumn("upto", F.col("sure") + F.coalesce("won", F.lit(0)))
    before = F.coalesce(F.lag("upto").over(Window.partitionBy("group").orderBy("shard")), F.lit(0))
    return upto.select("group", "shard", (F.col("upto") - before).cast("long").alias("blocks"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2,
                block_words: int = 128, shards: int = 8, seed: str = "mix") -> DataFrame:
    """How much of each document the mix takes: one row per row of ``docs``.

    Returns ``doc_id``, ``size`` (words of the text, 0 if null), ``source_size``, ``target``, and
    ``taken``, the words taken with repeats counted, at most ``most_repeats`` times ``size``,
    ``mix_start``, where the document starts in its source's stream of words, and ``shard_words``,
    how many of the taken words go to each shard: the stream is cut into the shards' blocks, one
    shard after the other. A null source is a source of its own. The order follows ``doc_id`` and
    the seed alone, so reruns agree.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # joins drop null keys
    sized = stored(docs.select("doc_id", "source", group.alias("group"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("group", "source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, share, most_repeats), "targets")
    quotas = block_quotas(targets, block_words, shards).groupBy("group")
    # Where each shard's blocks end in the stream of the source.
    blocks = quotas.agg(*[F.sum(F.when(F.col("shard") <= s, F.col("blocks")).otherwise(0)).alias(f"upto_{s}") for s in range(shards)])
    ends = [F.least(F.coalesce(f"upto_{s}", F.lit(0)) * block_words, F.col("source_size") * most_repeats) for s in range(shards)]
    about = targets.join(blocks, "group", "left").select("group", "source_size", "target", F.array(*ends).alias("ends"))
    rows = with_running_total(sized, "group", ["doc_id", "size"], "size", seed, about)

    def words_before(end: Column) -> Column:
        """The document's words in the first ``end`` words of the stream."""
        passes = F.when(F.col("source_size") > 0, F.floor(end / F.col("source_size"))).otherwise(0)
        rest = end - passes * F.col("source_size")
        return (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("before")))).cast("long")

    rows = rows.withColumn("upto", F.transform("ends", words_before))
    each = F.transform("upto", lambda words, s: words - F.when(s > 0, F.get("upto", s - 1)).otherwise(0))
    return rows.select("doc_id", "size", "source_size", "target", F.get("upto", F.lit(shards - 1)).alias("taken"),
                       F.col("before").cast("long").alias("mix_start"), each.alias("shard_words"))
