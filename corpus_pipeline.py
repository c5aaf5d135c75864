"""Prepares the table ``documents`` for training: each stage reads what the one before has kept.

``run(spark, folder)`` applies the stages; each result is written as Parquet under
``spark.checkpoint.dir`` and read again, so a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.llm.decontamination import find_contamination
from kgframe.llm.language import UNDETERMINED, identify_languages, learn_languages
from kgframe.llm.mixing import mix_sources
from kgframe.llm.sharding import rendezvous_shard
from kgframe.llm.simhash import near_duplicates
from kgframe.llm.store import stored

#: Share of a text's n-grams that its language has to contain. Texts in a learned language reach 0.4.
LEAST_LANGUAGE_SCORE = 0.2
SHARDS = 8


def _numbered(docs: DataFrame) -> DataFrame:
    """Give each row a number of its own, ``__row``, as ids can be missing or repeat. Stored, so that it stays."""
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are null, have no letter or are in none of the languages that ``lang`` names."""
    judged = identify_languages(docs.select(F.struct("*").alias("row"), "text"), learn_languages(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of a group in which no document has an id, one stays too.
    """
    rows = _numbered(docs)
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), shingle_words=4, max_distance=4)
    members = rows.select("__row", "doc_id").join(groups.select(F.col("doc_id").alias("__row"), "component_id"), "__row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "__row")).alias("first")).select("first.*")
    return rows.join(first.select("__row"), "__row", "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents of which passages of the table ``benchmark`` make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = _numbered(docs)
    found = find_contamination(rows.select(F.col("__row").alias("doc_id"), "text"), benchmark).where("contaminated")
    return rows.join(found.select(F.col("doc_id").alias("__row")), "__row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop whole documents so that the sources come near their share of the mix.

    A document that the mix takes in full once or twice has one or two rows; where it takes a part,
    the nearest whole number counts. Documents without words are not taken. Rows without an id are
    taken one by one.
    """
    rows = _numbered(docs).withColumn("__id", F.coalesce(F.col("doc_id").cast("long"), -1 - F.col("__row")))
    taken = mix_sources(rows.withColumn("doc_id", F.col("__id"))).where("taken > 0").groupBy(F.col("doc_id").alias("__id")).agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("__copies"))
    return (rows.join(taken.where("__copies > 0"), "__id")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``shard``, which the document's id alone decides; a column of that name is replaced."""
    return docs.withColumn("shard", rendezvous_shard(F.col("doc_id").cast("string"), [1.0] * SHARDS))


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
