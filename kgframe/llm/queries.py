"""The corpus operators applied to whole tables: each job takes a session and an input folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.llm import clustering, decontamination, divergence, language, licenses, lines, mixing, quality, sharding, simhash, substrings, tokens, urls

#: Hosts and paths with a known verdict.
URL_RULES = {"net/": urls.BLOCK, "example.net/en/": urls.ALLOW, "example.com/de/": urls.BLOCK, "org/fr/": urls.ALLOW}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = language.learn_languages(docs.where(~language.held_out(F.col("doc_id"))))
    judged = language.identify_languages(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources have."""
    return lines.remove_boilerplate(_table(spark, folder, "documents"), least_sites=10, site="source")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that an earlier one has."""
    kept = substrings.remove_repeats(_table(spark, folder, "documents"), length=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most_repeats=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document; documents labelled good and not toxic are trusted."""
    docs = _table(spark, folder, "documents")
    trusted = _table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return quality.judge_quality(docs, quality.learn_quality(docs, trusted))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark passages found in it."""
    return decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=13, one_in=20)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document in the vocabulary word_bpe_49k.json of the folder TOKENIZER_DIR."""
    vocabulary = tokens.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokens.token_counts(_table(spark, folder, "documents"), vocabulary, limit=2048)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and the place in it of every document."""
    return sharding.shard_table(_table(spark, folder, "documents"), shards=8)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable embedding vector of 64 components."""
    return clustering.cluster_vectors(_table(spark, folder, "embeddings"), components=64, clusters=16, rounds=3)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each source off."""
    return divergence.source_divergence(_table(spark, folder, "documents"), least_docs=10, top_terms=10)
