"""License notices in texts, found by diagonal voting.

Every three consecutive words of a text meet the equal ones of all known notices. A pair votes for
the diagonal that it lies on: its place in the text minus its place in the notice. A notice that
stands in the text word by word puts all its votes on one diagonal; inserted and missing words move
some to diagonals nearby, which are merged before the span is verified. Everything runs as built-in
functions, and no text leaves its row.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word of a text whose A-Z are lower-cased, and one of a text as it is.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Diagonals at most so far apart belong to one span: words that may be inserted or missing in a row.
GAP = 3
#: Share of a notice's word triples that a span has to hold, and its greatest length, in notices.
LEAST_SHARE, MOST_LENGTH = 0.75, 2

#: Phrases that name a license wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: The notices that the licenses' authors ask to attach, and common short forms.
NOTICES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "apache-2": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS,"
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "licensed under the BSD License",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "gpl": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "licensed under the GNU General Public License",
    ],
    "lgpl": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "licensed under the GNU Lesser General Public License",
    ],
    "mpl-2": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "cc-by": [
        "Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc": [
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
    ],
}


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def _with_triples(rows: DataFrame, keep: Sequence[str], place: str) -> DataFrame:
    """One row for each triple of ``text``: keep, its place, its hash and its words."""
    following = [F.slice("words", start, F.greatest(F.size("words") - start + 1, F.lit(0))) for start in (2, 3)]
    triples = F.arrays_zip(F.col("words").alias("a"), following[0].alias("b"), following[1].alias("c"))  # the last two are incomplete
    exploded = rows.select(*keep, _words(F.col("text")).alias("words")).select(*keep, F.posexplode(triples).alias(place, "triple"))
    words = [F.col("triple")[name].alias(name) for name in ("a", "b", "c")]
    return (exploded.select(*keep, place, *words).where("c is not null")
            .select(*keep, place, F.xxhash64("a", "b", "c").alias("hash"), "a", "b", "c"))


def notice_table(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, Sequence[str]]) -> DataFrame:
    """The word triples of all phrases and notices: ``notice, label, phrase, triples, notice_at, hash, a, b, c``."""
    known = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for label, texts in notices.items() for text in texts]
    rows = json.dumps([{"notice": i, "text": text, "label": label, "phrase": phrase} for i, (text, label, phrase) in enumerate(known)])
    listed = spark.range(1).select(F.inline(F.from_json(F.lit(rows), "array<struct<notice:int,text:string,label:string,phrase:boolean>>")))
    listed = listed.withColumn("triples", F.size(_words(F.col("text"))) - 2)
    return _with_triples(listed, ["notice", "label", "phrase", "triples"], "notice_at")


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)`` for every row.

    phrases: texts of three words or more and the label that each gives wherever its words stand
    consecutively. ``n_base`` counts these places, ``first_word`` and ``last_word`` are the first word
    of the first and of the last one (null without any). notices: longer texts by label, found with
    some words changed too. ``score`` is the largest share of a found notice's or phrase's triples that
    the text holds; 0 without any. Labels are distinct, sorted and joined by commas. Words are runs of
    letters, digits and characters beyond ASCII, with A-Z lower-cased. A null text counts as empty.
    Rows may repeat, and ids may be null or shared by different texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    row, equal = ["doc_id", "text_hash"], ["hash", "a", "b", "c"]
    # A notice's places are few, so repeated rows, whose votes meet here, count once.
    votes = (_with_triples(rows, row, "at").join(notice_table(docs.sparkSession, phrases, notices), equal)
             .groupBy(*row, "notice", "label", "phrase", "triples", (F.col("at") - F.col("notice_at")).alias("diagonal"))
             .agg(F.collect_set("notice_at").alias("held"), F.min("at").alias("first"), F.max("at").alias("last")))

    in_order = Window.partitionBy(*row, "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("phrase"), 0).otherwise(GAP), F.lit(True))
    spans = (votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(in_order))
             .groupBy(*row, "notice", "label", "phrase", "triples", "span")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("held"), F.min("first").alias("first"), F.max("last").alias("last")))
    share = F.col("held") / F.col("triples")
    whole = F.when(F.col("phrase"), F.col("held") == F.col("triples")).otherwise(
        (share >= LEAST_SHARE) & (F.col("last") - F.col("first") < MOST_LENGTH * F.col("triples")))

    base = F.col("phrase")
    labels = lambda of: F.array_join(F.array_sort(F.collect_set(of)), ",")
    found = spans.where(whole).groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first"))).alias("first_word"), F.max(F.when(base, F.col("first"))).alias("last_word"),
        labels(F.when(base, F.col("label"))).alias("base_labels"), labels("label").alias("labels"), F.max(share).alias("score"))
    counted = rows.select(*row, F.regexp_count("text", F.lit(ANY_WORD)).cast("long").alias("n_words"))
    return (counted.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long").alias("first_word"),
                    F.col("last_word").cast("long").alias("last_word"), F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))
