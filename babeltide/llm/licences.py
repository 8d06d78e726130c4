"""Licence notices found by diagonal voting.

Every run of ``GRAM`` words of every text is hashed and joined to the same
runs of known licence phrases and notices.  A match at word p of a text and
word q of a template votes for the diagonal p - q: a passage copied word for
word puts all its votes on one diagonal, and inserted or missing words shift
later votes to a neighbouring one.  Neighbouring diagonals are merged and the
merged span is accepted if it covers enough of the template within a plausible
length.  Short phrases must match completely, on a single diagonal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from babeltide.llm.shared import let

GRAM = 3

#: A word is a run of digits, letters and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence: the words, and the label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Standard notices, as their licences word them.
NOTICES = {
    "gpl-3": "licensed under the gnu general public license version 3",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
    "apache-2": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc-by-sa": "licensed under a creative commons attribution sharealike",
}

_END = "end of text"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _grams(words: Column) -> Column:
    """A hash per word: of it and the words after it."""
    return let(words, lambda w: F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, GRAM)])))


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``gram, template, label, exact, size, at``: all word runs of all
    templates, ``size`` of them in each.  The table is as small as the texts
    given, which are meant to be notices of a few hundred words."""
    rows = [(i, label, True, text) for i, (text, label) in enumerate(phrases.items())]
    rows += [(len(phrases) + i, label, False, text) for i, (label, text) in enumerate(notices.items())]
    if any(len(text.split()) < GRAM for *_, text in rows):
        raise ValueError(f"a template needs {GRAM} words at least")
    given = spark.createDataFrame(rows, "template int, label string, exact boolean, text string")
    full = given.withColumn("grams", _grams(words_of(F.col("text")))).withColumn("size", F.size("grams") - (GRAM - 1))
    runs = full.select(F.posexplode(F.slice("grams", F.lit(1), F.col("size"))).alias("at", "gram"), "template", "label", "exact", "size")
    end = spark.range(1).select(
        F.lit(0).alias("at"), F.xxhash64(F.lit(_END)).alias("gram"), F.lit(-1).alias("template"),
        F.lit(None).cast("string").alias("label"), F.lit(False).alias("exact"), F.lit(1).alias("size"),
    )
    return runs.unionByName(end)


def scan(
    df: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
    key: str = "doc_id", text: str = "text", drift: int = 4, coverage: float = 0.6,
) -> DataFrame:
    """One row per row of ``df``: ``key, n_words``; ``n_phrases, first_word,
    last_word, phrase_labels`` for complete phrases; ``labels`` of these and of
    accepted notices; ``score``, the largest part of a template that was found.

    Diagonals up to ``drift`` words apart are merged, and a notice counts from
    ``coverage`` of its word runs.  An end mark after the last word keeps texts
    without any match in the result: null and empty texts have no words, no
    labels and score 0.  Repeated rows are scanned each."""
    runs = F.concat(_grams(words_of(F.col(text))), F.array(F.xxhash64(F.lit(_END))))
    rows = df.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), runs.alias("runs"))
    placed = rows.select("key", "row", F.posexplode("runs").alias("pos", "gram"))
    hits = placed.join(F.broadcast(templates(df.sparkSession, phrases, notices)), "gram")
    diagonals = hits.groupBy("row", "key", "template", "label", "exact", "size", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last")
    )
    # merge neighbours: a new span starts where a diagonal is far from the one before it
    ordered = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(ordered) > drift), F.lit(True))
    numbered = diagonals.withColumn("starts", apart.cast("int")).withColumn("span", F.sum("starts").over(ordered))
    spans = numbered.groupBy("row", "key", "template", "label", "exact", "size", "span").agg(
        F.sum("votes").alias("votes"), F.min("diagonal").alias("start"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    part = F.least(F.col("votes") / F.col("size"), F.lit(1.0))
    length = F.col("last") - F.col("first") + 1
    sound = F.when(F.col("exact"), F.col("votes") == F.col("size")).otherwise((part >= coverage) & (length <= 2 * F.col("size") + drift))
    judged = spans.withColumn("part", part).withColumn("sound", sound & (F.col("template") >= 0))
    phrase = F.col("sound") & F.col("exact")
    joined = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")
    return judged.groupBy("row", "key").agg(
        F.max(F.when(F.col("template") < 0, F.col("start"))).cast("long").alias("n_words"),
        F.count_if(phrase).alias("n_phrases"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        joined(phrase).alias("phrase_labels"),
        joined(F.col("sound")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("template") >= 0, F.col("part"))), F.lit(0.0)).alias("score"),
    ).drop("row")
