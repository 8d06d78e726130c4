"""The operations of this package applied to whole tables.

Each job takes ``(spark, tables_dir)``, reads its table whole and returns one
row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babeltide.llm import (
    bpe, compression_quality, fill_in_middle, filter_audit, licences, mixing, quality_rules, secrets, simhash, suffix_tree_lm,
    token_files, toxicity, vector_neighbours,
)
from babeltide.llm.shared import held_out, stored
from babeltide.session import run_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def quality_by_adaptive_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    judged = quality_rules.judge_documents(documents(spark, tables_dir))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(F.col("key").alias("doc_id"), *base, "n_lines", *[f"max_{m}" for m in quality_rules.MEASURES])


def near_duplicates_by_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its near-copies."""
    found = simhash.groups(documents(spark, tables_dir), shingle=3, max_bits=2)
    return found.select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def mix_by_source_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, and the words that makes."""
    planned = mixing.plan(documents(spark, tables_dir), weights=(1, 2, 3), most=3)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select(F.col("key").alias("doc_id"), "size", "source_size", "target", taken, "copies")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, or else in the folder that the
    environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return bpe.round_trip(documents(spark, tables_dir), vocabulary("word_bpe_49k.json"))


def labels_to_learn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows outside the third of all ids kept for testing."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").where(~held_out(F.col("doc_id"), 3, 1))


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted")
    return scores.select(F.col("key").alias("doc_id"), held_out(F.col("key"), 3, 1).alias("held_out"), "score", predicted)


def toxicity_by_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = documents(spark, tables_dir)
    return _scored(toxicity.score(docs, toxicity.fit(docs, labels_to_learn(spark, tables_dir))), 0.7)


def quality_by_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = documents(spark, tables_dir)
    return _scored(compression_quality.score(docs, compression_quality.fit(docs, labels_to_learn(spark, tables_dir))), 0.5)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licences.scan(documents(spark, tables_dir))
    renamed = {"key": "doc_id", "n_phrases": "n_base", "phrase_labels": "base_labels"}
    return found.withColumnsRenamed(renamed).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possible secret in the documents and how likely it is real.  The
    secrets themselves stay out of the result, and so do digests, from which
    short ones could be guessed."""
    found = secrets.scan(documents(spark, tables_dir))
    return found.select(F.col("key").alias("doc_id"), "word_no", *secrets.FEATURES, "score", (F.col("score") >= 0.5).alias("is_secret"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them."""
    docs = documents(spark, tables_dir)
    tested = held_out(F.col("doc_id"), 7, 2)
    scores = suffix_tree_lm.score_all(docs, ~tested)
    renamed = scores.withColumnRenamed("key", "doc_id")
    return renamed.select("doc_id", tested.alias("held_out"), *scores.columns[1:])


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    found = vector_neighbours.groups(vectors, least=0.93)
    kept = (F.col("key") == F.col("component")).alias("kept")
    return found.select(F.col("key").alias("vec_id"), "n_links", F.col("component").alias("component_id"), kept)


def fill_in_middle_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill in its middle, and put
    back; digests stand for both texts."""
    arranged = fill_in_middle.arranged(documents(spark, tables_dir), seed=42, rate=50, spm_rate=80)
    back = fill_in_middle.restored(arranged.withColumn("output_sha256", F.sha2("output", 256)))
    return back.select(
        F.col("key").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2("text", 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source in every order:

    A: under 50 words; B: under 65 % distinct words; C: over 5 % capitals;
    D: markup symbols; E: the text of a document with a smaller id."""
    share = lambda part, whole, percent: 100 * F.col(part) - percent * F.col(whole)
    fails = {
        "A": F.col("n_words") < 50, "B": share("n_distinct", "n_words", 65) < 0,
        "C": share("n_capitals", "n_chars", 5) > 0, "D": F.col("n_symbols") > 0,
    }
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, tables_dir).select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), "text"
    )
    judged = filter_audit.measured(rows).select("doc_id", "part", "digest", *[c.alias(f"fails_{f}") for f, c in fails.items()])
    marked = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    groups = ["part", *[f"fails_{f}" for f in fails], "good", "toxic"]
    known = stored(judged, "judged").join(marked, "doc_id", "left").fillna(False, ["good", "toxic"])
    counted = filter_audit.repeats_counted(stored(known, "judged_and_labelled"), "digest", "doc_id", groups)
    of = lambda mark: F.when(F.col(mark), F.col("n")).otherwise(0)
    failed = {f: F.col(f"fails_{f}") for f in fails} | {"E": F.col("repeats")}
    return filter_audit.interactions(counted, failed, "part", {"n": F.col("n"), "good": of("good"), "toxic": of("toxic")})


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, written to binary files and read back."""
    folder = run_path(spark, "llm", "token_files")
    token_files.write(documents(spark, tables_dir), folder, vocabulary("word_bpe_49k.json"), end=1)
    return token_files.read(spark, folder).select(
        F.col("key").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
