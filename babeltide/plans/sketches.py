"""Approximate summaries with stated error bounds, and review samples.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, quantiles use Greenwald-Khanna summaries
(``percentile_approx``) with an accuracy of 1/10000 of the rank; both are
mergeable partial aggregates, so a hot language or account is summarised
on many tasks before one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babeltide.functions.text import char_windows, code_points
from babeltide.operators.ranking import top_k_per_group
from babeltide.plans import common

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_sentences_per_language(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct sentences per split and resolved language."""
    space = common.label_space(spark, base)
    rows = common.corpus(spark, base).withColumn("code", space.resolve("label"))
    return rows.groupBy("split", "code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("sentence", DISTINCT_RSD).cast("double").alias("est_distinct"),
    )


def approx_distinct_accounts_per_language(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct sender accounts per detected language."""
    t = common.tagged_latest(spark, base, 1, extra=["account_id"])
    return t.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("account_id", DISTINCT_RSD).cast("double").alias("est_accounts"),
    )


def approx_top_windows_per_language(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Most frequent character windows per labelled language of the training corpus.

    Counts are combined map-side before the shuffle and the top k per
    language is found in two salted stages, so the estimate carries no
    counting error at all (well inside the allowed bound)."""
    space = common.label_space(spark, base)
    train = common.corpus_split(spark, base, "train").withColumn("code", space.resolve("label"))
    train = train.where(F.col("code") != space.sentinel)
    counts = (
        train.select("code", F.explode(char_windows("sentence")).alias("token"))
        .groupBy("code", "token")
        .agg(F.count(F.lit(1)).alias("est_n"))
    )
    top = top_k_per_group(counts, ["code"], [F.col("est_n").desc(), F.col("token")], k, "token")
    return top.select("code", "token", "est_n")


def approx_body_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Body-length quantiles (p50, p90, p99) per detected language."""
    t = common.tagged_latest(spark, base, 1).where(F.col("body").isNotNull())
    q = F.percentile_approx(code_points("body"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = t.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"),
        q.alias("q"),
        F.max(code_points("body")).cast("bigint").alias("max_len"),
    )
    return per.select(
        "lang", "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        "max_len",
    )


def sample_per_language(spark: SparkSession, base: str, size: int = 50, seed: int = 7) -> DataFrame:
    """Up to ``size`` latest messages per detected language, drawn uniformly.

    Each message gets a seeded pseudo-random priority; the ``size`` smallest
    priorities of a language are a uniform sample without replacement.  The
    selection runs in two salted stages, so a dominant language is not
    ranked in one task."""
    t = common.tagged_latest(spark, base, 1)
    prio = F.xxhash64(F.col("sub_id"), F.lit(seed))
    ranked = top_k_per_group(
        t.withColumn("__prio", prio), ["lang"], [F.col("__prio"), F.col("sub_id")], size, "sub_id"
    )
    return ranked.select("sub_id", "lang", "body")
