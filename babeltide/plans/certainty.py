"""Tagging messages only where the detector is sure enough."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from babeltide.operators import detector as det
from babeltide.operators.tag_store import detector_digest
from babeltide.plans import common
from babeltide.session import job_path
from babeltide.sources.tables import table_state

#: Decimals of a confidence; there are so few values that one task can go through them.
DECIMALS = 4


def least_confidence(judged: DataFrame, share: float) -> float | None:
    """The smallest confidence in ``judged(confidence, right)`` from which on
    ``share`` of the rows are right, or None."""
    per = judged.groupBy("confidence").agg(F.count_if("right").alias("right"), F.count("*").alias("n"))
    from_here = Window.orderBy(F.col("confidence").desc())
    so_far = per.select("confidence", (F.sum("right").over(from_here) / F.sum("n").over(from_here)).alias("share"))
    return so_far.where(F.col("share") >= share).agg(F.min("confidence")).first()[0]


def stored_threshold(spark: SparkSession, base: str, model: PipelineModel, share: float) -> float | None:
    """The threshold of a detector, from the test corpus.  It is kept with the
    detector and worked out again only once the corpus has changed."""
    root = job_path(spark, "thresholds", detector_digest(model))
    corpus = table_state(spark, base, "line_texts", "line_labels", "lang_catalog")
    try:
        known = spark.read.parquet(root).where((F.col("corpus") == corpus) & (F.col("share") == share)).first()
    except AnalysisException:
        known = None
    if known:
        return known["threshold"]
    space = common.label_space(spark, base)
    test = common.corpus_split(spark, base, "test").select("sentence", space.resolve("label").alias("code"))
    guessed = det.tag(test, model, "sentence", "guess", scores=True).where("guess <> 'UNKNOWN'")
    judged = guessed.select(F.round("confidence", DECIMALS).alias("confidence"), (F.col("guess") == F.col("code")).alias("right"))
    threshold = least_confidence(judged, share)
    entry = spark.createDataFrame([(corpus, share, threshold)], "corpus string, share double, threshold double")
    entry.coalesce(1).write.mode("append").parquet(root)
    return threshold


def detect_or_unknown(spark: SparkSession, base: str, share: float = 0.95) -> DataFrame:
    """Latest messages with the detector's guess, and as ``lang`` only guesses
    that are as sure as those of which ``share`` are right on the test corpus."""
    threshold = F.lit(stored_threshold(spark, base, common.stored_detector(spark, base, 1), share)).cast("double")
    tagged = common.tagged_latest(spark, base, 1, scores=True)
    rows = tagged.select("sub_id", F.col("lang").alias("guess"), F.round("confidence", DECIMALS).alias("confidence"))
    sure = F.when(F.col("confidence") >= threshold, F.col("guess")).otherwise("UNKNOWN")
    return rows.select("*", threshold.alias("threshold"), sure.alias("lang"))
