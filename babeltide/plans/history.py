"""The history of every message's language and translation."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from babeltide.operators import detector as det
from babeltide.operators import translate as tr
from babeltide.plans import common
from babeltide.session import dataset_key, job_path


def with_validity(revisions: DataFrame) -> DataFrame:
    """Revisions that were ever current, with ``valid_from`` and ``valid_to``.

    A revision is current from its arrival until a higher one arrives; one that
    arrives after a higher one, or with it, never is."""
    higher = Window.partitionBy("sub_id").orderBy(F.col("rev").desc()).rowsBetween(Window.unboundedPreceding, -1)
    timed = revisions.withColumn("valid_to", F.min("received_at").over(higher)).withColumnRenamed("received_at", "valid_from")
    return timed.where("valid_to is null or valid_from < valid_to")


def translation_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every revision that was ever current, translated, with the time it was.

    Revisions that came since the last run are translated and appended; when
    each was current follows from all of them whenever the history is read."""
    root = root or job_path(spark, "history", dataset_key(base))
    submissions = common.table(spark, base, "submissions").select("sub_id", "rev", "received_at", "body")
    try:
        known = spark.read.parquet(root).select("sub_id", "rev")
        submissions = submissions.join(known, ["sub_id", "rev"], "left_anti")
    except AnalysisException:
        pass
    if not submissions.isEmpty():
        new = submissions.dropDuplicates(["sub_id", "rev"])
        tagged = det.tag(new, common.stored_detector(spark, base, 1), "body", "lang")
        models = tr.english_models(common.table(spark, base, "mt_models"))
        done = tr.translate_messages(tagged, "sub_id", "body", models, common.table(spark, base, "lexicon"))
        done.select("sub_id", "rev", "lang", "status", "translation", "received_at").write.mode("append").parquet(root)
    return with_validity(spark.read.parquet(root)).select("sub_id", "rev", "lang", "status", "translation", "valid_from", "valid_to")


def as_of(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The translated messages as they were at ``moment``, one row each."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
