"""Language tags kept for all jobs, so that no text is tagged twice.

A tag is stored under the detector that made it and the SHA-256 digest of the
text.  A detector is known by a digest of its settings, labels and weights: once
any of them changes, its tags are no longer found.  Texts without a tag are
tagged where they are, and only digests and languages are shuffled and kept.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from babeltide.operators import detector as det

TAGS = "digest binary, lang string"


def digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def detector_digest(model: PipelineModel) -> str:
    """A name for exactly this detector."""
    weights = np.asarray(det.classifier_of(model).weights.toArray(), "<f8").tobytes()
    settings = repr((det.settings_of(model), det.labels_of(model))).encode()
    return hashlib.sha256(settings + weights).hexdigest()


def stored_tags(spark: SparkSession, root: str, model: PipelineModel) -> DataFrame:
    """``digest, lang`` of every text that ``model`` has tagged, each once."""
    try:
        rows = spark.read.schema(TAGS).parquet(f"{root}/{detector_digest(model)}")
    except AnalysisException:
        return spark.createDataFrame([], TAGS)
    # two jobs that run at the same time may both have tagged a text
    return rows.groupBy("digest").agg(F.any_value("lang").alias("lang"))


def tag_missing(root: str, model: PipelineModel, *texts: DataFrame) -> None:
    """Tag those of ``texts``, each of one column, that the store lacks; nulls
    are no texts."""
    rows = reduce(DataFrame.union, texts).toDF("text").where("text is not null").withColumn("digest", digest("text"))
    missing = rows.join(stored_tags(rows.sparkSession, root, model), "digest", "left_anti")
    tagged = det.tag(missing, model, "text", "lang").groupBy("digest").agg(F.any_value("lang").alias("lang"))
    tagged.write.mode("append").parquet(f"{root}/{detector_digest(model)}")


def tag_from_store(df: DataFrame, root: str, model: PipelineModel, text_col: str, lang_col: str = "lang") -> DataFrame:
    """:func:`babeltide.operators.detector.tag` by way of the store: only texts
    that it lacks are tagged, and they are known from then on."""
    tag_missing(root, model, df.select(text_col))
    known = stored_tags(df.sparkSession, root, model).select(F.col("digest").alias("__bt_digest"), F.col("lang").alias("__bt_known"))
    joined = df.join(known, digest(text_col) == F.col("__bt_digest"), "left")
    return joined.select(*df.columns, F.coalesce("__bt_known", F.lit(det.labels_of(model)[0])).alias(lang_col))
