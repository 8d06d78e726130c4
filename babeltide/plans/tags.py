"""Jobs that tag texts by way of the shared store of language tags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babeltide.operators import tag_store as store
from babeltide.plans import common
from babeltide.session import job_path


def _root(spark: SparkSession) -> str:
    """One store for all table folders: tags depend on detector and text alone."""
    return job_path(spark, "tag-store")


def tag_messages(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Latest revision of every message with its language, from the store."""
    model = common.stored_detector(spark, base, model_id)
    return store.tag_from_store(common.latest(spark, base), _root(spark), model, "body").select("sub_id", "rev", "lang")


def tag_corpus(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Every text line with its language, from the store."""
    model = common.stored_detector(spark, base, model_id)
    return store.tag_from_store(common.table(spark, base, "line_texts"), _root(spark), model, "text")


def tag_store(spark: SparkSession, base: str, model_ids: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Tag every body and title of all revisions and every text line that the
    store lacks, and return the tags of all these texts."""
    messages = common.table(spark, base, "submissions")
    texts = [messages.select("body"), messages.select("title"), common.table(spark, base, "line_texts").select("text")]
    here = reduce(DataFrame.union, texts).toDF("text").where("text is not null").select(store.digest("text").alias("digest")).distinct()
    found = []
    for model_id in model_ids:
        model = common.stored_detector(spark, base, model_id)
        store.tag_missing(_root(spark), model, *texts)
        tags = here.join(store.stored_tags(spark, _root(spark), model), "digest")
        found.append(tags.select(F.lit(model_id).cast("long").alias("model_id"), F.lower(F.hex("digest")).alias("text_digest"), "lang"))
    return reduce(DataFrame.unionByName, found)
