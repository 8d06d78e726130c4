"""From raw documents to token ids: a training corpus in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with the columns of ``documents``; the last returns token ids.  ``run``
writes every stage's result and reads it back before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from babeltide.llm import bpe, jobs, mixing, quality_rules, secrets, simhash
from babeltide.llm.shared import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality_rules.accepted(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.one_per_group(docs, shingle=3, max_bits=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return secrets.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixing.mixed(docs, weights=(1, 2, 3), most=3)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, jobs.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents of ``tables_dir``."""
    docs = jobs.documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
