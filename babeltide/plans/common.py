"""Inputs shared by the jobs: tables, the label space, stored detectors and
the latest tagged messages."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from babeltide.operators import corpus as corpus_ops
from babeltide.operators import detector as det
from babeltide.operators.catalog import LabelSpace
from babeltide.operators.submissions import latest_bodies
from babeltide.sources.tables import read_table, table_state


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


_LABEL_SPACES: dict[tuple, LabelSpace] = {}


def label_space(spark: SparkSession, base: str) -> LabelSpace:
    """The label space of a table folder, read once while its table stays the same."""
    key = (spark.sparkContext.applicationId, table_state(spark, base, "lang_catalog"))
    if key not in _LABEL_SPACES:
        _LABEL_SPACES[key] = LabelSpace.from_catalog(table(spark, base, "lang_catalog"))
    return _LABEL_SPACES[key]


def corpus(spark: SparkSession, base: str) -> DataFrame:
    """Paired corpus rows of aligned shards (not written)."""
    return corpus_ops.pair_lines(table(spark, base, "line_texts"), table(spark, base, "line_labels"))


def corpus_split(spark: SparkSession, base: str, split: str) -> DataFrame:
    return corpus(spark, base).where(f"split = '{split}'")


_DETECTORS: dict[tuple, PipelineModel] = {}


def stored_detector(spark: SparkSession, base: str, model_id: int) -> PipelineModel:
    """A stored detector, built once while its tables stay the same."""
    key = (spark.sparkContext.applicationId, table_state(spark, base, "detectors", "detector_weights"), model_id)
    if key not in _DETECTORS:
        _DETECTORS[key] = det.stored_detector(
            spark, table(spark, base, "detectors"), table(spark, base, "detector_weights"), model_id
        )
    return _DETECTORS[key]


def latest(spark: SparkSession, base: str, extra: list[str] | None = None) -> DataFrame:
    """Latest revision per sub_id with ``rev``, ``body`` and ``extra`` columns."""
    return latest_bodies(table(spark, base, "submissions"), extra)


def tagged_latest(
    spark: SparkSession,
    base: str,
    model_id: int = 1,
    extra: list[str] | None = None,
    class_col: str | None = None,
    scores: bool = False,
) -> DataFrame:
    """Latest revision per sub_id tagged with a stored detector (column ``lang``)."""
    model = stored_detector(spark, base, model_id)
    return det.tag(latest(spark, base, extra), model, "body", "lang", class_col, scores)
