"""Language detectors as stock Spark ML pipelines.

A detector is a ``PipelineModel`` of stock stages:

1. ``SQLTransformer`` - optional cleaning, then character windows by regex;
2. ``HashingTF`` - window counts per hash bucket;
3. ``Normalizer`` - relative frequencies (p=1) or unit length (p=2); trained
   detectors multiply them by a constant here (``ElementwiseProduct``);
4. ``MultilayerPerceptronClassificationModel`` - sigmoid hidden layers,
   softmax output;
5. ``SQLTransformer`` - text without windows gets class 0 directly;
6. ``IndexToString`` - class index to language code.

The saved model therefore carries its label list, hash width, window size,
step size and cleaning flag, and a loaded model needs no other input.  The
whole pipeline runs on the JVM as projections: tagging a table adds no
shuffle and no Python evaluation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import ElementwiseProduct, HashingTF, IndexToString, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from babeltide.functions.text import CLEAN_SQL, char_windows_sql

# Working column names; the input table is packed into one struct column
# while the pipeline runs, so these never meet the caller's column names.
INPUT_COL = "__bt_input"
TEXT_COL = "__bt_text"
TOKENS_COL = "__bt_tokens"
TF_COL = "__bt_tf"
NORMED_COL = "__bt_normed"
FEATURES_COL = "__bt_features"
RAW_COL = "__bt_raw"
PROB_COL = "__bt_prob"
PRED_COL = "__bt_pred"
CLASS_COL = "__bt_class"
LANG_COL = "__bt_lang"
EMPTY_COL = "__bt_empty"
LABEL_COL = "__bt_label"
FOUND_COL = "__bt_found"



@dataclass(frozen=True)
class FeatureSettings:
    hash_width: int = 2048
    window_size: int = 6
    step_size: int = 3
    clean: bool = False
    norm_p: float = 1.0
    scale: float = 1.0


def tokens_stage(fs: FeatureSettings) -> SQLTransformer:
    text = CLEAN_SQL.format(expr=TEXT_COL) if fs.clean else TEXT_COL
    tokens = char_windows_sql(text, fs.window_size, fs.step_size)
    return SQLTransformer(statement=f"SELECT *, {tokens} AS {TOKENS_COL} FROM __THIS__")


def scaling_stage(hash_width: int, scale: float) -> ElementwiseProduct:
    return ElementwiseProduct(scalingVec=Vectors.dense([scale] * hash_width), inputCol=NORMED_COL, outputCol=FEATURES_COL)


def feature_stages(fs: FeatureSettings) -> list:
    if fs.scale == 1.0:
        norm = Normalizer(inputCol=TF_COL, outputCol=FEATURES_COL, p=fs.norm_p)
    else:
        norm = PipelineModel(stages=[
            Normalizer(inputCol=TF_COL, outputCol=NORMED_COL, p=fs.norm_p), scaling_stage(fs.hash_width, fs.scale)
        ])
    return [tokens_stage(fs), HashingTF(inputCol=TOKENS_COL, outputCol=TF_COL, numFeatures=fs.hash_width), norm]


def no_windows_sql(fs: FeatureSettings) -> str:
    """True when the text yields no windows.

    Tested on the text itself rather than on the window array, so the window
    regex runs once per row (inside hashing) instead of twice.  Cleaned text
    is empty exactly when the text holds only ASCII digits and spaces."""
    if fs.clean:
        return f"({TEXT_COL} IS NULL OR NOT {TEXT_COL} RLIKE '[^0-9 ]')"
    return f"(coalesce(length({TEXT_COL}), 0) = 0)"


def head_stages(labels: list[str], fs: FeatureSettings) -> list:
    no_windows = SQLTransformer(
        statement=(
            f"SELECT *, {no_windows_sql(fs)} AS {EMPTY_COL}, CASE WHEN {no_windows_sql(fs)} THEN 0 "
            f"ELSE CAST({PRED_COL} AS INT) END AS {CLASS_COL} FROM __THIS__"
        )
    )
    return [no_windows, IndexToString(inputCol=CLASS_COL, outputCol=LANG_COL, labels=labels)]


def classifier_params() -> dict:
    return dict(
        featuresCol=FEATURES_COL,
        labelCol=LABEL_COL,
        predictionCol=PRED_COL,
        probabilityCol=PROB_COL,
        rawPredictionCol=RAW_COL,
    )


def assemble(fs: FeatureSettings, classifier, labels: list[str]) -> PipelineModel:
    return PipelineModel(stages=[*feature_stages(fs), classifier, *head_stages(labels, fs)])


def mlp_from_weights(
    spark: SparkSession, layers: list[int], weights: list[float]
) -> MultilayerPerceptronClassificationModel:
    """An MLP model holding exactly ``weights``.

    Each layer contributes ``n_in * n_out`` weights (input i to output j at
    i * n_out + j) followed by ``n_out`` biases.  Fitting with no iterations
    from these initial weights returns them unchanged."""
    expected = sum(a * b + b for a, b in zip(layers[:-1], layers[1:]))
    if len(weights) != expected:
        raise ValueError(f"layers {layers} need {expected} weights, got {len(weights)}")
    return with_weights(spark, MultilayerPerceptronClassifier(layers=layers, **classifier_params()), weights)


def with_weights(
    spark: SparkSession, mlp: MultilayerPerceptronClassifier, weights: Sequence[float]
) -> MultilayerPerceptronClassificationModel:
    """The model that ``mlp`` makes of given weights without any training."""
    schema = StructType(
        [StructField(LABEL_COL, DoubleType()), StructField(FEATURES_COL, VectorUDT())]
    )
    seed_row = spark.createDataFrame([(0.0, Vectors.sparse(mlp.getLayers()[0], [], []))], schema)
    return mlp.fit(seed_row, {mlp.maxIter: 0, mlp.initialWeights: Vectors.dense(weights)})


def stored_detector(
    spark: SparkSession, detectors: DataFrame, weights: DataFrame, model_id: int
) -> PipelineModel:
    """Build the pipeline of a stored detector from its settings and weight rows."""
    settings = detectors.where(F.col("model_id") == model_id).collect()
    if len(settings) != 1:
        raise ValueError(f"expected one detector with model_id {model_id}, found {len(settings)}")
    s = settings[0]
    layer_rows = sorted(
        weights.where(F.col("model_id") == model_id).dropDuplicates(["layer"]).collect(),
        key=lambda r: r["layer"],
    )
    if not layer_rows:
        raise ValueError(f"detector {model_id} has no weights")
    layers = [layer_rows[0]["n_in"]] + [r["n_out"] for r in layer_rows]
    flat: list[float] = []
    for prev, r in zip(layers, layer_rows):
        if r["n_in"] != prev or len(r["weights"]) != r["n_in"] * r["n_out"]:
            raise ValueError(f"detector {model_id} layer {r['layer']} has inconsistent sizes")
        flat.extend(r["weights"])
        flat.extend(r["biases"])
    if layers[0] != s["hash_width"] or layers[-1] != len(s["labels"]):
        raise ValueError(f"detector {model_id} layer sizes {layers} disagree with its settings")
    fs = FeatureSettings(
        hash_width=s["hash_width"],
        window_size=s["window_size"],
        step_size=s["step_size"],
        clean=bool(s["clean"]),
        norm_p=float(s["norm_p"]),
    )
    return assemble(fs, mlp_from_weights(spark, layers, flat), list(s["labels"]))


def settings_of(model: PipelineModel) -> FeatureSettings:
    """Read the feature settings back from a detector pipeline."""
    stages = model.stages
    statement = stages[0].getStatement()
    norm, *scaling = model.stages[2].stages if isinstance(model.stages[2], PipelineModel) else [model.stages[2]]
    m = re.search(r"\(\?=\(\.\{1,(\d+)\}\)\)\.\{1,(\d+)\}", statement)
    return FeatureSettings(
        hash_width=stages[1].getNumFeatures(),
        window_size=int(m.group(1)),
        step_size=int(m.group(2)),
        clean="upper(" in statement,
        norm_p=float(norm.getP()),
        scale=float(scaling[0].getScalingVec()[0]) if scaling else 1.0,
    )


def labels_of(model: PipelineModel) -> list[str]:
    return list(model.stages[-1].getLabels())


def classifier_of(model: PipelineModel):
    return model.stages[3]


def save_detector(model: PipelineModel, path: str) -> str:
    """Save as a new published version below ``path``; a later save
    replaces it for readers without deleting the earlier files."""
    from babeltide.sources.versions import new_version, publish

    version = new_version(path)
    model.write().save(version)
    publish(SparkSession.getActiveSession(), path, version)
    return version


def load_detector(path: str) -> PipelineModel:
    """Load the latest version saved below ``path`` (or a plain model folder)."""
    from babeltide.sources.versions import current

    version = current(SparkSession.getActiveSession(), path)
    return PipelineModel.load(version or path)


def tag(
    df: DataFrame,
    model: PipelineModel,
    text_col: str,
    lang_col: str = "lang",
    class_col: str | None = None,
    scores: bool = False,
) -> DataFrame:
    """Append the detected language to every row of any table.

    All input columns pass through unchanged in name, order and value; only
    ``lang_col`` (and ``class_col`` when asked) are added.  With ``scores``
    the columns ``confidence``, ``second_lang`` and ``margin`` are added too
    (null for text without windows)."""
    packed = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(INPUT_COL),
        F.col(f"`{text_col}`").alias(TEXT_COL),
    )
    out = model.transform(packed)
    extra = [F.col(LANG_COL).alias(lang_col)]
    if class_col:
        extra.append(F.col(CLASS_COL).alias(class_col))
    if scores:
        labels = labels_of(model)
        probs = vector_to_array(F.col(PROB_COL))
        ranked = F.sort_array(
            F.transform(probs, lambda p, i: F.struct((-p).alias("neg"), i.alias("idx")))
        )
        has = ~F.col(EMPTY_COL)
        top = -ranked[0]["neg"]
        second = -ranked[1]["neg"]
        extra += [
            F.when(has, top).alias("confidence"),
            F.when(has, F.get(F.lit(labels), ranked[1]["idx"])).alias("second_lang"),
            F.when(has, top - second).alias("margin"),
        ]
    # Filters on the language stay behind a generator; moved before it, each
    # mention of the language would run the detector again.
    found = out.select(f"{INPUT_COL}.*", F.struct(*extra).alias(FOUND_COL))
    return found.select(*[F.col(f"`{c}`") for c in df.columns], F.inline(F.array(FOUND_COL)))
