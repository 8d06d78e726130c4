"""Training jobs: fit, save, reload and evaluate detectors; retrain from a
saved model; compare classifiers and settings; tag with the trained model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babeltide.operators import detector as det
from babeltide.operators import training as trn
from babeltide.operators.catalog import SENTINEL
from babeltide.plans import common
from babeltide.plans.detection import confusion
from babeltide.session import dataset_key, job_path
from babeltide.sources.versions import current


def labelled_split(spark: SparkSession, base: str, split: str) -> DataFrame:
    """Corpus rows of one split with the class index of the resolved label."""
    space = common.label_space(spark, base)
    rows = common.corpus_split(spark, base, split)
    return rows.select("shard", "line_no", "sentence", space.resolve("label").alias("expected"),
                       space.resolve_index("label").alias("expected_index"))


def trained_model_path(spark: SparkSession, base: str, clean: bool = False) -> str:
    name = "trained-cleaning-detector" if clean else "trained-detector"
    return job_path(spark, "models", name, dataset_key(base))


def _summary(spark, base, model: PipelineModel, n_train: int, extra: dict | None = None) -> DataFrame:
    test = labelled_split(spark, base, "test")
    acc = trn.evaluate(model, test, "sentence", "expected_index")
    maj = trn.majority_rate(test, "expected_index")
    out = acc.crossJoin(maj).select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n_rows").alias("n_test"),
        "majority_rate",
        *[F.lit(v).alias(k) for k, v in (extra or {}).items()],
        "accuracy",
    )
    return out


def _train_save_load(spark, base, clean: bool, ts: trn.TrainSettings) -> tuple[PipelineModel, int]:
    space = common.label_space(spark, base)
    train = labelled_split(spark, base, "train")
    fs = det.FeatureSettings(clean=clean)
    model = trn.fit_detector(train, "sentence", "expected_index", list(space.labels), fs, ts)
    path = trained_model_path(spark, base, clean)
    det.save_detector(model, path)
    return det.load_detector(path), train.count()


def train_evaluate_detector(
    spark: SparkSession, base: str, ts: trn.TrainSettings = trn.TrainSettings()
) -> DataFrame:
    """Train on the 'train' corpus, save, reload, and report test accuracy."""
    loaded, n_train = _train_save_load(spark, base, False, ts)
    return _summary(spark, base, loaded, n_train)


def train_cleaning_detector(
    spark: SparkSession, base: str, ts: trn.TrainSettings = trn.TrainSettings()
) -> DataFrame:
    """The cleaning variant: cleaning is a saved stage of the model."""
    loaded, n_train = _train_save_load(spark, base, True, ts)
    return _summary(spark, base, loaded, n_train, {"clean": True})


def saved_detector(spark: SparkSession, base: str) -> PipelineModel:
    """The model saved by :func:`train_evaluate_detector`, trained first if absent."""
    path = trained_model_path(spark, base)
    if current(spark, path) is None:
        train_evaluate_detector(spark, base)
    return det.load_detector(path)


def retrain_detector(spark: SparkSession, base: str) -> DataFrame:
    """Continue training the saved detector on the 'extra' corpus from its
    learned weights; report test accuracy before and after."""
    before = saved_detector(spark, base)
    extra = labelled_split(spark, base, "extra")
    after = trn.retrain(before, extra, "sentence", "expected_index")
    path = job_path(spark, "models", "retrained-detector", dataset_key(base))
    det.save_detector(after, path)
    after = det.load_detector(path)
    test = labelled_split(spark, base, "test")
    a0 = trn.evaluate(before, test, "sentence", "expected_index").select(
        F.col("accuracy").alias("accuracy_before"))
    a1 = trn.evaluate(after, test, "sentence", "expected_index").select(
        F.col("accuracy").alias("accuracy_after"))
    return a0.crossJoin(a1).select(
        F.lit(extra.count()).cast("bigint").alias("n_extra"), "accuracy_before", "accuracy_after"
    )


def train_tree_detector(spark: SparkSession, base: str) -> DataFrame:
    """A default decision tree on the same features as the MLP detector."""
    space = common.label_space(spark, base)
    train = labelled_split(spark, base, "train")
    model = trn.fit_detector(train, "sentence", "expected_index", list(space.labels),
                             classifier="tree")
    return _summary(spark, base, model, train.count())


def train_chosen_languages(
    spark: SparkSession, base: str, chosen: tuple[str, ...] = ("deu", "eng", "fra", "spa"),
    ts: trn.TrainSettings = trn.TrainSettings(),
) -> DataFrame:
    """Train a small detector that tells ``chosen`` languages apart and reports
    all others as unknown; save and reload it, and count per class how the test
    corpus fares."""
    labels = [SENTINEL, *sorted(set(chosen))]

    def split(name: str) -> DataFrame:
        rows = labelled_split(spark, base, name)
        index = F.coalesce(F.array_position(F.lit(labels), F.col("expected")) - 1, F.lit(0))
        index = F.greatest(index, F.lit(0)).cast("int")
        return rows.select("sentence", index.alias("expected_index"), F.get(F.lit(labels), index).alias("expected"))

    train = split("train")
    model = trn.fit_detector(train, "sentence", "expected_index", labels, det.FeatureSettings(hash_width=512), ts)
    path = job_path(spark, "models", "chosen-languages", "-".join(labels[1:]), dataset_key(base))
    det.save_detector(model, path)
    tagged = det.tag(split("test"), det.load_detector(path), "sentence", "predicted")
    fits = train.groupBy(F.col("expected").alias("code")).agg(F.count("*").alias("n_train"))
    tests = tagged.groupBy("expected", "predicted").agg(F.count("*").alias("n"))
    sides = F.inline(F.array(
        F.struct(F.col("expected").alias("code"), F.col("n").alias("test"), F.lit(0).alias("hit"), F.when(F.col("expected") == F.col("predicted"), F.col("n")).otherwise(0).alias("right")),
        F.struct(F.col("predicted").alias("code"), F.lit(0).alias("test"), F.col("n").alias("hit"), F.lit(0).alias("right")),
    ))
    per = tests.select(sides).groupBy("code").agg(
        F.sum("test").alias("n_test"), F.sum("hit").alias("n_predicted"), F.sum("right").alias("n_correct")
    )
    classes = spark.createDataFrame([(c,) for c in labels], "code string")
    counts = ["n_train", "n_test", "n_predicted", "n_correct"]
    return classes.join(fits, "code", "left").join(per, "code", "left").select("code", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


TUNE_WIDTHS = (512, 2048, 4096)
TUNE_NORMS = (1.0, 2.0)


def tune_detector_settings(spark: SparkSession, base: str, parallelism: int = 3) -> DataFrame:
    """Held-out accuracy over hash widths and feature norms with a small net.

    Each fit is driven by the driver one solver pass at a time, so up to
    ``parallelism`` grid points are fitted concurrently from driver threads
    (as Spark ML's model selection does) to keep the executors busy."""
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target

    space = common.label_space(spark, base)
    train = labelled_split(spark, base, "train").cache()
    test = labelled_split(spark, base, "test").cache()
    ts = trn.TrainSettings(hidden=(32,), max_iter=100)
    grid = [(width, norm) for width in TUNE_WIDTHS for norm in TUNE_NORMS]

    @inheritable_thread_target(spark)
    def score(point: tuple[int, float]) -> tuple:
        width, norm = point
        fs = det.FeatureSettings(hash_width=width, norm_p=norm)
        model = trn.fit_detector(train, "sentence", "expected_index", list(space.labels), fs, ts)
        r = trn.evaluate(model, test, "sentence", "expected_index").first()
        return width, norm, r["n_rows"], r["accuracy"]

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(score, grid))
    finally:
        train.unpersist()
        test.unpersist()
    best = max(rows, key=lambda r: (r[3] if r[3] is not None else -1.0, -r[0], -r[1]))
    out = [(w, n, c, a, (w, n) == (best[0], best[1])) for w, n, c, a in rows]
    return spark.createDataFrame(
        out, "hash_width int, norm_p double, n_test bigint, accuracy double, best boolean"
    )


def detect_trained(spark: SparkSession, base: str) -> DataFrame:
    """Latest messages tagged with the detector saved by training."""
    t = det.tag(common.latest(spark, base), saved_detector(spark, base), "body", "lang")
    return t.select("sub_id", "rev", "lang")


def trained_detector_confusion(spark: SparkSession, base: str) -> DataFrame:
    """Expected against predicted codes of the trained detector on the test corpus."""
    test = labelled_split(spark, base, "test").select("sentence", "expected")
    tagged = det.tag(test, saved_detector(spark, base), "sentence", "predicted")
    return confusion(tagged)
