"""Stored detectors against a NumPy forward pass; saving, loading and tagging."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from babeltide.operators import detector as det
from babeltide.plans import common
from babeltide.plans.detection import detect_fixed
from tests.brute import clean, counts, forward, windows


def test_tiny_network_probabilities(spark):
    mlp = det.mlp_from_weights(spark, [2, 2, 2], [2, 0, 0, 2, 0, 0, 1, 0, 0, 1, 0, 0])
    df = spark.createDataFrame([(Vectors.dense([1.0, 0.0]),), (Vectors.dense([0.0, 0.0]),)],
                               StructType([StructField(det.FEATURES_COL, VectorUDT())]))
    rows = mlp.transform(df).collect()
    assert np.allclose(rows[0][det.PROB_COL].toArray(), [0.594065, 0.405935], atol=1e-6)
    assert rows[0][det.PRED_COL] == 0.0
    assert np.allclose(rows[1][det.PROB_COL].toArray(), [0.5, 0.5])


def _brute_detector(spark, base, model_id):
    s = common.table(spark, base, "detectors").where(F.col("model_id") == model_id).first()
    ws = sorted(common.table(spark, base, "detector_weights").where(F.col("model_id") == model_id).collect(),
                key=lambda r: r["layer"])
    layers = [(np.array(r["weights"]).reshape(r["n_in"], r["n_out"]), np.array(r["biases"])) for r in ws]

    def probabilities(body):
        text = clean(body) if (body is not None and s["clean"]) else body
        if not windows(text, s["window_size"], s["step_size"]):
            return None
        c = counts(text, s["hash_width"], s["window_size"], s["step_size"])
        x = np.zeros(s["hash_width"])
        for b, n in c.items():
            x[b] = n
        x = x / np.abs(x).sum() if s["norm_p"] == 1.0 else x / np.sqrt((x * x).sum())
        return forward(x, layers)

    def predict(body):
        p = probabilities(body)
        return 0 if p is None else int(np.argmax(p))

    predict.probabilities = probabilities
    return predict, list(s["labels"])


@pytest.mark.parametrize("model_id", [1, 2])
@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_detect_fixed_equals_numpy(spark, request, which, model_id):
    base = request.getfixturevalue(which)
    predict, labels = _brute_detector(spark, base, model_id)
    latest = {r["sub_id"]: r["body"] for r in common.latest(spark, base).collect()}
    got = detect_fixed(spark, base, model_id).collect()
    assert len(got) == len(latest)
    for r in got:
        expected = predict(latest[r["sub_id"]])
        assert (r["class_index"], r["lang"]) == (expected, labels[expected]), r["sub_id"]


def test_confidence_equals_numpy(spark, sf0001):
    from babeltide.plans.detection import detect_confidence

    predict, labels = _brute_detector(spark, sf0001, 1)
    latest = {r["sub_id"]: r["body"] for r in common.latest(spark, sf0001).collect()}
    for r in detect_confidence(spark, sf0001).collect():
        p = predict.probabilities(latest[r["sub_id"]])
        if p is None:
            assert (r["lang"], r["confidence"], r["second_lang"], r["margin"]) == ("UNKNOWN", None, None, None)
            continue
        order = sorted(range(len(p)), key=lambda i: (-p[i], i))
        assert r["lang"] == labels[order[0]]
        assert r["second_lang"] == labels[order[1]]
        assert r["confidence"] == pytest.approx(p[order[0]], abs=1e-9)
        assert r["margin"] == pytest.approx(p[order[0]] - p[order[1]], abs=1e-9)


def test_saved_model_tags_identically(spark, sf0001, tmp_path):
    model = common.stored_detector(spark, sf0001, 1)
    det.save_detector(model, str(tmp_path / "m"))
    det.save_detector(model, str(tmp_path / "m"))  # overwrite
    loaded = det.load_detector(str(tmp_path / "m"))
    assert det.labels_of(loaded) == det.labels_of(model)
    assert det.settings_of(loaded) == det.settings_of(model)
    lines = common.table(spark, sf0001, "line_texts")
    a = det.tag(lines, model, "text", "lang").collect()
    b = det.tag(lines, loaded, "text", "lang").collect()
    assert sorted(a) == sorted(b)


def test_tag_keeps_columns_and_leaks_nothing(spark, sf0001):
    model = common.stored_detector(spark, sf0001, 1)
    df = spark.createDataFrame(
        [(1, "Hello world", "x", "y"), (2, None, "p", "q")],
        "id int, text string, SENTENCE string, __BT_TOKENS string",
    )
    out = det.tag(df, model, "text", "lang")
    assert out.columns == ["id", "text", "SENTENCE", "__BT_TOKENS", "lang"]
    rows = out.orderBy("id").collect()
    assert [tuple(r)[:4] for r in rows] == [(1, "Hello world", "x", "y"), (2, None, "p", "q")]
    assert rows[1]["lang"] == "UNKNOWN"


def test_tagging_adds_no_shuffle_and_no_python(spark, sf0001):
    model = common.stored_detector(spark, sf0001, 1)
    plan = det.tag(common.table(spark, sf0001, "line_texts"), model, "text")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_on_the_language_do_not_repeat_detection(spark, sf0001):
    evaluated = lambda df: df._jdf.queryExecution().executedPlan().toString().count("UDF(")
    lines = common.table(spark, sf0001, "line_texts")
    tagged = det.tag(lines, common.stored_detector(spark, sf0001, 1), "text")
    some = spark.createDataFrame([("deu",), ("fra",)], "lang string")
    chosen = tagged.where("lang <> 'eng'").join(F.broadcast(some), "lang", "left_semi")
    assert evaluated(chosen) == evaluated(tagged)
    assert chosen.count() == sum(r["lang"] in ("deu", "fra") for r in tagged.collect())
