"""Jobs whose results SQL cannot state, checked by brute force or by their laws."""

import os

import regex

from babeltide.plans import common, training
from babeltide.plans.detection import detect_fixed
from tests.brute import clean


def test_settings_grid_has_one_best_row(spark, sf0001):
    rows = training.tune_detector_settings(spark, sf0001).collect()
    assert len(rows) == 6 and sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["accuracy"] == max(r["accuracy"] for r in rows)


def test_trained_detector_accuracy_bound(spark, data_root):
    summary = training.train_evaluate_detector(spark, os.path.join(data_root, "sf0.01")).first()
    assert summary["accuracy"] >= summary["majority_rate"] + 0.2


def test_trained_detector_laws(spark, sf0001):
    summary = training.train_evaluate_detector(spark, sf0001).first()
    conf = training.trained_detector_confusion(spark, sf0001).collect()
    assert sum(r["n"] for r in conf) == summary["n_test"]
    diagonal = sum(r["n"] for r in conf if r["expected"] == r["predicted"])
    assert diagonal / summary["n_test"] == summary["accuracy"]
    tagged = training.detect_trained(spark, sf0001).collect()
    assert len(tagged) == len({r["sub_id"] for r in tagged}) == len(common.latest(spark, sf0001).collect())
