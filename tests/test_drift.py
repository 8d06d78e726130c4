"""Changes of a channel's language mix from week to week."""

from datetime import date

from babeltide.plans.detection import detector_drift_by_week, weekly_drift


def test_hand_worked_drift(spark):
    first, second, fourth = date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 22)
    rows = [("web", first, "deu")] * 3 + [("web", first, "eng")] + [("web", second, "eng")] * 2 + [("web", fourth, "eng")]
    df = spark.createDataFrame(rows, "channel_norm string, week date, lang string")
    got = {(r["week"], r["lang"]): tuple(r)[3:] for r in weekly_drift(df).collect()}
    assert got == {
        (first, "deu"): (3, 0.75, None, None, None),
        (first, "eng"): (1, 0.25, None, None, None),
        (second, "deu"): (0, 0.0, 0.75, -0.75, 0.75),
        (second, "eng"): (2, 1.0, 0.25, 0.75, 0.75),
        (fourth, "eng"): (1, 1.0, None, None, None),
    }


def test_weeks_start_on_monday(spark, sf0001):
    rows = detector_drift_by_week(spark, sf0001).collect()
    assert rows and all(r["week"].weekday() == 0 for r in rows)
