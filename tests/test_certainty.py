"""Tags only where the detector is sure enough, and fields that hold text."""

from pyspark.sql import functions as F

from babeltide.functions.text import is_blank, white_space_words
from babeltide.operators import detector as det
from babeltide.operators.text_columns import describe_text, string_fields
from babeltide.plans import certainty, common


def test_the_threshold_is_the_smallest_that_is_right_often_enough(spark):
    rows = [(0.9, True), (0.9, True), (0.8, False), (0.7, True), (0.6, True), (0.5, False), (0.4, True)]
    judged = spark.createDataFrame(rows, "confidence double, right boolean")
    found = {share: certainty.least_confidence(judged, share) for share in (1.0, 0.8, 0.75, 0.71, 0.1)}
    assert found == {1.0: 0.9, 0.8: 0.6, 0.75: 0.6, 0.71: 0.4, 0.1: 0.4}
    assert certainty.least_confidence(judged.where("not right"), 0.5) is None


def test_only_sure_guesses_are_tags(spark, sf0001):
    tagged = {}
    for share in (0.9, 0.99, 1.1):
        rows = certainty.detect_or_unknown(spark, sf0001, share).collect()
        assert len({r["threshold"] for r in rows}) == 1 and len(rows) == common.latest(spark, sf0001).count()
        for r in rows:
            sure = r["threshold"] is not None and r["confidence"] is not None and r["confidence"] >= r["threshold"]
            assert r["lang"] == (r["guess"] if sure else "UNKNOWN")
        tagged[share] = sum(r["lang"] != "UNKNOWN" for r in rows)
    assert tagged[0.9] >= tagged[0.99] > tagged[1.1] == 0


def test_every_string_field_of_any_table_is_described(spark, sf0001):
    model = common.stored_detector(spark, sf0001, 1)
    subs = common.table(spark, sf0001, "submissions").limit(300).cache()
    odd = subs.withColumnRenamed("title", "a.b `c`").withColumn("none", F.lit(None).cast("string")).withColumn("field", F.lit(" "))
    found = {}
    for r in describe_text(odd, model).collect():
        found.setdefault(r["field"], {})[r["lang"]] = r
    fields = string_fields(odd.schema)
    assert set(found) == set(fields) and {"client.app", "tags", "a.b `c`"} <= set(fields)
    for field, values in fields.items():
        rows = odd.select(F.explode(values).alias("v")).where(~is_blank("v")).withColumn("w", F.size(white_space_words("v")))
        per = [(r["v"], r["w"], r["lang"]) for r in det.tag(rows, model, "v", "lang").collect()]
        is_text = bool(per) and sum(w for _, w, _ in per) >= 3 * len(per)
        for lang, r in found[field].items():
            own = [(v, w) for v, w, code in per if not is_text or code == lang]
            assert r["is_text"] == is_text and (lang is None) != is_text
            assert (r["n_values"], r["n_distinct"], r["n_words"]) == (len(own), len({v for v, _ in own}), sum(w for _, w in own))
            assert r["share"] == (len(own) / len(per) if per else None)
        assert sum(r["n_values"] for r in found[field].values()) == len(per)
    assert describe_text(spark.range(3), model).count() == 0
