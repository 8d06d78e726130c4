"""Translation memory, the move to another detector, and chains of models."""

from pyspark.sql import functions as F

from babeltide.functions.text import sentences
from babeltide.operators import detector as det
from babeltide.operators import translate as tr
from babeltide.plans import common, retranslation, training
from tests.test_later_data import copy_tables


def test_the_shortest_chain_wins_then_the_first_codes(spark):
    steps = [(1, "a", "z"), (2, "b", "a"), (3, "c", "b"), (4, "c", "d"), (5, "d", "z"), (6, "e", "d"), (7, "e", "a"), (8, "e", "a"), (9, "g", "h")]
    models = spark.createDataFrame([(*s, True) for s in steps] + [(10, "c", "z", False)], "model_id long, src string, tgt string, active boolean")
    routes = tr.routes_to(models, "z")
    assert routes == {
        "a": [("z", 1)], "b": [("a", 2), ("z", 1)], "c": [("d", 4), ("z", 5)], "d": [("z", 5)], "e": [("a", 8), ("z", 1)],
    }


def test_each_step_translates_what_the_one_before_wrote(spark):
    lexicon = spark.createDataFrame([(1, "gato", "cat"), (2, "cat", "chat"), (2, "gato", "wrong")], "model_id long, word string, translation string")
    pairs = spark.createDataFrame([("spa", "El Gato."), ("eng", "Cat!")], "lang string, sentence string")
    steps = [spark.createDataFrame(m, "lang string, model_id long") for m in ([("spa", 1), ("eng", 2)], [("spa", 2)])]
    found = {r["lang"]: r["translation"] for r in tr.translate_chain(pairs, "sentence", steps, lexicon).collect()}
    assert found == {"spa": "El chat.", "eng": "chat!"}


def test_pivot_keeps_every_message(spark, sf0001):
    out = retranslation.translate_via_pivot(spark, sf0001).toPandas()
    assert out["sub_id"].is_unique and len(out) == common.latest(spark, sf0001).count()
    done = out["status"] == "translated"
    assert done.any() and (out["route"].notna() == done).all() and out["route"][done].str.endswith(">spa").all()


def expected_report(spark, base):
    """The report worked out day by day from all revisions."""
    rows = common.table(spark, base, "submissions").withColumn("day", F.to_date("received_at"))
    rows = rows.select("day", "sub_id", "rev", "body").dropDuplicates(["day", "sub_id", "rev"])
    langs = {r["lang"] for r in tr.english_models(common.table(spark, base, "mt_models")).collect()} - {"eng"}
    tagged = det.tag(rows, common.stored_detector(spark, base, 1), "body", "lang").select("day", "lang", sentences("body").alias("s"))
    days, known, report = {}, {}, set()
    for r in tagged.collect():
        if r["lang"] in langs and r["s"]:
            days.setdefault((r["day"], r["lang"]), []).extend(r["s"])
    for (day, lang), said in sorted(days.items()):
        new = set(said) - known.setdefault(lang, set())
        report.add((day, lang, len(said), len(set(said)) - len(new), len(new), round((len(said) - len(new)) / len(said), 9)))
        known[lang] |= new
    return report


def test_the_memory_takes_in_late_messages_and_translates_nothing_twice(spark, sf0001, tmp_path):
    base, root = str(tmp_path / "tables"), str(tmp_path / "memory")
    subs = common.table(spark, sf0001, "submissions")
    copy_tables(spark, sf0001, base, subs.where("sub_id % 3 <> 0"))
    report = lambda: {(*r[:5], round(r[5], 9)) for r in retranslation.translation_memory_daily(spark, base, root).collect()}
    assert report() == expected_report(spark, base)
    subs.where("sub_id % 3 = 0").write.mode("append").parquet(f"{base}/submissions.parquet")
    assert report() == report() == expected_report(spark, sf0001)
    log = spark.read.parquet(root + "/_log")
    memory = retranslation.translation_memory(spark, log)
    assert log.count() == 2 and memory.count() == memory.select("lang", "sentence").distinct().count()
    assert memory.count() == sum(r[4] for r in report())


def test_a_detector_of_chosen_languages_counts_every_row(spark, sf0001):
    small = training.trn.TrainSettings(hidden=(8,), max_iter=20)
    out = {r["code"]: r for r in training.train_chosen_languages(spark, sf0001, ("eng", "spa", "xyz"), small).collect()}
    assert sorted(out) == ["UNKNOWN", "eng", "spa", "xyz"] and out["xyz"]["n_train"] == 0
    for split, count in (("train", "n_train"), ("test", "n_test")):
        assert sum(r[count] for r in out.values()) == common.corpus_split(spark, sf0001, split).count()
    assert sum(r["n_predicted"] for r in out.values()) == sum(r["n_test"] for r in out.values())
    assert all(r["n_correct"] <= min(r["n_test"], r["n_predicted"]) for r in out.values())
