"""Messages of mixed languages, and the history of translations."""

import datetime

import regex
from pyspark.sql import functions as F

from babeltide.functions.text import WHITE_SPACE_CLASS, sentences
from babeltide.operators import detector as det
from babeltide.operators import translate as tr
from babeltide.plans import common, history, mixed


def test_validity_of_edits_and_late_revisions(spark):
    day = lambda d: datetime.datetime(2026, 3, d)
    rows = [(1, 1, day(1)), (1, 2, day(5)), (1, 3, day(3)), (2, 1, day(2)), (3, 1, day(4)), (3, 2, day(4))]
    found = history.with_validity(spark.createDataFrame(rows, "sub_id long, rev int, received_at timestamp"))
    got = {(r["sub_id"], r["rev"]): (r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in found.collect()}
    assert got == {(1, 1): (1, 3), (1, 3): (3, None), (2, 1): (2, None), (3, 2): (4, None)}


def test_links_and_line_breaks_stay_as_written(spark, sf0001):
    model = common.stored_detector(spark, sf0001, 1)
    words = "uno dos tres cuatro cinco"
    # one model for whatever language each sentence is taken for
    models = spark.createDataFrame([(lang, 1) for lang in det.labels_of(model) if lang != "eng"], "lang string, model_id long")
    lexicon = spark.createDataFrame([(1, w, w.upper()) for w in words.split()], "model_id long, word string, translation string")
    # made-up bodies with links, addresses and line breaks
    bodies = [f"{words}\r\n\r\n  {words}!? https://uno.dos/tres", "a@uno.dos", f" {words} x@y.z {words}.", "", None, " \n.", f"{words} " * 9000]
    df = spark.createDataFrame(list(enumerate(bodies)), "sub_id long, body string")
    found = {r["sub_id"]: r for r in mixed.translate_in_pieces(df, model, models, lexicon).collect()}
    up = words.upper()
    assert found[0]["translation"] == f"{up}\r\n\r\n  {up}!? https://uno.dos/tres" and found[0]["n_translated"] == 2
    assert found[1]["translation"] == "a@uno.dos" and found[1]["n_sentences"] == 0
    assert found[2]["translation"] == f" {up} x@y.z {up}." and found[2]["n_sentences"] == 2
    assert [found[i]["translation"] for i in (3, 4, 5)] == ["", None, " \n."]
    assert found[6]["translation"] == f"{up} " * 9000


def test_mixed_messages_equal_python(spark, sf0001, odd_dir):
    """Bodies cut in Python; each sentence's language and translation from the plain jobs."""
    ws = regex.sub(r"\\x\{([0-9A-F]+)\}", lambda m: f"\\u{int(m[1], 16):04x}", WHITE_SPACE_CLASS)
    link = regex.compile(f"([^{ws}]*(?:://|@)[^{ws}]*)")
    for base in (sf0001, odd_dir):
        model, models = common.stored_detector(spark, base, 1), tr.english_models(common.table(spark, base, "mt_models"))
        bodies = {r["sub_id"]: r["body"] for r in common.latest(spark, base).collect()}
        parts = {k: link.split(b) if b is not None else [] for k, b in bodies.items()}
        rows = [(k, i, p) for k, ps in parts.items() for i, p in enumerate(ps) if i % 2 == 0]
        said = spark.createDataFrame(rows, "k long, i int, p string").select("k", "i", F.posexplode(sentences("p")).alias("j", "sentence"))
        tagged = det.tag(said, model, "sentence", "lang").cache()
        pairs = tagged.select("lang", "sentence").distinct().where("lang <> 'eng'")
        made = {(r["lang"], r["sentence"]): r["translation"] for r in tr.translate_pairs(pairs, models, common.table(spark, base, "lexicon")).collect()}
        expected = {k: [list(ps), 0, 0, 0] for k, ps in parts.items()}
        at = {}
        for r in tagged.orderBy("k", "i", "j").collect():
            own, new = expected[r["k"]], made.get((r["lang"], r["sentence"]))
            own[1] += 1
            own[2] += new is not None
            own[3] += new is None and r["lang"] != "eng"
            text, start = own[0][r["i"]], at.get((r["k"], r["i"]), 0)
            start = text.index(r["sentence"], start)
            own[0][r["i"]] = text[:start] + (new if new is not None else r["sentence"]) + text[start + len(r["sentence"]) :]
            at[r["k"], r["i"]] = start + len(new if new is not None else r["sentence"])
        found = {r["sub_id"]: list(r)[1:] for r in mixed.translate_mixed_messages(spark, base).collect()}
        assert found == {k: [None if bodies[k] is None else "".join(ps), *n] for k, (ps, *n) in expected.items()}
