"""Routed translation with a word-for-word stand-in model."""

import math

import pytest
from pyspark.sql import functions as F

from babeltide.operators import translate as tr
from babeltide.operators.lexicon import with_lexicon
from babeltide.plans import common


def _models(spark):
    return spark.createDataFrame(
        [("spa", 1, 30), ("deu", 2, 30)], "lang string, model_id long, max_words int"
    )


def _lexicon(spark):
    # A made-up stand-in lexicon for the test.
    return spark.createDataFrame(
        [(1, "el", "the"), (1, "gato", "cat"), (1, "gato", "cat"), (2, "der", "the")],
        "model_id long, word string, translation string",
    )


def test_routed_statuses(spark):
    msgs = spark.createDataFrame(
        [(1, "spa", "el gato"), (2, "deu", "der zork"), (3, "eng", "the cat"),
         (4, "fra", "le chat"), (5, "spa", None), (6, "spa", "el gato")],
        "id long, lang string, text string",
    )
    out = tr.translate_messages(msgs, "id", "text", _models(spark), _lexicon(spark))
    got = {r["id"]: (r["translation"], r["status"]) for r in out.collect()}
    assert got == {
        1: ("the cat", "translated"),
        2: ("the zork", "translated"),
        3: ("the cat", "same_language"),
        4: (None, "no_model"),
        5: (None, "empty"),
        6: ("the cat", "translated"),
    }


def test_large_lexicons_are_dealt_out_with_the_texts(spark, sf0001):
    """The same translations whether lexicons travel or are dealt out."""
    tagged = common.tagged_latest(spark, sf0001, 1).withColumn("text", F.when(F.col("sub_id") % 9 > 0, F.col("body")))
    models = tr.english_models(common.table(spark, sf0001, "mt_models"))
    by = lambda carried: sorted(map(str, with_lexicon(
        tagged, F.col("text"), models, common.table(spark, sf0001, "lexicon"), "out", carried=carried).collect()))
    assert by(0) == by(1 << 30)


def test_no_row_per_word(spark, sf0001):
    messages = common.table(spark, sf0001, "submissions").withColumn("lang", F.lit("spa"))
    plan = tr.translate_messages(messages, "sub_id", "body", _models(spark), _lexicon(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Generate " not in plan and "Exchange hashpartitioning" not in plan


def test_case_and_punctuation(spark):
    pairs = spark.createDataFrame([("spa", "El gato.")], "lang string, sentence string")
    out = tr.translate_pairs(pairs, _models(spark), _lexicon(spark)).first()
    assert out["translation"] == "the cat."


def test_sentences_joined_in_order(spark):
    msgs = spark.createDataFrame([(1, "spa", "El gato! el gato?\nGato")], "id long, lang string, text string")
    out = tr.translate_messages(msgs, "id", "text", _models(spark), _lexicon(spark)).first()
    assert out["translation"] == "the cat! the cat? cat"


def test_supplied_models_get_bounded_pieces_and_load_once(spark, tmp_path):
    log = str(tmp_path / "loads")
    long = " ".join(f"w{i}" for i in range(65))
    msgs = spark.createDataFrame(
        [(1, "spa", long), (2, "deu", "eins zwei. drei"), (3, "eng", "one"), (4, "fra", "un"), (5, "spa", None)]
        + [(i, "spa", f"hola {i}") for i in range(6, 200)],
        "id long, lang string, text string",
    )

    def load(src, tgt):
        import os

        with open(log, "a") as f:
            f.write(f"{os.getpid()} {src}\n")
        return lambda texts: [f"{src}>{tgt}:{len(t.split())}" for t in texts]

    rows = tr.translate_messages(msgs, "id", "text", _models(spark), load=load).collect()
    got = {r["id"]: (r["status"], r["translation"]) for r in rows}
    assert len(rows) == 199
    assert got[1] == ("translated", "spa>eng:30 spa>eng:30 spa>eng:5")
    assert got[2] == ("translated", "deu>eng:2 deu>eng:1")
    assert got[3] == ("same_language", "one") and got[4] == ("no_model", None) and got[5] == ("empty", None)
    with open(log) as f:
        loads = f.read().splitlines()
    assert len(loads) == len(set(loads))
