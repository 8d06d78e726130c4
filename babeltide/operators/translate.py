"""Routed translation of messages.

The stand-in models are word-for-word lexicons.  Looking words up costs less
than finding sentences that repeat, so messages are translated whole and in
place (:mod:`babeltide.operators.lexicon`).

A neural model can replace the lexicon: give :func:`translate_messages` a
``load(src, tgt)`` that returns a function from texts to translations.  Such a
model works on distinct ``(lang, sentence)`` pairs, so a sentence repeated in
many messages is translated once, and gets no more words at a time than its
language's ``max_words``.
"""

from __future__ import annotations

import uuid
from itertools import islice
from typing import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babeltide.functions.text import chunk_words, has_sentences, sentences, white_space_words
from babeltide.operators.lexicon import with_lexicon

TARGET = "eng"

#: Words a model takes at a time if its table row names no valid limit.
MAX_WORDS = 30

TRANSLATED = "translated"
SAME_LANGUAGE = "same_language"
NO_MODEL = "no_model"
EMPTY = "empty"


def english_models(mt_models: DataFrame, target: str = TARGET) -> DataFrame:
    """One model per source language: the active one into ``target`` with
    the highest model_id.  Columns ``lang, model_id, max_words``; a limit below
    1 becomes ``MAX_WORDS``."""
    active = mt_models.where(F.col("active") & (F.col("tgt") == target))
    best = active.groupBy("src").agg(F.max_by(F.struct("model_id", "max_words"), "model_id").alias("m"))
    limit = F.when(F.col("m.max_words") >= 1, F.col("m.max_words")).otherwise(MAX_WORDS)
    return best.select(F.col("src").alias("lang"), "m.model_id", limit.alias("max_words"))


def translate_pairs(pairs: DataFrame, models: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Translate distinct ``(lang, sentence)`` pairs whose language has a model.

    Returns ``lang, sentence, translation`` and the content key ``h, n``
    (MD5 and length of the sentence)."""
    usable = pairs.select("lang", "sentence").join(F.broadcast(models.select("lang")), "lang", "left_semi")
    done = with_lexicon(usable, F.col("sentence"), models, lexicon, "translation")
    return done.select("*", F.md5("sentence").alias("h"), F.length("sentence").alias("n"))


def sentence_rows(messages: DataFrame, key: str, text_col: str, lang_col: str = "lang") -> DataFrame:
    """One row per sentence: ``key, lang, sent_no, sentence``."""
    return messages.select(
        key, F.col(lang_col).alias("lang"),
        F.posexplode(sentences(text_col)).alias("sent_no", "sentence"),
    )


def with_status(
    messages: DataFrame, text_col: str, models: DataFrame, lang_col: str = "lang", target: str = TARGET
) -> DataFrame:
    """``messages`` with ``status``: 'empty' (no sentences), 'same_language'
    (``target`` already), 'no_model' or 'translated', in this order."""
    has_model = models.select(F.col("lang").alias("__ml"), F.lit(True).alias("__has"))
    joined = messages.join(F.broadcast(has_model), F.col(lang_col) == F.col("__ml"), "left")
    status = (
        F.when(~has_sentences(text_col), EMPTY)
        .when(F.col(lang_col) == target, SAME_LANGUAGE)
        .when(F.col("__has").isNull(), NO_MODEL)
        .otherwise(TRANSLATED)
    )
    return joined.select(*messages.columns, status.alias("status"))


Loader = Callable[[str, str], Callable[[list[str]], list[str]]]


def translate_messages(
    messages: DataFrame,
    key: str,
    text_col: str,
    models: DataFrame,
    lexicon: DataFrame | None = None,
    lang_col: str = "lang",
    load: Loader | None = None,
) -> DataFrame:
    """Translate a text column row by row into English by each row's language,
    with the models that ``load`` returns or else with ``lexicon``.

    Adds ``status`` (see :func:`with_status`) and ``translation``: null for
    'empty' and 'no_model', the text unchanged for 'same_language', else the
    translated sentences joined by one space in order.  Every input row comes
    back once."""
    if load is None:
        return translate_in_place(messages, text_col, models, lambda df: with_lexicon(df, F.col(SAID), models, lexicon, MADE, lang_col), lang_col)
    # Sentences find their translations by content key, so the join shuffles
    # a few bytes per sentence instead of its text.
    need = sentence_rows(messages, key, text_col, lang_col).join(F.broadcast(models.select("lang")), "lang", "left_semi")
    need = need.where(F.col("lang") != TARGET)
    keyed = need.select(key, "lang", "sent_no", F.md5("sentence").alias("h"), F.length("sentence").alias("n"))
    done = translate_with(need.select("lang", "sentence").distinct(), models, load).select("lang", "h", "n", "translation")
    per_msg = keyed.join(done, ["lang", "h", "n"]).groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("sent_no", "translation"))).alias("ts")
    ).select(key, F.array_join(F.transform("ts", lambda x: x["translation"]), " ").alias(MADE))
    return translate_in_place(messages, text_col, models, lambda df: df.join(per_msg, key, "left"), lang_col)


#: Working columns: the sentences of a message to translate, and their translation.
SAID, MADE = "__bt_said", "__bt_made"


def translate_in_place(
    messages: DataFrame, text_col: str, models: DataFrame, translate: Callable[[DataFrame], DataFrame], lang_col: str = "lang", target: str = TARGET
) -> DataFrame:
    """``messages`` with ``status`` and ``translation`` as in
    :func:`translate_messages`, into any ``target``.  ``translate`` adds ``MADE``
    to rows with ``SAID``, which is null where nothing is to be translated."""
    status = F.col("status")
    judged = with_status(messages, text_col, models, lang_col, target)
    said = F.when(status == TRANSLATED, F.array_join(sentences(text_col), " "))
    done = translate(judged.withColumn(SAID, said))
    translation = F.when(status == SAME_LANGUAGE, F.col(text_col)).when(status == TRANSLATED, F.col(MADE))
    return done.select(*messages.columns, "status", translation.alias("translation"))


# -- chains of models --------------------------------------------------------

def routes_to(mt_models: DataFrame, target: str) -> dict[str, list[tuple[str, int]]]:
    """For every language with a chain of active models to ``target``: the
    languages on its shortest chain, each with the model that leads there.  Of
    equally short chains, the one whose codes come first is taken.

    There is at most one row per pair of languages to collect."""
    active = mt_models.where("active").groupBy("src", "tgt").agg(F.max("model_id").alias("model_id"))
    into: dict[str, dict[str, int]] = {}
    for r in active.collect():
        into.setdefault(r["tgt"], {})[r["src"]] = r["model_id"]
    routes: dict[str, list[tuple[str, int]]] = {target: []}
    reached = [target]
    while reached:
        further: dict[str, list[tuple[str, int]]] = {}
        for tgt in sorted(reached):  # the first code that leads on wins
            for src, model_id in into.get(tgt, {}).items():
                if src not in routes:
                    further.setdefault(src, [(tgt, model_id), *routes[tgt]])
        routes |= further
        reached = list(further)
    del routes[target]
    return routes


def translate_chain(
    df: DataFrame, text: str, steps: list[DataFrame], lexicon: DataFrame, out: str = "translation", lang_col: str = "lang"
) -> DataFrame:
    """``df`` with a column ``out``: ``text`` translated by several models, one
    after another.  ``steps[i]`` holds ``lang, model_id`` for the languages that
    take that many steps; each step works on what the one before it wrote."""
    columns, now = df.columns, df.withColumn(out, F.col(text))
    for models in steps:
        done = with_lexicon(now, F.col(out), models, lexicon, "__bt_next", lang_col)
        now = done.select(*columns, F.coalesce("__bt_next", out).alias(out))
    return now


# -- user-supplied models ----------------------------------------------------

#: The one model that a Python worker holds, by its use and language.
_held: dict[tuple[str, str], Callable[[list[str]], list[str]]] = {}


def _model(use: str, lang: str, load: Loader, target: str) -> Callable[[list[str]], list[str]]:
    """This worker's model of ``lang``; the one before is released first."""
    if (use, lang) not in _held:
        _held.clear()
        _held[use, lang] = load(lang, target)
    return _held[use, lang]


def translate_with(pairs: DataFrame, models: DataFrame, load: Loader, target: str = TARGET) -> DataFrame:
    """Translate distinct ``(lang, sentence)`` pairs with user-supplied models;
    returns the columns of :func:`translate_pairs`.

    ``load(src, tgt)`` must be picklable and return a function from a list of
    texts to a list of the same length.  A sentence is handed over in
    consecutive pieces of at most ``max_words`` words, whose translations are
    joined by a space.  Tasks take ranges of languages in order, and a worker
    keeps its model from task to task, so it loads each language once and
    holds one model at a time."""
    use = uuid.uuid4().hex

    def run(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                pieces = [p for ps in part["pieces"] for p in ps]
                done = _model(use, lang, load, target)(pieces)
                if len(done) != len(pieces):
                    raise ValueError(f"the model for {lang} returned {len(done)} of {len(pieces)} texts")
                rest = iter(done)
                joined = [" ".join(islice(rest, len(ps))) for ps in part["pieces"]]
                yield part.assign(translation=joined)[["lang", "sentence", "translation", "h", "n"]]

    pieces = chunk_words(white_space_words("sentence"), F.col("max_words"))
    cut = pairs.join(F.broadcast(models.select("lang", "max_words")), "lang").select(
        "lang", "sentence", pieces.alias("pieces"), F.md5("sentence").alias("h"), F.length("sentence").alias("n")
    )
    ranged = cut.repartitionByRange("lang", "h").sortWithinPartitions("lang")
    return ranged.mapInPandas(run, "lang string, sentence string, translation string, h string, n int")
