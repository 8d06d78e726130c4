"""Translating messages that mix languages, each sentence from its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babeltide.functions.text import WHITE_SPACE_CLASS, empty_string_array
from babeltide.operators import detector as det
from babeltide.operators import translate as tr
from babeltide.operators.lexicon import with_lexicon
from babeltide.plans import common

#: Links and addresses: runs without white space that contain ``://`` or ``@``.
LINK = f"(?<![^{WHITE_SPACE_CLASS}])[^{WHITE_SPACE_CLASS}]*?(?:://|@)[^{WHITE_SPACE_CLASS}]*+"
_OUTSIDE = f"(?!{LINK})"
#: A sentence as elsewhere, but one that ends where a link or an address begins.
SENTENCE = rf"{_OUTSIDE}[^.!?\n\r{WHITE_SPACE_CLASS}](?:{_OUTSIDE}[^.!?\n\r])*+(?:{_OUTSIDE}[.!?])*+"
#: All of a text: links, sentences and what lies between them.
PIECE = rf"(?s){LINK}|{SENTENCE}|(?:{_OUTSIDE}[.!?{WHITE_SPACE_CLASS}])++|."


def translate_in_pieces(messages: DataFrame, model, models: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``sub_id, translation, n_sentences, n_translated, n_no_model`` for every
    row of ``messages(sub_id, body)``; what is no sentence with a model stays as
    it is, character for character."""
    pieces = F.coalesce(F.regexp_extract_all("body", F.lit(PIECE), F.lit(0)), empty_string_array())
    rows = messages.select("sub_id", F.col("body").isNull().alias("no_body"), F.posexplode_outer(pieces).alias("pos", "piece"))
    is_sentence = F.coalesce(F.col("piece").rlike(rf"^[^.!?\n\r{WHITE_SPACE_CLASS}]") & ~F.col("piece").rlike(f"^{LINK}$"), F.lit(False))
    tagged = det.tag(rows.withColumn("said", F.when(is_sentence, F.col("piece"))), model, "said", "lang")
    foreign = models.where(F.col("lang") != tr.TARGET)
    done = with_lexicon(tagged, F.col("said"), foreign, lexicon, "made")
    modelled = F.broadcast(foreign.select(F.col("lang").alias("model_lang")))
    done = done.join(modelled, F.col("lang") == F.col("model_lang"), "left")
    sentence, known = F.col("said").isNotNull(), F.col("model_lang").isNotNull()
    parts = F.array_sort(F.collect_list(F.struct("pos", F.coalesce("made", "piece").alias("text"))))
    grouped = done.groupBy("sub_id").agg(
        F.first("no_body").alias("no_body"), F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"),
        F.count_if(sentence).cast("int").alias("n_sentences"), F.count_if(sentence & known).cast("int").alias("n_translated"),
        F.count_if(sentence & ~known & (F.col("lang") != tr.TARGET)).cast("int").alias("n_no_model"),
    )
    return grouped.select("sub_id", F.when(~F.col("no_body"), F.col("text")).alias("translation"), "n_sentences", "n_translated", "n_no_model")


def translate_mixed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Latest messages in English, each sentence translated from its own
    language; line breaks, links and addresses stay as written."""
    latest = common.latest(spark, base).select("sub_id", "body")
    models = tr.english_models(common.table(spark, base, "mt_models"))
    return translate_in_pieces(latest, common.stored_detector(spark, base, 1), models, common.table(spark, base, "lexicon"))
