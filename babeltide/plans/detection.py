"""Jobs that tag messages and corpus lines with stored detectors and
summarise the tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from babeltide.functions.text import code_points, normalize_channel, sentences
from babeltide.operators import detector as det
from babeltide.operators.submissions import utc_day
from babeltide.operators.text_columns import describe_text
from babeltide.plans import common
from babeltide.session import job_path, dataset_key


def detect_fixed(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Latest revision of every message tagged with a stored detector."""
    t = common.tagged_latest(spark, base, model_id, class_col="class_index")
    return t.select("sub_id", "rev", "class_index", "lang")


def detect_fixed_clean(spark: SparkSession, base: str) -> DataFrame:
    """Tagging with stored detector 2, which cleans text before windowing."""
    return detect_fixed(spark, base, model_id=2)


def detect_confidence(spark: SparkSession, base: str) -> DataFrame:
    """Top language of every latest message with its probability, the
    runner-up and the margin between them."""
    t = common.tagged_latest(spark, base, 1, scores=True)
    return t.select("sub_id", "lang", "confidence", "second_lang", "margin")


def tag_table_columns(spark: SparkSession, base: str) -> DataFrame:
    """Any table with a text column gains a ``lang`` column and nothing else."""
    lines = common.table(spark, base, "line_texts")
    return det.tag(lines, common.stored_detector(spark, base, 1), "text", "lang")


def find_text_columns(spark: SparkSession, base: str) -> DataFrame:
    """Which fields of the submissions hold running text, and in which languages."""
    return describe_text(common.table(spark, base, "submissions"), common.stored_detector(spark, base, 1))


def _test_rows_with_expected(spark: SparkSession, base: str) -> DataFrame:
    space = common.label_space(spark, base)
    test = common.corpus_split(spark, base, "test")
    return test.select(
        "shard",
        "line_no",
        "sentence",
        space.encode("label").alias("expected_index"),
        space.resolve("label").alias("expected"),
    )


def detector_accuracy_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of both stored detectors on the test corpus against the
    written labels (no alias resolution; an unsupported label predicted as
    the sentinel counts as correct)."""
    rows = _test_rows_with_expected(spark, base).select("sentence", "expected_index")
    out = None
    for model_id in (1, 2):
        model = common.stored_detector(spark, base, model_id)
        scored = det.tag(rows, model, "sentence", "lang", "pred").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("pred") == F.col("expected_index")).alias("n_correct"),
        )
        scored = scored.select(F.lit(model_id).cast("bigint").alias("model_id"), "*")
        out = scored if out is None else out.unionByName(scored)
    return out.select(
        "model_id",
        "n_rows",
        F.col("n_correct").cast("bigint"),
        F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
    )


def confusion(scored: DataFrame) -> DataFrame:
    """Counts per (expected, predicted) pair."""
    return scored.groupBy("expected", "predicted").agg(F.count(F.lit(1)).alias("n"))


def detector_confusion(spark: SparkSession, base: str) -> DataFrame:
    """Expected (aliases resolved) against predicted codes for detector 1."""
    rows = _test_rows_with_expected(spark, base).select("sentence", "expected")
    tagged = det.tag(rows, common.stored_detector(spark, base, 1), "sentence", "predicted")
    return confusion(tagged)


def per_language_quality(conf: DataFrame) -> DataFrame:
    """Support, precision, recall and F1 per code from confusion counts.

    Each confusion cell contributes to its expected and to its predicted
    code; one aggregation per code then gives all three counts."""
    cells = conf.select(
        F.explode(
            F.array(
                F.struct(F.col("expected").alias("code"), F.col("n").alias("support"),
                         F.lit(0).cast("bigint").alias("n_predicted"),
                         F.when(F.col("expected") == F.col("predicted"), F.col("n"))
                         .otherwise(0).cast("bigint").alias("tp")),
                F.struct(F.col("predicted").alias("code"), F.lit(0).cast("bigint").alias("support"),
                         F.col("n").alias("n_predicted"), F.lit(0).cast("bigint").alias("tp")),
            )
        ).alias("c")
    ).select("c.*")
    per = cells.groupBy("code").agg(
        F.sum("support").alias("support"),
        F.sum("n_predicted").alias("n_predicted"),
        F.sum("tp").alias("tp"),
    )
    precision = F.when(F.col("n_predicted") > 0, F.col("tp") / F.col("n_predicted"))
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support"))
    with_pr = per.select("code", "support", "n_predicted", "tp",
                         precision.alias("precision"), recall.alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(p.isNull() | r.isNull(), None).when(p + r == 0, 0.0).otherwise(2 * p * r / (p + r))
    return with_pr.withColumn("f1", f1)


def detector_per_language_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per-language support, precision, recall and F1 of detector 1."""
    return per_language_quality(detector_confusion(spark, base))


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Save stored detector 1 as a pipeline model, load it back and tag the
    latest messages with the loaded model."""
    path = job_path(spark, "models", "stored-detector-1", dataset_key(base))
    det.save_detector(common.stored_detector(spark, base, 1), path)
    loaded = det.load_detector(path)
    t = det.tag(common.latest(spark, base), loaded, "body", "lang", "class_index")
    return t.select("sub_id", "rev", "class_index", "lang")


def active_english_sources(spark: SparkSession, base: str) -> DataFrame:
    """Source languages with an active model into English."""
    models = common.table(spark, base, "mt_models")
    return models.where("active AND tgt = 'eng'").select(F.col("src").alias("lang")).distinct()


def batch_languages(spark: SparkSession, base: str) -> DataFrame:
    """Detected languages in the batch with volumes and model availability.

    The per-language summary has one row per language, so it is joined with
    the (fixed) model table by a broadcast hash join."""
    t = common.tagged_latest(spark, base, 1)
    per = t.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum(code_points("body")), F.lit(0)).cast("bigint").alias("n_chars"),
    )
    total = F.sum("n_messages").over(Window.partitionBy())
    models = active_english_sources(spark, base).withColumn("has_model", F.lit(True))
    return (
        per.withColumn("share", F.col("n_messages") / total)
        .join(F.broadcast(models), "lang", "left")
        .select("lang", "n_messages", "n_chars", "share",
                F.coalesce("has_model", F.lit(False)).alias("has_model"))
    )


def declared_vs_detected(spark: SparkSession, base: str) -> DataFrame:
    """Per channel, how often the client's declared language matches the detected one."""
    space = common.label_space(spark, base)
    t = common.tagged_latest(spark, base, 1, extra=["channel", "lang_hint"])
    hint = space.resolve_hint("lang_hint")
    per = t.select(normalize_channel("channel").alias("channel_norm"), hint.alias("hint"), "lang")
    agg = per.groupBy("channel_norm").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count("hint").alias("n_with_hint"),
        F.count_if(F.col("hint") == F.col("lang")).alias("n_agree"),
    )
    return agg.select(
        "channel_norm",
        "n_messages",
        "n_with_hint",
        F.col("n_agree").cast("bigint"),
        F.when(F.col("n_with_hint") > 0, F.col("n_agree") / F.col("n_with_hint")).alias("agree_rate"),
    )


def language_mix_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Detected languages of the latest messages per normalised channel."""
    t = common.tagged_latest(spark, base, 1, extra=["channel"])
    per = t.groupBy(normalize_channel("channel").alias("channel_norm"), "lang").agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    total = F.sum("n_messages").over(Window.partitionBy("channel_norm"))
    return per.withColumn("share", F.col("n_messages") / total)


def weekly_drift(messages: DataFrame) -> DataFrame:
    """Language mix of ``messages(channel_norm, week, lang)`` per channel and
    week beside that of the week before.

    ``drift`` is half the sum of all changes in share: 0 for the same mix, 1
    for nothing in common, null after a week without messages."""
    counts = messages.groupBy("channel_norm", "week", "lang").agg(F.count(F.lit(1)).alias("n"))
    now = counts.withColumn("before", F.lit(0).cast("bigint"))
    later = counts.select("channel_norm", F.date_add("week", 7).alias("week"), "lang", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("before"))
    both = now.unionByName(later).groupBy("channel_norm", "week", "lang").agg(F.sum("n").alias("n_messages"), F.sum("before").alias("before"))
    of_week = Window.partitionBy("channel_norm", "week")
    totals = both.withColumn("total", F.sum("n_messages").over(of_week)).withColumn("total_before", F.sum("before").over(of_week))
    shares = totals.where("total > 0").select(
        "channel_norm", "week", "lang", "n_messages",
        (F.col("n_messages") / F.col("total")).alias("share"),
        F.try_divide("before", "total_before").alias("prev_share"),
    ).withColumn("change", F.col("share") - F.col("prev_share"))
    return shares.withColumn("drift", F.sum(F.abs("change")).over(of_week) / 2)


def detector_drift_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's language mix per UTC calendar week against the week
    before, to spot clients whose traffic changes language."""
    t = common.tagged_latest(spark, base, 1, extra=["channel", "created_at"]).where("created_at is not null")
    week = F.trunc(utc_day("created_at"), "week").alias("week")
    return weekly_drift(t.select(normalize_channel("channel").alias("channel_norm"), week, "lang"))


def language_daily_trend(spark: SparkSession, base: str) -> DataFrame:
    """New messages and distinct accounts per UTC creation day and language."""
    t = common.tagged_latest(spark, base, 1, extra=["account_id", "created_at"])
    return (
        t.where(F.col("created_at").isNotNull())
        .groupBy(utc_day("created_at").alias("day"), "lang")
        .agg(F.count(F.lit(1)).alias("n_messages"),
             F.count_distinct("account_id").alias("n_accounts"))
    )


def account_language_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each account's languages and its main language.

    Counting first by (account, lang) keeps the hot account's rows spread
    over many tasks with partial aggregation; the per-account step then
    works on one small row per language."""
    t = common.tagged_latest(spark, base, 1, extra=["account_id"])
    per = t.groupBy("account_id", "lang").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("lang") != "UNKNOWN"
    # The smallest (-n, lang) is the most frequent language, ties to the
    # smallest code in code-point order.
    acc = per.groupBy("account_id").agg(
        F.sum("n").alias("n_messages"),
        F.count_if(known).alias("n_languages"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("neg_n"), F.col("lang")))).alias("__top"),
    )
    top_lang = F.col("__top")["lang"]
    top_n = -F.col("__top")["neg_n"]
    return acc.select(
        "account_id",
        F.col("n_messages").cast("bigint"),
        F.col("n_languages").cast("bigint"),
        top_lang.alias("top_lang"),
        (top_n / F.col("n_messages")).alias("top_share"),
    )


def sentence_rows(latest: DataFrame) -> DataFrame:
    """One row per sentence of the latest bodies: ``sub_id, sent_no, sentence``."""
    return latest.select(
        "sub_id", F.posexplode(sentences("body")).alias("sent_no", "sentence")
    )


def mixed_language_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose sentences are detected in two or more languages."""
    sents = sentence_rows(common.latest(spark, base))
    tagged = det.tag(sents, common.stored_detector(spark, base, 1), "sentence", "lang")
    per = tagged.groupBy("sub_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_sentences"),
        F.array_sort(F.collect_set(F.when(F.col("lang") != "UNKNOWN", F.col("lang")))).alias("langs"),
    )
    return per.select(
        "sub_id", "n_sentences", "langs", F.size("langs").alias("n_langs"),
        (F.size("langs") >= 2).alias("mixed"),
    )
