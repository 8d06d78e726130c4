"""Jobs that reuse translations or chain them: a translation memory, the move
to another detector, and translation by way of other languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from babeltide.functions.text import sentences
from babeltide.operators import detector as det
from babeltide.operators import submissions as subs
from babeltide.operators import translate as tr
from babeltide.operators.upsert import grown_batches
from babeltide.plans import common
from babeltide.plans.translation import routed, tagged_once, translate_routed
from babeltide.session import dataset_key, job_path
from babeltide.sources.versions import current, new_version, write_parquet


def translate_via_pivot(spark: SparkSession, base: str, target: str = "spa") -> DataFrame:
    """Every latest message translated into ``target``, over other languages
    where no model leads there directly."""
    routes = tr.routes_to(common.table(spark, base, "mt_models"), target)
    named = [(lang, ">".join([lang, *[code for code, _ in steps]]), [m for _, m in steps]) for lang, steps in routes.items()]
    chains = spark.createDataFrame(named, "lang string, route string, model_ids array<long>")
    steps = [
        chains.where(F.size("model_ids") > i).select("lang", F.col("model_ids")[i].alias("model_id"))
        for i in range(max(map(len, routes.values()), default=0))
    ]
    lexicon = common.table(spark, base, "lexicon")
    out = tr.translate_in_place(
        tagged_once(spark, base), "body", chains, lambda df: tr.translate_chain(df, tr.SAID, steps, lexicon, tr.MADE), target=target
    )
    route = F.when(F.col("status") == tr.TRANSLATED, F.col("route")).alias("route")
    return out.join(F.broadcast(chains), "lang", "left").select("sub_id", "lang", "status", route, "translation")


def retranslate_after_detector_change(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Move the table that ``translate_routed`` wrote to stored detector 2.

    Only messages whose language changed are translated, and those that came or
    were edited since the table was written; all others keep their translation.
    The new table is published once it is complete, beside the old one, so a
    repeated run starts from the same rows and gives the same result."""
    old_root = job_path(spark, "routed", dataset_key(base))
    old_path = current(spark, old_root)
    old = spark.read.parquet(old_path) if old_path else translate_routed(spark, base)
    old = old.withColumnsRenamed({"rev": "old_rev", "lang": "old_lang"})
    tagged = common.tagged_latest(spark, base, 2).select("sub_id", "rev", "lang", "body").checkpoint(eager=True)
    known = tagged.join(old.select("sub_id", "old_rev", "old_lang"), "sub_id", "left")
    same = F.col("old_lang").eqNullSafe(F.col("lang")) & F.col("old_rev").eqNullSafe(F.col("rev"))
    fresh = routed(spark, base, known.where(~same).select(*tagged.columns))
    kept = known.where(same).select("sub_id", "rev", "lang").join(old.select("sub_id", "status", "translation"), "sub_id")
    both = fresh.unionByName(kept).join(old.select("sub_id", "old_lang"), "sub_id", "left")
    changed = (~F.col("old_lang").eqNullSafe(F.col("lang"))).alias("changed")
    moved = both.select("sub_id", "rev", "old_lang", "lang", changed, "status", "translation")
    return spark.read.parquet(write_parquet(spark, moved, root or job_path(spark, "retranslated", dataset_key(base))))


def translation_memory_daily(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Translate the messages of days not worked yet, sentence by sentence,
    reusing what is in the memory; report per day and language what that saved.

    A run writes the sentences of its days and the new translations to folders
    of their own, then one log row, which commits both.  A day that has grown is
    worked again and replaces its earlier sentences, while their translations
    stay in the memory.  The report follows from the sentences of all days."""
    root = root or job_path(spark, "memory", dataset_key(base))
    rows = common.table(spark, base, "submissions").withColumn("day", subs.utc_day("received_at"))
    log = _memory_log(spark, root)
    done = None if log is None else log.select(F.explode("days").alias("d")).select("d.*")
    # one row per day
    days = grown_batches(rows, "day", done)
    if days:
        _work_days(spark, base, root, rows, days, log)
        log = _memory_log(spark, root)
    if log is None:
        return spark.createDataFrame(
            [], "day date, lang string, n_sentences bigint, n_reused bigint, n_new bigint, saved_share double"
        )
    return _memory_report(spark, log)


def _memory_log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root + "/_log")
    except AnalysisException:
        return None


def translation_memory(spark: SparkSession, log: DataFrame) -> DataFrame:
    """The memory: ``lang, sentence, translation`` with content key ``h, n``."""
    return spark.read.parquet(*[r["memory"] for r in log.select("memory").collect()])


def _work_days(spark: SparkSession, base: str, root: str, rows: DataFrame, days: list, log: DataFrame | None) -> None:
    run = 1 if log is None else log.agg(F.max("run")).first()[0] + 1
    models = tr.english_models(common.table(spark, base, "mt_models")).where(F.col("lang") != tr.TARGET)
    pending = rows.where(F.col("day").cast("string").isin([d for d, _ in days]))
    revisions = pending.groupBy("day", "sub_id", "rev").agg(F.any_value("body").alias("body"))
    tagged = det.tag(revisions, common.stored_detector(spark, base, 1), "body", "lang")
    said = tagged.join(F.broadcast(models.select("lang")), "lang", "left_semi").select("day", "lang", F.explode(sentences("body")).alias("sentence"))
    per_day = said.groupBy("day", "lang", "sentence").agg(F.count("*").alias("times"))
    keyed = per_day.select("*", F.md5("sentence").alias("h"), F.length("sentence").alias("n"), F.lit(run).alias("run"))
    seen = new_version(root + "/sentences")
    keyed.write.parquet(seen)
    missing = spark.read.parquet(seen).select("lang", "sentence", "h", "n").distinct()
    if log is not None:
        missing = missing.join(translation_memory(spark, log), ["lang", "h", "n"], "left_anti")
    memory = new_version(root + "/translations")
    tr.translate_pairs(missing.select("lang", "sentence"), models, common.table(spark, base, "lexicon")).write.parquet(memory)
    entry = spark.createDataFrame(
        [(run, seen, memory, days)],
        "run int, sentences string, memory string, days array<struct<batch: string, n_rows: long>>",
    )
    entry.coalesce(1).write.mode("append").parquet(root + "/_log")


def _memory_report(spark: SparkSession, log: DataFrame) -> DataFrame:
    last = log.select("run", F.explode("days").alias("d")).groupBy(F.to_date("d.batch").alias("day")).agg(F.max("run").alias("run"))
    seen = spark.read.parquet(*[r["sentences"] for r in log.select("sentences").collect()]).join(last, ["day", "run"], "left_semi")
    per_day = seen.groupBy("day", "lang").agg(F.sum("times").alias("n_sentences"), F.count("*").alias("n_distinct"))
    first = seen.groupBy("lang", "h", "n").agg(F.min("day").alias("day")).groupBy("day", "lang").agg(F.count("*").alias("new"))
    n_new = F.coalesce("new", F.lit(0)).cast("bigint")
    return per_day.join(first, ["day", "lang"], "left").select(
        "day", "lang", "n_sentences", (F.col("n_distinct") - n_new).alias("n_reused"), n_new.alias("n_new"),
        ((F.col("n_sentences") - n_new) / F.col("n_sentences")).alias("saved_share"),
    )
