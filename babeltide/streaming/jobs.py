"""Streaming jobs over submissions.

Each job takes the files that arrived since its last run, keeps its progress in
a checkpoint under the shared job folder (a restart neither loses nor repeats
input) and returns the result table read back from its sink.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babeltide.operators import detector as det
from babeltide.operators import translate as tr
from babeltide.operators.submissions import utc_day, utc_hour
from babeltide.operators.upsert import apply_batches, read_current
from babeltide.plans import common
from babeltide.session import dataset_key, job_path
from babeltide.sources.tables import SUBMISSIONS_SCHEMA, table_path
from babeltide.streaming.sources import append_batch, append_once, process_arrivals, read_changelog


def _root(spark: SparkSession, name: str, base: str, source: str | None) -> str:
    return job_path(spark, "streams", name, dataset_key(source or base))


def _process(spark: SparkSession, base: str, source: str | None, root: str, handle) -> None:
    """Hand newly arrived submissions to ``handle``: those of the table folder,
    or of a landing folder of submission files."""
    process_arrivals(spark, source or table_path(base, "submissions"), SUBMISSIONS_SCHEMA, root, handle)


TAGS = "sub_id bigint, rev int, account_id bigint, received_at timestamp, lang string, day date"


def stream_tag_submissions(spark: SparkSession, base: str, source: str | None = None) -> DataFrame:
    """Tag arriving submissions with stored detector 1, one row per revision.

    A redelivery may land any time after the first copy.  It has the same
    arrival time, so only tags of the same days are searched for it."""
    root = _root(spark, "tag", base, source)
    model = common.stored_detector(spark, base, 1)
    tag = lambda fresh: det.tag(fresh, model, "body", "lang").drop("body")

    def append(rows: DataFrame, batch_id: int) -> None:
        rows = rows.select("sub_id", "rev", "account_id", "received_at", "body", utc_day("received_at").alias("day"))
        append_once(root + "/tags", TAGS, rows, batch_id, ["sub_id", "rev"], "day", tag)

    _process(spark, base, source, root, append)
    return read_changelog(spark, root + "/tags", TAGS).select("sub_id", "rev", "account_id", "received_at", "lang")


MESSAGES = "sub_id bigint, window_start timestamp, lang string, day date"
COUNTS = "window_start timestamp, lang string, n bigint"


def count_new_messages(rows: DataFrame, batch_id: int, root: str, model: PipelineModel, late_after_hours: int = 24) -> None:
    """Count the first revisions in ``rows`` that were not counted before.

    A row that arrives more than ``late_after_hours`` after its creation, or
    without ``created_at``, is dropped by rule.  The rule looks at one row at a
    time: a client whose clock runs ahead can't make other rows late.

    Each batch appends its own counts per hour, which readers add up.  The ids
    of counted messages are kept by day of creation, to know copies; once an
    hour is finished, no row of its day arrives and these ids aren't read again."""
    in_time = F.col("received_at") <= F.col("created_at") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    hour = utc_hour("created_at").alias("window_start")
    first = rows.where((F.col("rev") == 1) & in_time).select("sub_id", hour, "body", utc_day("created_at").alias("day"))
    tag = lambda fresh: det.tag(fresh, model, "body", "lang").drop("body")
    append_once(root + "/messages", MESSAGES, first, batch_id, ["sub_id"], "day", tag)
    own = read_changelog(rows.sparkSession, root + "/messages", MESSAGES).where(F.col("batch_id") == batch_id)
    append_batch(root + "/counts", own.groupBy("window_start", "lang").agg(F.count("*").alias("n")), batch_id)


def stream_language_counts_hourly(spark: SparkSession, base: str, source: str | None = None) -> DataFrame:
    """New messages per creation hour and detected language, late rows dropped."""
    root = _root(spark, "hourly", base, source)
    model = common.stored_detector(spark, base, 1)
    _process(spark, base, source, root, lambda rows, batch_id: count_new_messages(rows, batch_id, root, model))
    counts = read_changelog(spark, root + "/counts", COUNTS)
    return counts.groupBy("window_start", "lang").agg(F.sum("n").alias("n_messages"))


def first_arrivals(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """The earliest arrival of every (account, lang, sub_id).

    With one small row per message and language the account summary can be
    rebuilt exactly at any time; no per-account set of messages is held in
    memory, which keeps the hot account cheap."""
    tagged = det.tag(rows.select("sub_id", "account_id", "received_at", "body"), model, "body", "lang")
    known = tagged.where(F.col("lang") != "UNKNOWN")
    return known.groupBy("account_id", "lang", "sub_id").agg(F.min("received_at").alias("received_at"))


def first_language_summary(changelog: DataFrame) -> DataFrame:
    per_msg = changelog.groupBy("account_id", "lang", "sub_id").agg(F.min("received_at").alias("t"))
    per = per_msg.groupBy("account_id", "lang").agg(
        F.min(F.struct("t", "sub_id")).alias("first"), F.count(F.lit(1)).alias("n_messages")
    )
    return per.select(
        "account_id", "lang",
        F.col("first.t").alias("first_received_at"), F.col("first.sub_id").alias("first_sub_id"),
        "n_messages",
    )


def stream_first_language_per_account(spark: SparkSession, base: str, source: str | None = None) -> DataFrame:
    """First time each account writes in each detected language."""
    root = _root(spark, "first-language", base, source)
    model = common.stored_detector(spark, base, 1)
    append = lambda rows, batch_id: append_batch(root + "/changelog", first_arrivals(rows, model), batch_id)
    _process(spark, base, source, root, append)
    schema = "account_id bigint, lang string, sub_id bigint, received_at timestamp"
    return first_language_summary(read_changelog(spark, root + "/changelog", schema))


def stream_translate_upsert(spark: SparkSession, base: str, source: str | None = None) -> DataFrame:
    """Translate arriving revisions and upsert them by sub_id, highest revision winning.

    Each micro-batch is merged into a versioned table whose log records the
    batch ids already applied, so a replayed micro-batch is not applied twice."""
    root = _root(spark, "translate-upsert", base, source)
    model = common.stored_detector(spark, base, 1)
    models = tr.english_models(common.table(spark, base, "mt_models"))
    lexicon = common.table(spark, base, "lexicon")

    def prepare(pending: DataFrame) -> DataFrame:
        best = pending.groupBy("sub_id").agg(F.max_by(F.struct("rev", "body"), "rev").alias("k"))
        flat = best.select("sub_id", F.col("k.rev").alias("rev"), F.col("k.body").alias("body"))
        tagged = det.tag(flat, model, "body", "lang")
        out = tr.translate_messages(tagged, "sub_id", "body", models, lexicon)
        return out.select("sub_id", "rev", "lang", "status", "translation")

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("sub_id", "rev", "body").withColumn("batch", F.lit(f"micro-batch-{batch_id}"))
        apply_batches(spark, root + "/table", rows, "batch", prepare, "sub_id", "rev")

    _process(spark, base, source, root, merge)
    table = read_current(spark, root + "/table")
    if table is None:
        return spark.createDataFrame(
            [], "sub_id bigint, rev int, lang string, status string, translation string")
    return table
