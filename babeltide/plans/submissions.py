"""Submission jobs: ingest and validation, latest revisions, tagged upserts,
quality reports, CSV round trips and language hints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from babeltide.operators import detector as det
from babeltide.operators import submissions as subs
from babeltide.operators.retention import expire, versions
from babeltide.operators.upsert import apply_batches, apply_each_batch, read_current
from babeltide.plans import common
from babeltide.session import dataset_key, job_path
from babeltide.sources.csvio import read_csv, write_csv
from babeltide.sources.versions import new_version, publish, write_parquet


def ingest_submissions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Collapse redeliveries, validate each revision and write the clean
    table and the quarantine (invalid revisions with their reason).  A rerun
    replaces both.  Returns all revisions as written."""
    root = out or job_path(spark, "ingest", dataset_key(base))
    revisions = subs.validate(subs.distinct_revisions(common.table(spark, base, "submissions")))
    # One write with a partition per outcome keeps a single pass over the
    # input; the valid=true folder is the clean table, valid=false the quarantine.
    version = write_parquet(spark, revisions, root, ["valid"])
    written = spark.read.parquet(version)
    return written.select(
        "sub_id", "rev", "account_id", "channel_norm", "created_at", "received_at", "body",
        F.col("valid").cast("boolean").alias("valid"), "reason",
    )


def latest_revisions(spark: SparkSession, base: str) -> DataFrame:
    """The newest revision of every message with its revision count and first arrival."""
    return subs.latest_revisions(common.table(spark, base, "submissions"))


def submission_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Delivery and validity problems per normalised channel."""
    return subs.quality_report(common.table(spark, base, "submissions"))


def hint_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct declared language hint resolved to a catalog code."""
    space = common.label_space(spark, base)
    hints = common.table(spark, base, "submissions").where(F.col("lang_hint").isNotNull())
    per = hints.groupBy("lang_hint").agg(F.count(F.lit(1)).alias("n_rows"))
    return per.select("lang_hint", space.resolve_hint("lang_hint").alias("code"), "n_rows")


def csv_text_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Message bodies exported to CSV with a header and read back by header."""
    rows = common.table(spark, base, "submissions").select("sub_id", "rev", "body").distinct()
    root = job_path(spark, "csv", dataset_key(base), "bodies")
    path = new_version(root)
    write_csv(rows, path)
    publish(spark, root, path)
    back = read_csv(spark, path, "sub_id bigint, rev int, body string")
    return back.select("sub_id", "rev", "body")


def _by_day(spark: SparkSession, base: str) -> DataFrame:
    """Submissions with the UTC day they were received on, as ``batch``."""
    day = F.date_format(subs.utc_day("received_at"), "yyyy-MM-dd")
    return common.table(spark, base, "submissions").withColumn("batch", day)


def _best_tagged(spark: SparkSession, base: str, *by: str) -> Callable[[DataFrame], DataFrame]:
    """A function from rows to the best revision of each message, tagged by
    stored detector 1; one per message and value of ``by``."""
    model = common.stored_detector(spark, base, 1)

    def prepare(pending: DataFrame) -> DataFrame:
        best = pending.groupBy("sub_id", *by).agg(
            F.max_by(F.struct("rev", "body", "received_at"), "rev").alias("k"),
            F.min("received_at").alias("first_received_at"),
        )
        flat = best.select(
            "sub_id", F.col("k.rev").alias("rev"), F.col("k.body").alias("body"),
            "first_received_at", F.col("k.received_at").alias("last_received_at"), *by,
        )
        tagged = det.tag(flat, model, "body", "lang")
        return tagged.select("sub_id", "rev", "lang", "first_received_at", "last_received_at", *by)

    return prepare


def upsert_tagged_submissions(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge daily batches (rows received on one UTC day) into a table keyed
    by sub_id where the highest revision wins, each kept revision tagged by
    stored detector 1.  Batches already applied are skipped on rerun, and the
    others are appended: the table is merged when it is read."""
    root = root or job_path(spark, "upsert", dataset_key(base))
    return apply_batches(spark, root, _by_day(spark, base), "batch", _best_tagged(spark, base), "sub_id", "rev", "first_received_at")


def expire_table_versions(spark: SparkSession, base: str, root: str | None = None, days: int = 7) -> DataFrame:
    """Publish a version of the tagged message table for every day and remove
    those that were replaced more than ``days`` days before the last one.

    Returns one row per version ever published, with the messages it holds or
    held.  Only folders written in the same run are deleted; those of earlier
    runs are named by :func:`babeltide.operators.retention.unused_folders`."""
    root = root or job_path(spark, "daily-versions", dataset_key(base))
    rows = _by_day(spark, base)
    made = apply_each_batch(spark, root, rows, "batch", _best_tagged(spark, base, "batch"), "sub_id", "rev", "first_received_at")
    expire(spark, root, made, days)
    table = read_current(spark, root)
    new = table.groupBy(subs.utc_day("first_received_at").alias("day")).agg(F.count("*").alias("n"))
    # one row per day
    so_far = F.coalesce(F.sum("n").over(Window.orderBy("day")), F.lit(0)).alias("n_messages")
    return versions(spark, root, days).join(new, "day", "left").select("day", so_far, "kept")
