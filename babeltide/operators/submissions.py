"""Submissions as delivered: at-least-once rows, edits as higher revisions.

Rows equal in ``(sub_id, rev)`` are identical copies.  Reducing to the latest
revision is one aggregation keyed by ``sub_id`` with map-side partial
aggregation, so redelivered copies collapse before the shuffle; the key is
the message id, never the (skewed) account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babeltide.functions.text import is_blank, normalize_channel

LATEST_COLUMNS = [
    "sub_id",
    "rev",
    "account_id",
    "channel",
    "lang_hint",
    "created_at",
    "received_at",
    "body",
]


def latest_revisions(submissions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``sub_id``: the row with the highest ``rev``, plus
    ``n_revisions`` (distinct revisions) and ``first_received_at`` (earliest
    arrival of any of its rows).  Unused outputs are pruned by the optimizer."""
    columns = columns or LATEST_COLUMNS
    kept = [c for c in columns if c != "sub_id"]
    latest = F.max_by(F.struct(*kept), "rev")
    agg = (
        submissions.groupBy("sub_id")
        .agg(
            latest.alias("__latest"),
            F.size(F.collect_set("rev")).cast("long").alias("n_revisions"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    return agg.select("sub_id", *[F.col("__latest")[c].alias(c) for c in kept],
                      "n_revisions", "first_received_at")


def latest_bodies(submissions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Latest revision per ``sub_id`` with only the columns a job needs."""
    cols = ["rev", "body", *(extra or [])]
    latest = F.max_by(F.struct(*cols), "rev")
    return submissions.groupBy("sub_id").agg(latest.alias("__l")).select(
        "sub_id", *[F.col("__l")[c].alias(c) for c in cols]
    )


def distinct_revisions(submissions: DataFrame) -> DataFrame:
    """Collapse redelivered copies: one row per ``(sub_id, rev)``.

    Copies are identical, so any row of a group stands for it; ``any_value``
    keeps this a hash aggregation with partial aggregation before the shuffle."""
    others = [c for c in submissions.columns if c not in ("sub_id", "rev")]
    return submissions.groupBy("sub_id", "rev").agg(
        *[F.any_value(c).alias(c) for c in others]
    ).select(*submissions.columns)


def validation_reason() -> "F.Column":
    """First failing rule, or null when the revision is valid."""
    return (
        F.when(is_blank("body"), "no_body")
        .when(F.col("created_at").isNull(), "no_created_at")
        .when(F.col("created_at") > F.col("received_at"), "clock_skew")
    )


def validate(revisions: DataFrame) -> DataFrame:
    """Add ``channel_norm``, ``valid`` and ``reason`` to distinct revisions."""
    reason = validation_reason()
    return revisions.select(
        "sub_id",
        "rev",
        "account_id",
        normalize_channel("channel").alias("channel_norm"),
        "created_at",
        "received_at",
        "body",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def quality_report(submissions: DataFrame) -> DataFrame:
    """Delivery and validity problems per normalised channel.

    Delivered rows are first reduced to distinct revisions with a count of
    copies, so each problem is counted once per revision; of the body, only
    whether it is blank is shuffled."""
    per_rev = submissions.groupBy("sub_id", "rev").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("channel").alias("channel"),
        F.any_value(is_blank("body")).alias("no_body"),
        F.any_value("created_at").alias("created_at"),
        F.any_value("received_at").alias("received_at"),
    )
    late = F.col("received_at") > F.col("created_at") + F.expr("INTERVAL 1 HOUR")
    return (
        per_rev.withColumn("channel_norm", normalize_channel("channel"))
        .groupBy("channel_norm")
        .agg(
            F.sum("copies").alias("n_rows"),
            (F.sum("copies") - F.count(F.lit(1))).alias("n_redelivered"),
            F.count_if(F.col("rev") > 1).alias("n_edits"),
            F.count_if("no_body").alias("n_no_body"),
            F.count_if(F.col("created_at").isNull()).alias("n_no_created_at"),
            F.count_if(late).alias("n_late"),
            F.count_if(F.col("created_at") > F.col("received_at")).alias("n_clock_skew"),
        )
        .select(
            "channel_norm",
            *[
                F.col(c).cast("bigint")
                for c in [
                    "n_rows",
                    "n_redelivered",
                    "n_edits",
                    "n_no_body",
                    "n_no_created_at",
                    "n_late",
                    "n_clock_skew",
                ]
            ],
        )
    )


def utc_day(ts: "F.Column | str") -> "F.Column":
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: "F.Column | str") -> "F.Column":
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(c) / hour) * hour)
