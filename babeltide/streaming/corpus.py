"""Continuous corpus building as text and label files land.

Text lines and label lines arrive in any order.  New lines are appended to one
changelog each, dealt to buckets by shard, and add to small tables of line counts
per shard.  The counts tell which shards have become complete, as many label
lines as text lines, and only the buckets of these are read again to pair their
lines.  So a new file doesn't cause a read of all earlier lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from babeltide.operators import corpus as corpus_ops
from babeltide.session import dataset_key, ensure_checkpoint_dir, job_path
from babeltide.sources.tables import LINE_LABELS_SCHEMA, LINE_TEXTS_SCHEMA, table_path
from babeltide.streaming.sources import append_batch, append_once, commits, process_arrivals, read_changelog

#: Buckets that shards are dealt to.
BUCKETS = 64

PAIRS = "split string, shard string, line_no bigint, sentence string, label string, n bigint"


def bucket() -> Column:
    return F.pmod(F.xxhash64("shard"), F.lit(BUCKETS)).cast("int")


def _columns(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema) + ", bucket int"


def take_lines(rows: DataFrame, batch_id: int, schema: StructType, root: str) -> None:
    """Append the lines that have not landed before, and their counts per shard."""
    lines = root + "/lines"
    append_once(lines, _columns(schema), rows.withColumn("bucket", bucket()), batch_id, ["shard", "line_no"], "bucket", lambda fresh: fresh)
    own = read_changelog(rows.sparkSession, lines, _columns(schema)).where(F.col("batch_id") == batch_id)
    counts = own.groupBy("shard").agg(F.count("*").alias("n"), F.min("line_no").alias("least"), F.max("line_no").alias("most"))
    append_batch(root + "/counts", counts, batch_id)


def _stats(spark: SparkSession, root: str, name: str) -> DataFrame:
    counts = read_changelog(spark, root + "/counts", "shard string, n bigint, least bigint, most bigint")
    return counts.groupBy("shard").agg(F.sum("n").alias(f"n_{name}"), F.min("least").alias(f"min_{name}"), F.max("most").alias(f"max_{name}"))


def pair_complete_shards(spark: SparkSession, texts: str, labels: str, root: str) -> DataFrame:
    """Pair the shards that have become complete, and return all complete ones.

    A shard that grows after it was complete is paired again once it is complete
    anew; of its pairs, only those of its present length count."""
    ensure_checkpoint_dir(spark)
    aligned = corpus_ops.alignment_of(_stats(spark, texts, "text"), _stats(spark, labels, "label")).where("aligned")
    complete = aligned.select("shard", F.col("n_text").alias("n"))
    paired = read_changelog(spark, root, PAIRS).select("shard", "n").distinct()
    new = complete.join(paired, ["shard", "n"], "left_anti").checkpoint(eager=True)
    buckets = [r[0] for r in new.select(bucket()).distinct().collect()]
    if buckets:
        lines = [
            read_changelog(spark, r + "/lines", _columns(s)).where(F.col("bucket").isin(buckets)).select(*s.names)
            for r, s in ((texts, LINE_TEXTS_SCHEMA), (labels, LINE_LABELS_SCHEMA))
        ]
        pairs = corpus_ops.pair_lines(*lines, new.withColumn("aligned", F.lit(True))).join(new, "shard")
        done = commits(spark, root)
        append_batch(root, pairs, 0 if done is None else done.agg(F.max("batch_id")).first()[0] + 1)
    return read_changelog(spark, root, PAIRS).join(complete, ["shard", "n"], "left_semi").select(*corpus_ops.CORPUS_COLUMNS)


def stream_corpus_ingest(
    spark: SparkSession, base: str, source: str | None = None, label_source: str | None = None
) -> DataFrame:
    """Labelled corpus built from text and label lines as they land, in the
    table folder or in landing folders."""
    root = job_path(spark, "streams", "corpus-lines", dataset_key(f"{source or base} {label_source or base}"))
    for name, place, schema in (("texts", source or table_path(base, "line_texts"), LINE_TEXTS_SCHEMA),
                                ("labels", label_source or table_path(base, "line_labels"), LINE_LABELS_SCHEMA)):
        own = f"{root}/{name}"
        process_arrivals(spark, place, schema, own, lambda rows, batch_id, s=schema, r=own: take_lines(rows, batch_id, s, r))
    return pair_complete_shards(spark, root + "/texts", root + "/labels", root + "/pairs")
