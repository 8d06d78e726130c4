"""Jobs that run again after new data has arrived take all of it in."""

from pyspark.sql import functions as F

from babeltide.operators.upsert import apply_batches
from babeltide.plans import common


def test_a_batch_that_has_grown_is_applied_again(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, "d1"), (2, 1, "d1"), (3, 1, "d1")], "k long, rev int, day string")
    best = lambda pending: pending.groupBy("k").agg(F.max("rev").alias("rev"))
    root = str(tmp_path / "t")
    assert apply_batches(spark, root, rows.where("k < 3"), "day", best, "k", "rev").count() == 2
    assert apply_batches(spark, root, rows, "day", best, "k", "rev").count() == 3
    versions = spark.read.parquet(root + "/_log").count()
    assert apply_batches(spark, root, rows, "day", best, "k", "rev").count() == 3
    assert spark.read.parquet(root + "/_log").count() == versions


def copy_tables(spark, src, dst, submissions):
    for name in ["lang_catalog", "detectors", "detector_weights", "mt_models", "lexicon"]:
        common.table(spark, src, name).write.parquet(f"{dst}/{name}.parquet")
    submissions.write.parquet(f"{dst}/submissions.parquet")
