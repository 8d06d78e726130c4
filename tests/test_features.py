"""Hashed window features against a plain-Python MurmurHash3."""

from pyspark.sql import functions as F

from babeltide.operators.features import hashed_counts
from babeltide.sources.tables import read_table
from tests.brute import bucket, counts


def test_known_buckets():
    assert [bucket(t) for t in ["Hello ", "lo wor", "world", "ld", "Straße"]] == [715, 1301, 688, 1636, 135]


def test_l1_and_l2_of_hello_world(spark):
    df = spark.createDataFrame([(1, "Hello world"), (2, "")], "k int, t string")
    l1 = {r["bucket"]: r["value"] for r in hashed_counts(df, "t", ["k"], norm_p=1.0).collect()}
    assert l1 == {688: 0.25, 715: 0.25, 1301: 0.25, 1636: 0.25}
    l2 = {r["bucket"]: r["value"] for r in hashed_counts(df, "t", ["k"], norm_p=2.0).collect()}
    assert l2 == {688: 0.5, 715: 0.5, 1301: 0.5, 1636: 0.5}


def test_counts_equal_brute_force_on_lines(spark, sf0001):
    lines = read_table(spark, sf0001, "line_texts")
    got: dict = {}
    for r in hashed_counts(lines, "text", ["shard", "line_no"]).collect():
        got.setdefault((r["shard"], r["line_no"]), {})[r["bucket"]] = r["count"]
    for r in lines.collect():
        expected = counts(r["text"])
        assert got.get((r["shard"], r["line_no"]), {}) == expected


def test_l1_values_sum_to_one(spark, sf0001):
    lines = read_table(spark, sf0001, "line_texts")
    sums = hashed_counts(lines, "text", ["shard", "line_no"], norm_p=1.0).groupBy("shard", "line_no").agg(
        F.sum("value").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect())
