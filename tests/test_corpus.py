"""Pairing text and label lines by position."""

from pyspark.sql import functions as F

from babeltide.operators.corpus import alignment_report, holdout_split, pair_lines


def _lines(spark, shard, values, col):
    return spark.createDataFrame(
        [(shard, i + 1, v) for i, v in enumerate(values)], f"shard string, line_no long, {col} string"
    )


def test_aligned_pairs(spark):
    t = _lines(spark, "train-000-000", ["a", "b"], "text")
    lab = _lines(spark, "train-000-000", ["eng", "fra"], "label")
    rows = pair_lines(t, lab).orderBy("line_no").collect()
    assert [(r["split"], r["sentence"], r["label"]) for r in rows] == [("train", "a", "eng"), ("train", "b", "fra")]


def test_crlf_and_empty_lines_kept(spark):
    t = _lines(spark, "test-000-001", ["a\r", "\r", "c"], "text")
    lab = _lines(spark, "test-000-001", ["eng\r", "fra", "deu"], "label")
    rows = pair_lines(t, lab).orderBy("line_no").collect()
    assert [(r["sentence"], r["label"]) for r in rows] == [("a", "eng"), ("", "fra"), ("c", "deu")]


def test_misaligned_shard_rejected_whole(spark):
    t = _lines(spark, "train-000-002", ["a", "b"], "text").unionByName(_lines(spark, "extra-000-003", ["x"], "text"))
    lab = _lines(spark, "train-000-002", ["eng"], "label").unionByName(_lines(spark, "extra-000-003", ["spa"], "label"))
    assert [r["shard"] for r in pair_lines(t, lab).collect()] == ["extra-000-003"]
    rep = {r["shard"]: r for r in alignment_report(t, lab).collect()}
    assert (rep["train-000-002"]["n_text"], rep["train-000-002"]["n_label"], rep["train-000-002"]["aligned"]) == (2, 1, False)
    assert rep["extra-000-003"]["aligned"]


def test_gap_in_line_numbers_is_misaligned(spark):
    t = spark.createDataFrame([("s-1", 1, "a"), ("s-1", 3, "b")], "shard string, line_no long, text string")
    lab = spark.createDataFrame([("s-1", 1, "x"), ("s-1", 3, "y")], "shard string, line_no long, label string")
    assert pair_lines(t, lab).count() == 0


def test_pairing_does_not_depend_on_partitioning(spark):
    n = 5000
    t = spark.range(n).select(F.lit("train-9").alias("shard"), (F.col("id") + 1).alias("line_no"),
                              F.col("id").cast("string").alias("text"))
    lab = spark.range(n).select(F.lit("train-9").alias("shard"), (F.col("id") + 1).alias("line_no"),
                                F.format_string("%08d", "id").alias("label"))
    a = sorted(pair_lines(t.repartition(13), lab.repartition(3)).collect())
    b = sorted(pair_lines(t.coalesce(1), lab.coalesce(1)).collect())
    assert a == b and len(a) == n
    assert all(int(r["sentence"]) == int(r["label"]) for r in a)


def test_copies_fall_on_the_same_side(spark):
    df = spark.createDataFrame([("s", i, "same text") for i in range(1, 6)] + [("s", 9, "other")],
                               "shard string, line_no long, sentence string")
    sides = {r["line_no"]: r["side"] for r in holdout_split(df).collect()}
    assert len({sides[i] for i in range(1, 6)}) == 1
