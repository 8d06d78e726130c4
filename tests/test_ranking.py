"""Distributed ranking helpers against plain Python."""

import random

from pyspark.sql import functions as F

from babeltide.operators.ranking import global_index, top_k_per_group


def test_top_k_per_group_is_exact(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), f"t{rng.randrange(400)}", rng.randrange(50)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, item string, n int").groupBy("g", "item").agg(
        F.max("n").alias("n"))
    top = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("item")], 7, "item", salt_buckets=5)
    got = sorted((r["g"], r["rank"], r["item"]) for r in top.collect())
    best = {}
    for r in df.collect():
        best.setdefault(r["g"], []).append((-r["n"], r["item"]))
    expected = sorted((g, i + 1, item) for g, v in best.items() for i, (_, item) in enumerate(sorted(v)[:7]))
    assert got == expected


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(2000).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("k")).repartition(7)
    out = global_index(df, [F.col("k").desc(), F.col("id")], "pos").collect()
    expected = sorted(((r["k"], r["id"]) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    got = sorted(out, key=lambda r: r["pos"])
    assert [r["pos"] for r in got] == list(range(2000))
    assert [(r["k"], r["id"]) for r in got] == expected
