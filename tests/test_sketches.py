"""Approximate jobs stay inside their stated error bounds."""

from pyspark.sql import functions as F

from babeltide.plans import common, sketches
from babeltide.plans.detection import detect_fixed


def test_distinct_sentences_within_five_percent(spark, sf0001):
    space = common.label_space(spark, sf0001)
    rows = common.corpus(spark, sf0001).withColumn("code", space.resolve("label"))
    exact = {(r["split"], r["code"]): (r["n"], r["d"]) for r in rows.groupBy("split", "code").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("sentence").alias("d")).collect()}
    got = sketches.approx_distinct_sentences_per_language(spark, sf0001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[(r["split"], r["code"])]
        assert r["n_rows"] == n
        assert r["est_distinct"] == d if d <= 1 else abs(r["est_distinct"] - d) <= 0.05 * d


def test_distinct_accounts_within_five_percent(spark, sf0001):
    t = common.tagged_latest(spark, sf0001, 1, extra=["account_id"])
    exact = {r["lang"]: r["d"] for r in t.groupBy("lang").agg(F.count_distinct("account_id").alias("d")).collect()}
    for r in sketches.approx_distinct_accounts_per_language(spark, sf0001).collect():
        assert abs(r["est_accounts"] - exact[r["lang"]]) <= 0.05 * exact[r["lang"]]


def test_length_quantiles_within_one_percent_of_rank(spark, sf0001):
    t = common.tagged_latest(spark, sf0001, 1).where(F.col("body").isNotNull())
    lengths: dict[str, list[int]] = {}
    for r in t.select("lang", F.length("body").alias("n")).collect():
        lengths.setdefault(r["lang"], []).append(r["n"])
    for r in sketches.approx_body_length_quantiles(spark, sf0001).collect():
        values = sorted(lengths[r["lang"]])
        n = len(values)
        assert r["n"] == n and r["max_len"] == values[-1]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[col]
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n)


def test_sample_sizes_and_seed(spark, sf0001):
    tags = {r["sub_id"]: r["lang"] for r in detect_fixed(spark, sf0001).collect()}
    per_lang: dict[str, int] = {}
    for lang in tags.values():
        per_lang[lang] = per_lang.get(lang, 0) + 1
    a = sketches.sample_per_language(spark, sf0001, size=5, seed=11).collect()
    b = sketches.sample_per_language(spark, sf0001, size=5, seed=11).collect()
    c = sketches.sample_per_language(spark, sf0001, size=5, seed=12).collect()
    assert sorted(r["sub_id"] for r in a) == sorted(r["sub_id"] for r in b)
    assert sorted(r["sub_id"] for r in a) != sorted(r["sub_id"] for r in c)
    got: dict[str, int] = {}
    for r in a:
        assert tags[r["sub_id"]] == r["lang"]
        got[r["lang"]] = got.get(r["lang"], 0) + 1
    assert got == {lang: min(5, n) for lang, n in per_lang.items()}
