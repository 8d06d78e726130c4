"""Streaming jobs over several micro-batches equal their batch counterparts."""

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from babeltide.operators import detector as det
from babeltide.operators.submissions import utc_hour
from babeltide.plans import common
from babeltide.plans.detection import detect_fixed
from babeltide.sources.tables import SUBMISSIONS_SCHEMA
from babeltide.streaming import jobs
from babeltide.streaming.sources import process_arrivals, read_changelog


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    """Submissions split into three arrival files, oldest first."""
    folder = tmp_path_factory.mktemp("landing")
    subs = common.table(spark, sf0001, "submissions")
    ordered = subs.withColumn("k", F.ntile(3).over(Window.orderBy("received_at")))
    for i in (1, 2, 3):
        ordered.where(F.col("k") == i).drop("k").coalesce(1).write.parquet(str(folder / f"part{i}"))
    # One folder of files whose modification times follow arrival order.
    flat = folder / "files"
    flat.mkdir()
    for i in (1, 2, 3):
        for f in sorted(os.listdir(folder / f"part{i}")):
            if f.endswith(".parquet"):
                shutil.copy(folder / f"part{i}" / f, flat / f"arrival-{i}.parquet")
                time.sleep(0.05)
    return str(flat)


def test_tag_stream_one_row_per_revision(spark, sf0001, landing):
    out = jobs.stream_tag_submissions(spark, sf0001, source=landing)
    subs = common.table(spark, sf0001, "submissions")
    assert out.count() == subs.select("sub_id", "rev").distinct().count()
    assert out.select("sub_id", "rev").distinct().count() == out.count()
    again = jobs.stream_tag_submissions(spark, sf0001, source=landing)
    assert again.count() == out.count()


def test_upsert_stream_equals_latest_tags(spark, sf0001, landing):
    out = jobs.stream_translate_upsert(spark, sf0001, source=landing)
    expected = {(r["sub_id"], r["rev"], r["lang"]) for r in detect_fixed(spark, sf0001).collect()}
    assert {(r["sub_id"], r["rev"], r["lang"]) for r in out.collect()} == expected


def test_hourly_counts_follow_the_rule(spark, sf0001, landing):
    out = jobs.stream_language_counts_hourly(spark, sf0001, source=landing)
    subs = common.table(spark, sf0001, "submissions").where("rev = 1").dropDuplicates(["sub_id", "rev"])
    kept = subs.where(F.col("created_at").isNotNull() & (
        F.col("received_at") <= F.col("created_at") + F.expr("INTERVAL 24 HOURS")))
    tagged = det.tag(kept.select("sub_id", "created_at", "body"), common.stored_detector(spark, sf0001, 1),
                     "body", "lang")
    expected = tagged.groupBy(utc_hour("created_at").alias("window_start"), "lang").count()
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in expected.collect())


def test_first_language_per_account(spark, sf0001, landing):
    out = jobs.stream_first_language_per_account(spark, sf0001, source=landing)
    subs = common.table(spark, sf0001, "submissions")
    tagged = det.tag(subs.select("sub_id", "account_id", "received_at", "body"),
                     common.stored_detector(spark, sf0001, 1), "body", "lang").where("lang != 'UNKNOWN'")
    expected = tagged.groupBy("account_id", "lang").agg(
        F.min(F.struct("received_at", "sub_id")).alias("f"), F.count_distinct("sub_id").alias("n"))
    exp = sorted((r["account_id"], r["lang"], r["f"]["received_at"], r["f"]["sub_id"], r["n"])
                 for r in expected.collect())
    assert sorted(tuple(r) for r in out.collect()) == exp


def folder_copy(spark, src, dst, names, parts=3):
    """Copies of tables stored as folders of part files."""
    for name in names:
        common.table(spark, src, name).repartition(parts).write.parquet(f"{dst}/{name}.parquet")


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    names = ["submissions", "lang_catalog", "detectors", "detector_weights"]
    folder_copy(spark, sf0001, str(tmp_path), names)
    out = jobs.stream_tag_submissions(spark, str(tmp_path))
    assert out.count() == common.table(spark, sf0001, "submissions").select("sub_id", "rev").distinct().count()


def test_stream_without_its_table_raises(spark, tmp_path):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        process_arrivals(spark, str(tmp_path / "submissions.parquet"), SUBMISSIONS_SCHEMA, str(tmp_path / "root"), None)


def test_a_replaced_file_is_read_again_and_each_row_counts_once(spark, sf0001, tmp_path):
    """A table in a single file is replaced by a fuller one, twice."""
    base = str(tmp_path / "tables")
    folder_copy(spark, sf0001, base, ["lang_catalog", "detectors", "detector_weights"], 1)
    subs = common.table(spark, sf0001, "submissions")
    for part in ("sub_id % 3 = 0", "sub_id % 3 < 2", "true"):
        made = str(tmp_path / f"{abs(hash(part))}")
        subs.where(part).coalesce(1).write.parquet(made)
        file = next(f for f in os.listdir(made) if f.endswith(".parquet"))
        os.replace(os.path.join(made, file), os.path.join(base, "submissions.parquet"))
        spark.catalog.clearCache()
        tags = jobs.stream_tag_submissions(spark, base)
        hourly = jobs.stream_language_counts_hourly(spark, base)
        first = jobs.stream_first_language_per_account(spark, base)
        n = subs.where(part).select("sub_id", "rev").distinct().count()
        assert tags.count() == tags.select("sub_id", "rev").distinct().count() == n
    assert sorted(hourly.collect()) == sorted(jobs.stream_language_counts_hourly(spark, sf0001).collect())
    assert sorted(first.collect()) == sorted(jobs.stream_first_language_per_account(spark, sf0001).collect())


def test_finished_hours_are_not_read_again(spark, sf0001, tmp_path):
    """Counts of a batch are right although the ids of earlier days are out of reach."""
    model, root = common.stored_detector(spark, sf0001, 1), str(tmp_path / "hourly")
    subs = common.table(spark, sf0001, "submissions").where("created_at is not null")
    early, late = subs.where("created_at < '2026-04-01'"), subs.where("created_at >= '2026-04-02'")
    jobs.count_new_messages(early, 0, root, model)
    folder = os.path.join(root, "messages", "batch_id=0")
    for path, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                with open(os.path.join(path, name), "wb") as file:
                    file.write(b"made unreadable on purpose")
    jobs.count_new_messages(late, 1, root, model)
    counts = read_changelog(spark, root + "/counts", jobs.COUNTS).where("batch_id = 1").agg(F.sum("n")).first()[0]
    assert counts == late.where("rev = 1 and received_at <= created_at + interval 24 hours").select("sub_id").distinct().count()


def test_a_copy_in_a_later_batch_is_not_appended(spark, sf0001, tmp_path):
    landing = tmp_path / "in"
    subs = common.table(spark, sf0001, "submissions").limit(40).cache()
    for n in (1, 2):
        subs.coalesce(1).write.mode("append").parquet(str(landing))
        tags = jobs.stream_tag_submissions(spark, sf0001, source=str(landing))
        assert tags.count() == subs.select("sub_id", "rev").distinct().count()


def test_order_of_arrival_and_fast_clocks_lose_nothing(spark, sf0001, landing, tmp_path):
    """Newest files land first, and one client's clock runs 200 days ahead."""
    for i, name in enumerate(sorted(os.listdir(landing), reverse=True)):
        rows = spark.read.parquet(os.path.join(landing, name))
        if i == 0:
            ahead = rows.limit(1).withColumn("sub_id", F.lit(-1).cast("long")).withColumn("rev", F.lit(1))
            rows = rows.unionByName(ahead.withColumn("created_at", F.col("received_at") + F.expr("INTERVAL 200 DAYS")))
        rows.coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        (tmp_path / "in").mkdir(exist_ok=True)
        part = next(f for f in os.listdir(tmp_path / f"p{i}") if f.endswith(".parquet"))
        shutil.copy(tmp_path / f"p{i}" / part, tmp_path / "in" / f"{i}.parquet")
        time.sleep(0.05)
    landed = spark.read.parquet(str(tmp_path / "in"))
    tags = jobs.stream_tag_submissions(spark, sf0001, source=str(tmp_path / "in"))
    assert tags.count() == landed.select("sub_id", "rev").distinct().count()
    counts = jobs.stream_language_counts_hourly(spark, sf0001, source=str(tmp_path / "in"))
    in_time = landed.where("rev = 1 and received_at <= created_at + interval 24 hours")
    assert counts.agg(F.sum("n_messages")).first()[0] == in_time.select("sub_id").distinct().count()


def test_a_new_shard_causes_no_read_of_earlier_lines(spark, tmp_path):
    """Made-up shards; the lines of the first are made unreadable on purpose once it is paired."""
    from babeltide.streaming import corpus as stream

    texts, labels, pairs = (str(tmp_path / n) for n in ("texts", "labels", "pairs"))

    def land(number, shard, n, first=1):
        rows = [(shard, i, f"line {i}", "eng") for i in range(first, n + 1)]
        df = spark.createDataFrame(rows, "shard string, line_no long, text string, label string")
        stream.take_lines(df.select("shard", "line_no", "text"), number, stream.LINE_TEXTS_SCHEMA, texts)
        stream.take_lines(df.select("shard", "line_no", "label"), number, stream.LINE_LABELS_SCHEMA, labels)
        found = stream.pair_complete_shards(spark, texts, labels, pairs).groupBy("shard").count().collect()
        return {r["shard"]: r["count"] for r in found}

    assert land(0, "train-001-001", 5) == {"train-001-001": 5}
    assert land(1, "train-001-001", 8, first=6) == {"train-001-001": 8}
    for path, _, names in os.walk(tmp_path):
        if "/lines/" in path:
            for name in names:
                if name.endswith(".parquet"):
                    with open(os.path.join(path, name), "wb") as file:
                        file.write(b"made unreadable on purpose")
    assert land(2, "test-001-002", 4) == {"train-001-001": 8, "test-001-002": 4}
