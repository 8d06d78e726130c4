"""Keyed upserts: highest revision wins, reruns and replays change nothing."""

import os

from pyspark.sql import functions as F

from babeltide.operators.retention import unused_folders
from babeltide.operators.upsert import MOST_RUNS, apply_batches, last_version, read_current, read_log, read_version, runs_to_merge
from babeltide.plans import common
from babeltide.plans.submissions import expire_table_versions
from babeltide.sources.csvio import read_csv, write_csv


def _rows(spark, rows):
    return spark.createDataFrame(rows, "sub_id long, rev int, body string, received_at string, batch string")


def _prepare(pending):
    best = pending.groupBy("sub_id").agg(
        F.max_by(F.struct("rev", "body"), "rev").alias("k"), F.min("received_at").alias("first_seen"))
    return best.select("sub_id", "k.rev", "k.body", "first_seen")


ROWS = [
    (1, 1, "a", "2026-03-01 10:00", "d1"),
    (1, 2, "a2", "2026-03-02 09:00", "d2"),
    (2, 1, "b", "2026-03-01 11:00", "d1"),
    (2, 1, "b", "2026-03-01 11:00", "d1"),
    (3, 3, "c3", "2026-03-02 12:00", "d2"),
    (3, 2, "c2", "2026-03-03 08:00", "d3"),
]


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_batches_in_order_and_reruns(spark, tmp_path):
    root = str(tmp_path / "t")
    rows = _rows(spark, ROWS)
    for day in ["d1", "d2", "d3"]:
        apply_batches(spark, root, rows.where(F.col("batch") == day), "batch", _prepare, "sub_id", "rev", "first_seen")
    final = _table(read_current(spark, root))
    assert final == [(1, 2, "a2", "2026-03-01 10:00"), (2, 1, "b", "2026-03-01 11:00"),
                     (3, 3, "c3", "2026-03-02 12:00")]
    # Applying everything again, or one batch again, changes nothing.
    apply_batches(spark, root, rows, "batch", _prepare, "sub_id", "rev", "first_seen")
    apply_batches(spark, root, rows.where("batch = 'd2'"), "batch", _prepare, "sub_id", "rev", "first_seen")
    assert _table(read_current(spark, root)) == final


def test_one_pass_equals_batch_by_batch(spark, tmp_path):
    rows = _rows(spark, ROWS)
    step = str(tmp_path / "step")
    for day in ["d3", "d1", "d2"]:
        apply_batches(spark, step, rows.where(F.col("batch") == day), "batch", _prepare, "sub_id", "rev", "first_seen")
    once = str(tmp_path / "once")
    apply_batches(spark, once, rows, "batch", _prepare, "sub_id", "rev", "first_seen")
    assert _table(read_current(spark, step)) == _table(read_current(spark, once))


def test_an_update_writes_only_its_own_rows_until_runs_are_merged(spark, tmp_path):
    root = str(tmp_path / "t")
    rows = _rows(spark, [(i % 40, i, f"b{i}", f"2026-03-{i % 7 + 1:02d}", f"d{i // 20:02d}") for i in range(300)])
    apply_batches(spark, root, rows.where("batch < 'd02'"), "batch", _prepare, "sub_id", "rev", "first_seen")
    apply_batches(spark, root, rows.where("batch = 'd02'"), "batch", _prepare, "sub_id", "rev", "first_seen")
    last = last_version(read_log(spark, root))
    assert [r["n_rows"] for r in last["runs"]] == [40, 20]
    for day in range(3, 15):
        apply_batches(spark, root, rows.where(f"batch = 'd{day:02d}'"), "batch", _prepare, "sub_id", "rev", "first_seen")
    assert len(last_version(read_log(spark, root))["runs"]) <= MOST_RUNS
    assert _table(read_current(spark, root)) == _table(_prepare(rows))
    assert read_version(spark, last).agg(F.max("rev")).first()[0] == 59  # an earlier version, as it was


def test_runs_are_merged_with_those_of_their_size():
    assert runs_to_merge([1000, 10, 10, 10]) == 3
    assert runs_to_merge([1000, 500, 100, 1]) == 2
    assert runs_to_merge([5, 5, 5, 5]) == 4


def test_versions_go_once_no_reader_can_need_them(spark, sf0001, tmp_path):
    root = str(tmp_path / "versions")
    report = [tuple(r) for r in expire_table_versions(spark, sf0001, root).orderBy("day").collect()]
    rows = common.table(spark, sf0001, "submissions").withColumn("day", F.to_date("received_at"))
    assert [r[0] for r in report] == sorted(r[0] for r in rows.select("day").distinct().collect())
    folders = {r["path"] for r in unused_folders(spark, root).collect()}
    assert folders and not any(os.path.exists(f) for f in folders)
    log = {v["batches"][0]["batch"]: v for v in read_log(spark, root).collect()}
    replaced = [r[0] for r in report[1:]] + [None]
    for (day, n, kept), after in zip(report, replaced):
        assert kept == (after is None or (report[-1][0] - after).days <= 7)
        if kept:
            best = rows.where(F.col("day") <= F.lit(day)).groupBy("sub_id").agg(F.max("rev").alias("rev"))
            assert sorted(read_version(spark, log[str(day)]).select("sub_id", "rev").collect()) == sorted(best.collect())
            assert n == best.count()
    assert [tuple(r) for r in expire_table_versions(spark, sf0001, root).orderBy("day").collect()] == report


def test_csv_keeps_every_value(spark, tmp_path):
    # Made-up bodies with the characters CSV files usually damage.
    rows = [(1, ""), (2, None), (3, "  pad  "), (4, 'quote " and , comma\r\nnext'), (5, "\U0001F600 x"),
            (6, "\n")]
    df = spark.createDataFrame(rows, "id long, body string")
    write_csv(df, str(tmp_path / "c"))
    back = read_csv(spark, str(tmp_path / "c"), "id long, body string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_ingest_splits_clean_and_quarantine_and_reruns_replace(spark, sf0001, tmp_path):
    from babeltide.plans.submissions import ingest_submissions
    from babeltide.sources.versions import current

    root = str(tmp_path / "ingest")
    first = ingest_submissions(spark, sf0001, out=root)
    again = ingest_submissions(spark, sf0001, out=root)
    subs = spark.read.parquet(f"{sf0001}/submissions.parquet")
    n = subs.select("sub_id", "rev").distinct().count()
    assert first.count() == again.count() == n
    version = current(spark, root)
    clean = spark.read.parquet(version + "/valid=true")
    quarantine = spark.read.parquet(version + "/valid=false")
    assert clean.count() + quarantine.count() == n
    assert clean.where("reason IS NOT NULL").count() == 0
    reasons = {r[0] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"no_body", "no_created_at", "clock_skew"} and reasons
