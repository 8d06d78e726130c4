"""Keyed tables that grow by small changes: append, merge on read, compact now and then.

A table is a list of *runs*, Parquet folders with one row per key each.  An
update writes only its own rows, as a new run.  Readers take the row with the
highest revision from all runs.  Once a table has more than ``MOST_RUNS`` runs,
the newest are merged into one, always so many that no run is written anew for
less than about its own size; a row is thus rewritten a few times, however many
updates follow it.

A *version* is the list of runs that made up the table after an update.  The log
table ``<root>/_log`` names each version's runs and the batches it applied with
their row counts.  The log row is the commit: a run cut short before it is never
read, and earlier versions stay readable.

"Highest revision wins" is associative and commutative, so applying all pending
batches in one pass gives the same table as applying them one by one, and
applying a batch again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MOST_RUNS = 10

#: Version that a row came with; of equal revisions the first one stays.
APPLIED = "__applied"

LOG_SCHEMA = (
    "version int, runs array<struct<path: string, n_rows: long>>, batches array<struct<batch: string, n_rows: long>>, "
    "key string, rev string, first_col string"
)


def read_log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(root + "/_log")
    except AnalysisException:
        return None


def last_version(log: DataFrame | None) -> Row | None:
    return None if log is None else log.orderBy(F.col("version").desc()).first()


def merged(rows: DataFrame, key: str, rev: str, first_col: str | None) -> DataFrame:
    """One row per ``key``: that of the highest ``rev``, with the least value of
    ``first_col`` among all."""
    others = [c for c in rows.columns if c not in (key, first_col)]
    best = F.max_by(F.struct(*others), F.struct(F.col(rev), -F.col(APPLIED))).alias("best")
    first = [F.min(first_col).alias(first_col)] if first_col else []
    found = rows.groupBy(key).agg(best, *first)
    return found.select(*[c if c in (key, first_col) else F.col("best")[c].alias(c) for c in rows.columns])


def read_version(spark: SparkSession, version: Row) -> DataFrame:
    """The table as it was after an update."""
    rows = spark.read.parquet(*[r["path"] for r in version["runs"]])
    if len(version["runs"]) > 1:
        rows = merged(rows, version["key"], version["rev"], version["first_col"])
    return rows.drop(APPLIED)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    version = last_version(read_log(spark, root))
    return None if version is None else read_version(spark, version)


def grown_batches(batches: DataFrame, batch_col: str, done: DataFrame | None) -> list[tuple[str, int]]:
    """Name and row count of each batch, such as a day, that ``done(batch,
    n_rows)`` lacks or has with fewer rows; null names no batch."""
    named = batches.where(F.col(batch_col).isNotNull())
    sizes = named.groupBy(F.col(batch_col).cast("string").alias("batch")).agg(F.count("*").alias("n_rows"))
    if done is not None:
        known = done.groupBy("batch").agg(F.max("n_rows").alias("n_done"))
        sizes = sizes.join(known, "batch", "left").where("n_done is null or n_rows > n_done").drop("n_done")
    return [(r["batch"], r["n_rows"]) for r in sizes.orderBy("batch").collect()]


def runs_to_merge(sizes: list[int]) -> int:
    """How many of the newest runs to merge: each is no larger than those after it together."""
    n = 2
    while n < len(sizes) and sizes[-n - 1] <= sum(sizes[-n:]):
        n += 1
    return n


def _folder(root: str, version: int) -> str:
    return f"{root}/run={version}-{uuid.uuid4().hex[:12]}"


def _compacted(spark: SparkSession, root: str, version: int, runs: list[tuple[str, int]], key: str, rev: str, first_col: str | None) -> list:
    """``runs``, with the newest merged into one if there are too many."""
    if len(runs) <= MOST_RUNS:
        return runs
    n = runs_to_merge([size for _, size in runs])
    path = _folder(root, version)
    merged(spark.read.parquet(*[p for p, _ in runs[-n:]]), key, rev, first_col).write.parquet(path)
    return [*runs[:-n], (path, spark.read.parquet(path).count())]


def pending_batches(spark: SparkSession, root: str, batches: DataFrame, batch_col: str) -> tuple[Row | None, list[tuple[str, int]]]:
    """The last version, and the batches that the log lacks or has with fewer rows."""
    log = read_log(spark, root)
    done = None if log is None else log.select(F.explode("batches").alias("b")).select("b.*")
    return last_version(log), grown_batches(batches, batch_col, done)


def apply_batches(
    spark: SparkSession,
    root: str,
    batches: DataFrame,
    batch_col: str,
    prepare: Callable[[DataFrame], DataFrame],
    key: str,
    rev: str,
    first_col: str | None = None,
) -> DataFrame:
    """Apply the batches of ``batches`` that the log lacks, or has with fewer
    rows, in one update, and return the table.

    ``prepare`` turns the pending rows into one row per key with the target's
    columns (for example: pick the best revision and tag it)."""
    last, applied = pending_batches(spark, root, batches, batch_col)
    if not applied:
        return read_current(spark, root)
    pending = batches.where(F.col(batch_col).cast("string").isin([b for b, _ in applied]))
    version = 0 if last is None else last["version"] + 1
    path = _folder(root, version)
    prepare(pending).withColumn(APPLIED, F.lit(version)).write.parquet(path)
    earlier = [] if last is None else [tuple(r) for r in last["runs"]]
    runs = _compacted(spark, root, version, [*earlier, (path, spark.read.parquet(path).count())], key, rev, first_col)
    _commit(spark, root, [(version, runs, applied, key, rev, first_col)])
    return read_current(spark, root)


def _commit(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(root + "/_log")


def apply_each_batch(
    spark: SparkSession,
    root: str,
    batches: DataFrame,
    batch_col: str,
    prepare: Callable[[DataFrame], DataFrame],
    key: str,
    rev: str,
    first_col: str | None = None,
) -> list[str]:
    """Like :func:`apply_batches`, but every batch, in order of its name, makes a
    version of its own.  ``prepare`` returns one row per batch and key, with
    the batch's name in ``batch_col``.  The rows of all batches are written in one
    pass.  Returns the folders that this call wrote."""
    last, applied = pending_batches(spark, root, batches, batch_col)
    if not applied:
        return []
    pending = batches.where(F.col(batch_col).cast("string").isin([b for b, _ in applied]))
    version = 0 if last is None else last["version"] + 1
    order = F.array_position(F.lit([b for b, _ in applied]), F.col(batch_col).cast("string")).cast("int")
    folder = _folder(root, version)
    rows = prepare(pending).withColumn(APPLIED, order - 1 + version).withColumn("number", F.col(APPLIED))
    rows.drop(batch_col).repartition("number").write.partitionBy("number").parquet(folder)
    sizes = dict(spark.read.parquet(folder).groupBy("number").count().collect())
    runs = [] if last is None else [tuple(r) for r in last["runs"]]
    entries, made = [], []
    for number, batch in enumerate(applied, version):
        own = (f"{folder}/number={number}", sizes[number])
        compact = _compacted(spark, root, number, [*runs, own], key, rev, first_col)
        made += [p for p, _ in {own, compact[-1]}]
        runs = compact
        entries.append((number, runs, [batch], key, rev, first_col))
    _commit(spark, root, entries)
    return made
