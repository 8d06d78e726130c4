"""Arriving files and the logs that streaming jobs write.

A *ledger* lists every file of a folder or stored table with its path, size and
time.  Each run notes the files that are new or were replaced, and a stream over
these notes hands their rows to a job, so Spark's checkpoint decides what has
been worked and a file is read again when it has changed.  What a run finds is
one micro-batch, of any size: no state is held in memory.

Jobs write to a *changelog*: every micro-batch goes to a fresh folder, which a
row in the changelog's commit log then makes visible.  A batch cut short is
never read, a replayed one is not written twice, and nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

NOTES = "path string, length long, modified long"


def _read_if_any(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def note_new_files(spark: SparkSession, location: str, ledger: str) -> None:
    """Add to ``ledger`` the Parquet files of ``location``, a file or a folder,
    that it lacks or has with another size or time.  No file is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(location)
    listed = files.select("path", "length", F.unix_micros("modificationTime").alias("modified"))
    known = _read_if_any(spark, ledger, NOTES)
    new = listed if known is None else listed.join(known, ["path", "length", "modified"], "left_anti")
    rows = new.collect()  # the driver lists files in any case
    if rows:
        spark.createDataFrame(rows, NOTES).coalesce(1).write.mode("append").parquet(ledger)


def process_arrivals(
    spark: SparkSession, location: str, schema: StructType, root: str, handle: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handle(rows, batch_id)`` with the rows of all files that came to
    ``location``, or were replaced there, since the last finished call.

    Progress is kept below ``root``.  After a stop the same batch is handed over
    again, under the same ``batch_id``."""
    ledger = root + "/ledger"
    note_new_files(spark, location, ledger)
    if _read_if_any(spark, ledger, NOTES) is None:
        return

    def batch(notes: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in notes.select("path").distinct().collect()]
        if paths:
            handle(notes.sparkSession.read.schema(schema).parquet(*paths), batch_id)

    notes = spark.readStream.schema(NOTES).parquet(ledger)
    writer = notes.writeStream.foreachBatch(batch).option("checkpointLocation", root + "/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def commits(spark: SparkSession, path: str) -> DataFrame | None:
    return _read_if_any(spark, path + "_commits", "batch_id long, attempt string")


def append_batch(path: str, rows: DataFrame, batch_id: int, partition: list[str] | None = None) -> None:
    """Write a micro-batch to the changelog at ``path``, unless it is there."""
    spark = rows.sparkSession
    done = commits(spark, path)
    if done is not None and not done.where(F.col("batch_id") == batch_id).isEmpty():
        return
    attempt = uuid.uuid4().hex
    rows.write.partitionBy(*partition or []).parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")
    entry = spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
    entry.coalesce(1).write.mode("append").parquet(path + "_commits")


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed rows, with ``batch_id``; none before the first commit."""
    done = commits(spark, path)
    if done is None:
        return spark.createDataFrame([], f"{schema}, batch_id long")
    rows = spark.read.schema(f"{schema}, batch_id long, attempt string").parquet(path)
    return rows.join(done, ["batch_id", "attempt"], "left_semi").drop("attempt")


def append_once(
    path: str, schema: str, rows: DataFrame, batch_id: int, keys: list[str], day: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Append those of ``rows`` whose ``keys`` the changelog lacks, after
    ``transform``, which keeps ``keys`` and ``day``.

    Copies of a row have the same ``day``, so only the days that the rows are of
    are searched for copies, however long the changelog is.  ``schema`` is that of
    the written rows."""
    days = [r[0] for r in rows.select(day).distinct().collect()]
    known = read_changelog(rows.sparkSession, path, schema).where(F.col(day).isin(days)).select(*keys)
    fresh = rows.dropDuplicates(keys).join(known, keys, "left_anti")
    append_batch(path, transform(fresh), batch_id, partition=[day])
