"""Removing versions of an updated table once no reader can need them.

A version is replaced on the day of the next one, and readers may go on using it
for some days after that.  Versions share folders, so a folder goes only when no
version that stays uses it.  A call deletes only folders that it was told were
written in the same run; :func:`unused_folders` names all others that the
table's owner may delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from babeltide.operators.upsert import read_log


def versions(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """``version, day, kept, runs`` of a table whose versions are named by days.

    On the day of the last version, those replaced more than ``days`` days
    earlier are not kept.  There is one row per version, a day each."""
    log = read_log(spark, root).withColumn("day", F.to_date(F.col("batches")[0]["batch"]))
    order = Window.orderBy("version")
    replaced, last = F.lead("day").over(order), F.max("day").over(Window.partitionBy())
    kept = F.coalesce(F.datediff(last, replaced) <= days, F.lit(True))
    return log.select("version", "day", kept.alias("kept"), F.col("runs.path").alias("runs"))


def unused_folders(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """``path``: folders that only removed versions use."""
    used = versions(spark, root, days).select("kept", F.explode("runs").alias("path")).groupBy("path").agg(F.max("kept").alias("used"))
    return used.where(~F.col("used")).select("path")


def expire(spark: SparkSession, root: str, made: list[str], days: int = 7) -> None:
    """Delete the unused folders among ``made``, which this run has written."""
    unused = {r["path"] for r in unused_folders(spark, root, days).collect()}
    for folder in set(made) & unused:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
