"""Append-only versioned outputs.

Jobs never delete or overwrite earlier output.  A run writes a new version
folder below the output root and then appends one row to the root's
publication log (``_published``); readers take the most recently published
version.  A rerun therefore replaces what readers see without removing
anything, and a run that stops before publishing leaves an unused folder
that no reader looks at.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG = "_published"


def new_version(root: str) -> str:
    """A fresh folder name below ``root``, unique to this run."""
    return f"{root.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    entry = spark.createDataFrame([(version, time.time_ns())], "path string, published_ns long")
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{LOG}")


def current(spark: SparkSession, root: str) -> str | None:
    """The most recently published version folder, or None."""
    try:
        log = spark.read.parquet(f"{root.rstrip('/')}/{LOG}")
    except AnalysisException:
        return None
    row = log.orderBy(F.col("published_ns").desc()).select("path").first()
    return row[0] if row else None


def write_parquet(spark: SparkSession, df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new published version of ``root``; returns its folder."""
    version = new_version(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    publish(spark, root, version)
    return version


def read_parquet(spark: SparkSession, root: str) -> DataFrame:
    version = current(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.option("basePath", version).parquet(version)
