"""Text files read as numbered lines, without funnelling a file through one task.

Each file split is read by its own task.  A line's number is the number of
lines in the earlier splits of its file (a running sum over the small
table of per-split counts) plus its position within its split, taken from
``monotonically_increasing_id`` (rows of one split are consecutive within a
partition).  Blank lines are kept, so positions never shift; only ``\\n``
ends a line, so a carriage return of a CRLF file stays on the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window



def read_numbered_lines(spark: SparkSession, path: str, value_col: str = "text") -> DataFrame:
    """``file``, ``line_no`` (1-based) and the line for every line of the
    UTF-8 text files under ``path``; partition columns of the folder layout
    (such as ``shard=...``) are kept."""
    raw = spark.read.option("lineSep", "\n").option("encoding", "UTF-8").text(path)
    extra = [c for c in raw.columns if c != "value"]
    lines = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mid"),
        F.col("value").alias(value_col),
        *extra,
    )
    splits = lines.groupBy("file", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")
    )
    before = Window.partitionBy("file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "__block", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    numbered = lines.join(offsets, ["file", "__block"])
    line_no = F.col("__offset") + (F.col("__mid") - F.col("__first")) + 1
    return numbered.select("file", line_no.alias("line_no"), value_col, *extra)
