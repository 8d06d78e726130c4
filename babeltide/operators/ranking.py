"""Ranking without funnelling rows through one task.

* ``top_k_per_group`` - exact top k per group in two stages: rows are first
  ranked within (group, salt) buckets, so a hot group is spread over many
  tasks; only k candidates per bucket reach the final per-group ranking.
  Every member of the true top k is in the top k of its own bucket, so the
  result is exact.
* ``global_index`` - a dense 0-based position in a total order: a
  distributed range sort, then each row's position is its partition's
  offset (a running sum over the tiny table of partition sizes) plus its
  index within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from babeltide.session import ensure_checkpoint_dir


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    item: str,
    rank_col: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    salt = F.pmod(F.xxhash64(item), F.lit(salt_buckets))
    local = Window.partitionBy(*group, salt).orderBy(*order)
    candidates = df.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k).drop("__r")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def global_index(df: DataFrame, order: list[Column], index_col: str) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    pid = F.shiftright("__mid", 33)
    sizes = ordered.groupBy(pid.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__off"))
    local = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.withColumn("__pid", pid)
        .join(F.broadcast(offsets), "__pid")
        .withColumn(index_col, (F.col("__off") + local).cast("int"))
        .drop("__pid", "__off", "__mid")
    )
