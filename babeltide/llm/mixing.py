"""Mixing sources to target weights without sorting any documents.

Each source gets a budget of words by its weight.  Documents are ordered by a
hash of their key, and a source's part of the mix is everything below one hash
threshold.  The threshold comes from nested histograms: words are summed by
source and hash bucket, the bucket in which the budget runs out is found, and
only that bucket is divided again, until a bucket holds single documents.
Sums combine before the shuffle, so a source with a third of all rows costs no
more than any other, and a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from babeltide.llm.shared import WORD, stored

#: A hash has 60 bits; each histogram divides a bucket into 4096.
HASH_BITS, LEVEL_BITS = 60, 12


def place_of(key: Column, text: Column) -> Column:
    """A row's place in the order: a hash of ``HASH_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(key, text), 64 - HASH_BITS)


def measure(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``key, source, size, hash``: words of every row and its place in the
    order.  The text is part of the hash, so rows that share a key or have
    none are told apart; rows that are equal in both are taken together."""
    place = place_of(F.col(key), F.col(text))
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    return df.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"), place.alias("hash"))


def budgets(measured: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """``source, source_size, target``: one row per source.

    ``weights`` repeat over the sources in the order of their names, null last.
    Together the targets share all words by weight, but none is above ``most``
    times its source; what such a source can't take is shared out again.  All
    other targets are then the same multiple of their weight: the largest of
    the multiples found by filling sources in the order in which they fill up.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", cycle[(F.row_number().over(by_name) - 1) % len(weights)])
    weighted = weighted.withColumn("cap", most * F.col("source_size"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    shared = weighted.withColumn("multiple", left / F.sum("weight").over(later))
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.max("multiple").over(everything))
    return shared.select("source", "source_size", target.alias("target"))


def thresholds(measured: DataFrame, shares: DataFrame) -> DataFrame:
    """``shares`` with ``whole``, the times a source is taken in full, and
    ``below``, the hash under which its documents are taken once more."""
    size, target = F.col("source_size"), F.col("target")
    whole = F.when(size > 0, F.floor(target / size)).otherwise(0)
    open_ = shares.select("*", whole.alias("whole"), (target - whole * size).alias("rest"), F.lit(0).cast("long").alias("bucket"))
    for used in range(LEVEL_BITS, HASH_BITS + 1, LEVEL_BITS):
        bits = HASH_BITS - used
        edge = open_.select(F.col("source").alias("source_"), F.col("bucket").alias("bucket_"))
        inside = F.col("source").eqNullSafe(F.col("source_")) & (F.shiftright("hash", bits + LEVEL_BITS) == F.col("bucket_"))
        histogram = (
            measured.join(edge, inside, "left_semi")
            .groupBy("source", F.shiftright("hash", bits).alias("at"))
            .agg(F.sum("size").alias("words"))
        )
        upto = Window.partitionBy("source").orderBy("at")
        summed = histogram.withColumn("before", F.sum("words").over(upto) - F.col("words")).withColumnRenamed("source", "source_")
        crossed = F.col("source").eqNullSafe(F.col("source_")) & (F.col("before") <= F.col("rest"))
        found = open_.drop("words").join(summed, crossed & (F.col("before") + F.col("words") > F.col("rest")), "left")
        open_ = stored(
            found.select(
                *shares.columns, "whole",
                (F.col("rest") - F.coalesce("before", F.lit(0))).alias("rest"),
                F.coalesce("at", F.shiftleft("bucket", LEVEL_BITS)).alias("bucket"),
                F.coalesce("words", F.lit(0)).alias("words"),
            ),
            "mix_thresholds",
        )
    # the last bucket holds one document or rows equal to it: take it if that is nearer to the target
    last = F.when((F.col("words") > 0) & (F.col("words") <= 2 * F.col("rest")), 1).otherwise(0)
    return open_.select(*shares.columns, "whole", (F.col("bucket") + last).alias("below"))


def _limits(measured: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    limits = thresholds(measured, stored(budgets(measured, weights, most), "mix_budgets"))
    return limits.alias("limit")


def _copies(source: Column, place: Column, most: int) -> tuple[Column, Column]:
    """The condition that joins a row to its source's limits, and the times
    the row is then taken."""
    copies = F.least(F.col("limit.whole") + F.when(place < F.col("limit.below"), 1).otherwise(0), F.lit(most))
    return source.eqNullSafe(F.col("limit.source")), copies.cast("int")


def plan(
    df: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, key: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """``key, source, size, source_size, target, copies`` per row of ``df``.

    Null texts have size 0, null sources form one source; an empty table gives
    no rows.  No row is taken more than ``most`` times."""
    measured = stored(measure(df, key, text, source), "mix_sizes")
    same, copies = _copies(F.col("row.source"), F.col("row.hash"), most)
    return measured.alias("row").join(_limits(measured, weights, most), same).select(
        "row.key", "row.source", "row.size", "limit.source_size", "limit.target", copies.alias("copies")
    )


def mixed(
    df: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, key: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """The mix itself: rows of ``df``, each as often as the plan takes it.

    Only the limits, one row per source, are joined to the texts."""
    limits = _limits(stored(measure(df, key, text, source), "mix_sizes"), weights, most)
    same, copies = _copies(F.col(f"row.`{source}`"), place_of(F.col(f"row.`{key}`"), F.col(f"row.`{text}`")), most)
    repeats = F.explode(F.array_repeat(F.lit(0), copies))
    joined = df.alias("row").join(limits, same).select("row.*", repeats.alias("mix_repeat"))
    return joined.select(*[joined[i] for i in range(len(df.columns))])
