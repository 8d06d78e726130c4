"""Hashed character-window features.

A line's features are the counts of its character windows per hash bucket
(``HashingTF``: MurmurHash3 x86 32-bit, seed 42, over UTF-8 bytes,
non-negative remainder), optionally scaled to unit L1 or L2 norm.  Everything
is a stock Spark ML transformer or a native expression, so featurising is a
projection with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from babeltide.functions.text import char_windows

_SPARSE = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def sparse_entries(vector: Column | str) -> Column:
    """Non-zero entries of an ML vector as ``array<struct<bucket, value>>``.

    The vector is read through its JSON form, which exposes the sparse
    indices and values on the JVM without a Python UDF."""
    v = F.col(vector) if isinstance(vector, str) else vector
    parsed = F.from_json(F.to_json(F.struct(v.alias("v"))), f"v {_SPARSE}")["v"]
    return F.arrays_zip(parsed["indices"].alias("bucket"), parsed["values"].alias("value"))


def windows_with_positions(
    df: DataFrame, text_col: str, keys: list[str], window: int = 6, step: int = 3
) -> DataFrame:
    """One row per window: ``keys``, ``pos`` (offset / step) and ``token``."""
    return df.select(
        *keys, F.posexplode(char_windows(text_col, window, step)).alias("pos", "token")
    )


def hashed_counts(
    df: DataFrame,
    text_col: str,
    keys: list[str],
    hash_width: int = 2048,
    window: int = 6,
    step: int = 3,
    norm_p: float | None = None,
) -> DataFrame:
    """One row per line and bucket with a positive count: ``keys``, ``bucket``
    and ``count`` (raw) or ``value`` (scaled to unit ``norm_p`` norm)."""
    tokens = df.select(*keys, char_windows(text_col, window, step).alias("__tokens"))
    tf = HashingTF(inputCol="__tokens", outputCol="__tf", numFeatures=hash_width).transform(tokens)
    vec = "__tf"
    if norm_p is not None:
        tf = Normalizer(inputCol="__tf", outputCol="__norm", p=norm_p).transform(tf)
        vec = "__norm"
    entries = tf.select(*keys, F.explode(sparse_entries(vec)).alias("e"))
    value = F.col("e.value")
    out = value.cast("bigint").alias("count") if norm_p is None else value.alias("value")
    return entries.select(*keys, F.col("e.bucket").cast("int").alias("bucket"), out)
