"""Helpers that several operations of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from babeltide.session import run_path

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it
    back, so that later steps neither repeat its work nor depend on files that
    a lost executor held."""
    path = run_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Spark evaluates a column named inside a higher-order function anew for
    every element; a lambda variable is evaluated once."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` stored with a number for each row, and that column's name."""
    row = free_name(df, "row_no")
    return stored(df.withColumn(row, F.monotonically_increasing_id()), name), row


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for rows whose id, as text, falls in the fold kept for testing."""
    return F.coalesce(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold, F.lit(False))
