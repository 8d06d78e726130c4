"""Labelled corpus from line-aligned text and label files.

A shard names one text file and its label file; line *i* of one labels line
*i* of the other.  Pairing is a join on ``(shard, line_no)``; alignment is
decided per shard from small per-shard statistics, so a misaligned shard is
rejected whole and never paired partly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from babeltide.functions.text import drop_trailing_cr, strip_controls

CORPUS_COLUMNS = ["split", "shard", "line_no", "sentence", "label"]


def _line_stats(lines: DataFrame, prefix: str, *more: Column) -> DataFrame:
    return lines.groupBy("shard").agg(
        F.count(F.lit(1)).alias(f"n_{prefix}"),
        F.min("line_no").alias(f"min_{prefix}"),
        F.max("line_no").alias(f"max_{prefix}"),
        *more,
    )


def shard_alignment(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per shard in either table with line counts and alignment.

    Line numbers within a shard are unique, so ``count == max`` together with
    ``min == 1`` means the lines are exactly 1..n."""
    return alignment_of(_line_stats(texts, "text"), _line_stats(labels, "label"))


def alignment_of(text_stats: DataFrame, label_stats: DataFrame, counts: tuple[str, ...] = ()) -> DataFrame:
    """:func:`shard_alignment` from the count and the least and greatest number
    of each shard's lines.  Further ``counts`` among them are kept, 0 for none."""
    both = text_stats.join(label_stats, "shard", "full_outer")
    n_text = F.coalesce(F.col("n_text"), F.lit(0))
    n_label = F.coalesce(F.col("n_label"), F.lit(0))
    aligned = (
        (n_text == n_label)
        & (n_text > 0)
        & (F.col("min_text") == 1)
        & (F.col("max_text") == n_text)
        & (F.col("min_label") == 1)
        & (F.col("max_label") == n_label)
    )
    return both.select(
        "shard",
        n_text.alias("n_text"),
        n_label.alias("n_label"),
        F.coalesce(aligned, F.lit(False)).alias("aligned"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
    )


def alignment_report(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Per shard: line counts, alignment, empty lines, CRLF endings, blank labels."""
    text_stats = _line_stats(
        texts, "text", F.count_if(drop_trailing_cr("text") == "").alias("n_empty_text"), F.count_if(F.col("text").endswith("\r")).alias("n_crlf")
    )
    label_stats = _line_stats(labels, "label", F.count_if(strip_controls("label") == "").alias("n_blank_label"))
    return alignment_of(text_stats, label_stats, ("n_empty_text", "n_crlf", "n_blank_label"))


def pair_lines(texts: DataFrame, labels: DataFrame, alignment: DataFrame | None = None) -> DataFrame:
    """Corpus rows ``(split, shard, line_no, sentence, label)`` of aligned shards.

    The per-shard alignment table has one row per file; it grows with the
    number of files, so no broadcast is forced and adaptive execution
    broadcasts it only when its measured size allows.  The line tables are
    then joined on ``(shard, line_no)``, a unique key on both sides."""
    alignment = alignment if alignment is not None else shard_alignment(texts, labels)
    good = alignment.where("aligned").select("shard")
    t = texts.join(good, "shard", "left_semi")
    pairs = t.join(labels.select("shard", "line_no", "label"), ["shard", "line_no"], "inner")
    return pairs.select(
        F.substring_index("shard", "-", 1).alias("split"),
        "shard",
        "line_no",
        drop_trailing_cr("text").alias("sentence"),
        drop_trailing_cr("label").alias("label"),
    )


def rejected_shards(alignment: DataFrame) -> DataFrame:
    """Misaligned shards with both line counts, for the run report."""
    return alignment.where(~F.col("aligned")).select("shard", "n_text", "n_label")


def md5_bucket(c, buckets: int = 5):
    """First 8 hex digits of the MD5 of the UTF-8 text, as an unsigned
    integer, modulo ``buckets``."""
    head = F.conv(F.substring(F.md5(F.col(c) if isinstance(c, str) else c), 1, 8), 16, 10)
    return F.pmod(head.cast("bigint"), F.lit(buckets)).cast("int")


def holdout_split(corpus: DataFrame, buckets: int = 5, text_col: str = "sentence") -> DataFrame:
    """Assign each row to 'test' (bucket 0) or 'train' by a hash of its text,
    so exact copies always fall on the same side."""
    b = md5_bucket(text_col, buckets)
    return corpus.select(
        "shard",
        "line_no",
        b.alias("bucket"),
        F.when(b == 0, "test").otherwise("train").alias("side"),
    )


def label_profile(corpus_with_code: DataFrame) -> DataFrame:
    """Rows, empty texts and characters per (split, code), and the share of the split.

    The split total comes from a window over the small aggregated result,
    not over the corpus rows."""
    from pyspark.sql.window import Window

    per = corpus_with_code.groupBy("split", "code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.length("sentence") == 0).alias("n_empty"),
        F.coalesce(F.sum(F.length("sentence")), F.lit(0)).cast("bigint").alias("n_chars"),
    )
    total = F.sum("n_rows").over(Window.partitionBy("split"))
    return per.select(
        "split",
        "code",
        "n_rows",
        F.col("n_empty").cast("bigint"),
        "n_chars",
        (F.col("n_rows") / total).alias("share"),
    )
