"""Near-duplicate documents by SimHash and multi-index hashing.

A text's fingerprint has a bit set where over half of its shingles' hashes
have it set, so similar texts differ in few bits.  Fingerprints within
``max_bits`` bits of each other are linked without comparing all pairs: the
small Hamming ball around each fingerprint is enumerated, every member is an
entry in a table, fingerprints that meet at an entry are fetched, and their
whole distance is verified.

Multi-index hashing usually keys its tables by one segment of the fingerprint.
Within a large group of near-copies most fingerprints share a segment, and such
a bucket would grow with the group.  So the whole fingerprint is the key here:
an entry holds no more fingerprints than a ball has members, whatever the data,
and equal fingerprints are one from the start.
"""

from __future__ import annotations

from itertools import combinations
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from babeltide.llm.components import components
from babeltide.llm.shared import free_name, numbered, stored

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of one text, as a signed 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z; a text with
    fewer words than a shingle is one shingle; without words it is 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounds the memory of very long texts
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key, fp``: the fingerprint of every row of ``df``."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [fingerprint(t.as_py(), shingle) for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.int64())], ["key", "fp"])

    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(batches, f"key {rows.schema['key'].dataType.simpleString()}, fp long")


def ball(radius: int) -> list[int]:
    """Masks that flip up to ``radius`` bits."""
    flips = [bits for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    masks = [sum(1 << b for b in bits) for bits in flips]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _entries(distinct: DataFrame, radius: int) -> DataFrame:
    variants: Column = F.explode(F.array(*[F.lit(m).cast("long") for m in ball(radius)]))
    return distinct.select("fp", variants.alias("mask")).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("entry"))


def close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links that join all fingerprints of ``distinct(fp)`` that
    differ in at most ``max_bits`` bits, directly or over others so joined.

    Two fingerprints are that close exactly when the ball of radius
    ``max_bits // 2`` around one meets the ball of the remaining radius around
    the other.  Those that meet at an entry are linked to its smallest member,
    after their whole distance is checked."""
    near, far = max_bits // 2, max_bits - max_bits // 2
    entries = _entries(distinct, near)
    members = entries.groupBy("entry").agg(F.collect_list("fp").alias("fps"), F.min("fp").alias("a"))
    if near == far:
        links = members.where(F.size("fps") > 1).select("a", F.explode("fps").alias("b"))
    else:
        wide = _entries(distinct, far)
        links = wide.join(members.select("entry", "a"), "entry").select("a", F.col("fp").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return links.where((F.col("a") != F.col("b")) & (apart <= max_bits))


def groups(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``key, fp, component``: the smallest key that each row's links reach.

    Null and empty texts have fingerprint 0 and link like any other; repeated
    rows and repeated keys stay and share a component; null keys never name
    one unless a component has no other; an empty table gives no rows."""
    marked = stored(fingerprints(df, key, text, shingle), "fingerprints")
    classes = stored(marked.groupBy("fp").agg(F.min("key").alias("least")), "fingerprint_classes")
    roots = components(close_pairs(classes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    linked = classes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = linked.groupBy("root").agg(F.min("least").alias("component"))
    of_class = linked.join(named, "root").select("fp", "component")
    return marked.join(of_class, "fp").select("key", "fp", "component")


def one_per_group(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``df`` without near-duplicates: of each group one row with
    the smallest key stays, one without a key only if no other has any.  Rows
    are told apart by number, so null and repeated keys don't matter."""
    rows, row = numbered(df, "numbered_documents")
    mark = free_name(rows, "duplicate_row")
    order = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.col(row).alias("row"))
    found = groups(rows.select(order.alias("order"), F.col(text).alias("text")), "order", "text", shingle, max_bits)
    extra = found.where("key.row <> component.row").select(F.col("key.row").alias(mark))
    return rows.join(extra, F.col(row) == F.col(mark), "left_anti").drop(row)
