"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector passes it if it lies in the cap around
it.  Vectors that point nearly the same way pass many filters in common, others
hardly any.  The directions form a product code: the space is rotated at random
and cut into blocks with a few random directions each, and every combination of
one direction per block is a filter.  So the filters a vector passes are listed
from the blocks' scores, best first, without trying all of them.  Vectors are
joined on label and filter, and every pair that meets is verified exactly.

Equal vectors are one from the start.  A bucket that many vectors pass is dealt
out as pairs of blocks of bounded size, so none of it has to fit one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babeltide.llm.components import components
from babeltide.llm.shared import stored


@dataclass(frozen=True)
class Filters:
    """``blocks`` blocks with ``each`` directions make ``each ** blocks``
    filters; a random vector passes ``passed`` of them on average.  The more
    pass, the fewer close pairs are missed; the more filters there are, the
    smaller is each bucket.  A vector that lies in fewer than ``fewest`` caps
    takes its nearest ones."""

    blocks: int = 2
    each: int = 64
    passed: float = 30.0
    fewest: int = 12
    seed: int = 5

    @classmethod
    def for_group(cls, vectors: int, bucket: int = 250) -> Filters:
        """Filters that ``bucket`` of so many random vectors pass each, so that
        a vector meets about as many others however many there are."""
        filters = max(vectors * cls.passed / bucket, cls.each**cls.blocks)
        blocks = 2 if filters <= 1 << 14 else 3 if filters <= 1 << 24 else 4
        return cls(blocks, math.ceil(filters ** (1 / blocks)))

    def directions(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The rotation, and the unit directions of every block."""
        rng = np.random.default_rng(self.seed)
        padded = -(-size // self.blocks) * self.blocks
        rotation = np.linalg.qr(rng.normal(size=(padded, padded)))[0][:size]
        code = rng.normal(size=(self.blocks, self.each, padded // self.blocks))
        return rotation, code / np.linalg.norm(code, axis=2, keepdims=True) / np.sqrt(self.blocks)

    @cached_property
    def share(self) -> float:
        return self.passed / self.each**self.blocks

    def passed_by(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and filters of all caps that hold the unit ``vectors``."""
        size = vectors.shape[1]
        rotation, code = self.directions(size)
        height = NormalDist().inv_cdf(1 - self.share) / np.sqrt(size)
        parts = (vectors @ rotation).reshape(len(vectors), self.blocks, -1)
        scores = np.einsum("nbd,bkd->bnk", parts, code)
        best_left = np.append(np.cumsum(scores.max(axis=2)[::-1], axis=0)[::-1][1:], np.zeros((1, len(vectors))), axis=0)
        row, found, total = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for block, rest in zip(scores, best_left):  # drop what the other blocks can't lift over the cap's edge
            sums = total[:, None] + block[row]
            at, which = np.nonzero(sums + rest[row][:, None] >= height)
            row, found, total = row[at], found[at] * self.each + which, sums[at, which]
        few = np.flatnonzero(np.bincount(row, minlength=len(vectors)) < self.fewest)
        if not len(few):
            return row, found
        # the nearest caps of all are among those of each block's nearest directions
        every, nearest = np.zeros((len(few), 1)), np.zeros((len(few), 1), np.int64)
        for block in scores:
            top = np.argpartition(-block[few], self.fewest - 1, axis=1)[:, : self.fewest]
            sums = (every[:, :, None] + np.take_along_axis(block[few], top, 1)[:, None, :]).reshape(len(few), -1)
            named = (nearest[:, :, None] * self.each + top[:, None, :]).reshape(len(few), -1)
            best = np.argpartition(-sums, self.fewest - 1, axis=1)[:, : self.fewest]
            every, nearest = np.take_along_axis(sums, best, 1), np.take_along_axis(named, best, 1)
        enough = ~np.isin(row, few)
        return np.append(row[enough], np.repeat(few, self.fewest)), np.append(found[enough], nearest.ravel())


def _unit(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    m = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def distinct_vectors(df: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``label, v, id, copies``: each different usable vector of a label once."""
    v = F.col(vector)
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = df.select(F.col(key).alias("id"), F.col(label).alias("label"), v.alias("v"))
    return rows.where(F.col("label").isNotNull() & whole).groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))


#: A cell of vectors to compare: hash of the label, length, cap and two blocks.
CELL = ["tag", "size", "cap", "i", "j"]


def _cells(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each cell, from batches sorted by cell."""
    rest = None
    for part in parts:
        rows = part if rest is None else pa.concat_batches([rest, part])
        keys = np.column_stack([rows.column(c).to_numpy() for c in CELL])
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
        for a, b in zip(starts, starts[1:]):
            yield rows.slice(a, b - a)
        rest = rows.slice(starts[-1])
    if rest is not None:
        yield rest


def close_pairs(vectors: DataFrame, least: float, filters: Filters = Filters(), block: int = 2000) -> DataFrame:
    """``a, b``: pairs of ``vectors(label, v, id)`` of one label and length
    whose cosine is ``least`` or more, each once.  No task holds more than two
    blocks of about ``block`` vectors at a time."""

    def passed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes = part.column("size").to_numpy()
            for size in np.unique(sizes):
                same = part.filter(pa.array(sizes == size))
                for start in range(0, len(same), 1000):
                    some = same.slice(start, 1000)
                    row, found = filters.passed_by(_unit(some.column("v")))
                    yield pa.RecordBatch.from_arrays([*some.take(pa.array(row)).columns, pa.array(found)], [*some.schema.names, "cap"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    tagged = vectors.select(F.xxhash64("label").alias("tag"), F.size("v").cast("long").alias("size"), "id", "v")
    schema = f"tag long, size long, id {kinds['id']}, v {kinds['v']}, cap long"
    held = stored(tagged.mapInArrow(passed, schema), "vector_caps")
    bucket = ["tag", "size", "cap"]
    large = held.groupBy(bucket).agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    dealt = held.join(large, bucket, "left").na.fill(1, ["blocks"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = dealt.withColumn("other", other).select(*bucket, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "v")

    def verified(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(parts):
            i, j = cell.column("i")[0].as_py(), cell.column("j")[0].as_py()
            own, ids, unit = cell.column("own").to_numpy(), cell.column("id").to_numpy(), _unit(cell.column("v"))
            x, y = np.nonzero(unit[own == i] @ unit[own == j].T >= least)
            a, b = ids[own == i][x], ids[own == j][y]
            once = a < b if i == j else a != b
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[once]), pa.array(np.maximum(a, b)[once])], ["a", "b"])

    sorted_cells = cells.repartition(*CELL).sortWithinPartitions(*CELL)
    return sorted_cells.mapInArrow(verified, f"a {kinds['id']}, b {kinds['id']}").distinct()


def groups(
    df: DataFrame, least: float = 0.93, filters: Filters | None = None, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``key, n_links, component`` for every row of ``df``.

    Vectors link when labels are equal and their cosine is ``least`` or more.
    The number of filters follows from the largest label, unless it is given.
    Null, empty and zero vectors, those with null or non-finite numbers and
    those without a label link with nothing; so do vectors of other lengths.
    Keys are whole numbers and name one row each; repeated rows stay and count
    as links of each other."""
    vectors = stored(distinct_vectors(df, key, vector, label), "vectors")
    if filters is None:
        filters = Filters.for_group(vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0)
    pairs = stored(close_pairs(vectors, least, filters), "vector_pairs")
    both = pairs.union(pairs.select("b", "a")).toDF("id", "other")
    counted = both.join(vectors.select(F.col("id").alias("other"), "copies"), "other").groupBy("id").agg(F.sum("copies").alias("others"))
    roots = components(pairs).withColumnRenamed("node", "id")
    known = vectors.join(counted, "id", "left").join(roots, "id", "left").select(
        F.col("label").alias("label_"), F.col("v").alias("v_"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component"),
    )
    rows = df.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("v"))
    joined = rows.join(known, (F.col("label") == F.col("label_")) & (F.col("v") == F.col("v_")), "left")
    return joined.select("key", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "key").alias("component"))
