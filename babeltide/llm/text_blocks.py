"""Working on many texts at once as one array of bytes.

The texts of an Arrow batch already lie end to end in memory.  Operators that
look at every byte take them from there in blocks, each with the places where
its texts begin, and work on a whole block with a few array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Bytes in a block; a longer text is a block of its own.
BLOCK = 8 << 20

#: True for bytes that belong to a word: all but ASCII white space.
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def blocks(column: pa.Array, most: int = BLOCK) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The rows of each block, its bytes, and where its texts begin, with the
    end of the last."""
    column = column.cast(pa.large_binary())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(column):
        j = max(int(np.searchsorted(at, at[i] + most, "right")) - 1, i + 1)
        yield slice(i, j), data[at[i] : at[j]], at[i : j + 1] - at[i]
        i = j


def edges(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin and where they end; a run stops with its text."""
    before, after = np.zeros(len(inside) + 1, bool), np.zeros(len(inside) + 1, bool)
    before[1:], after[:-1] = inside, inside
    before[at], after[at] = False, False
    return np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1


def per_text(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many of the sorted places ``found`` lie in each text."""
    return np.diff(np.searchsorted(found, at))


def binary(data: np.ndarray, at: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Texts that lie end to end in ``data`` as an Arrow array."""
    whole = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
    return whole.cast(pa.binary()).view(kind)


def map_blocks(df: DataFrame, text: str, schema: str, make: Callable[[], Callable]) -> DataFrame:
    """``df`` with the column ``text`` replaced by those of ``schema``.

    ``make()`` is called once per task and returns a function from a block (its
    other columns, its bytes and where its texts begin) to the new columns.
    Null texts are empty ones."""
    new = StructType.fromDDL(schema)
    kept = df.drop(text)
    columns = kept.columns
    names, types = [*columns, *new.names], [to_arrow_type(f.dataType) for f in new]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for part in parts:
            others = part.select(columns)
            for rows, data, at in blocks(part.column(part.num_columns - 1)):
                own = others.slice(rows.start, rows.stop - rows.start)
                made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(work(own, data, at), types)]
                yield pa.RecordBatch.from_arrays([*own.columns, *made], names)

    texts = F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias(text)
    return df.select(*columns, texts).mapInArrow(batches, StructType([*kept.schema, *new]))
