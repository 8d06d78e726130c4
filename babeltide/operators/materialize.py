"""Materialising a table for reuse.

``materialized`` spreads rows over a chosen number of partitions, cuts the
lineage with a reliable checkpoint in the shared checkpoint folder (so a lost
executor does not force a recompute from the sources) and caches the result
while the caller reuses it; the cache is released on exit.
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from babeltide.session import ensure_checkpoint_dir


@contextmanager
def materialized(df: DataFrame, partitions: int = 8) -> Iterator[DataFrame]:
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    ensure_checkpoint_dir(df.sparkSession)
    cut = df.repartition(partitions).checkpoint(eager=True)
    cut.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cut
    finally:
        cut.unpersist()
