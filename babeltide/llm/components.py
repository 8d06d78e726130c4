"""Connected components of a graph given by its links, found with joins.

Links are rewired in turns until every node points straight at the smallest
node of its component: first each node's larger neighbours are handed to its
smallest neighbour, then its smaller ones.  Both turns keep components intact
and the number of turns grows with the logarithm of a component's extent, so
long chains are no problem.  Smallest neighbours come from aggregations that
combine before the shuffle, and the joins around a node with very many links
are ones that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babeltide.llm.shared import stored


def _hand_over(links: DataFrame) -> DataFrame:
    """Link each node of ``links(node, other)`` and its neighbours to the
    smallest of them; the result is directed from larger to smaller."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return links.join(least, "node")


def _directed(larger: str, smaller: str) -> list:
    return [F.col(larger).alias("node"), F.col(smaller).alias("root")]


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; ``root`` is the
    smallest node that links reach.  Direction, repeats and links of a node to
    itself don't matter; nodes without a link to another are not returned."""
    now = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    state = None
    while True:
        both = now.select("node", F.col("root").alias("other")).union(now.select("root", F.col("node").alias("other")))
        large = _hand_over(both).where("other > node").select(*_directed("other", "root"))
        small = _hand_over(large.where("node <> root").select("node", F.col("root").alias("other")))
        rewired = small.select(*_directed("other", "root")).union(small.select(*_directed("node", "root")))
        now = stored(rewired.where("node <> root").distinct(), "links")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if mark == state:
            break
        state = mark
    roots = now.select(F.col("root").alias("node"), "root").distinct()
    return now.union(roots)
