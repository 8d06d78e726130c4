"""How document filters interact: which ones make others redundant, what each
removes alone, and what it costs in good documents, for every order of them.

The texts are read once, by a finite-state transducer over UTF-8 bytes: a table
gives for the state and the next byte what to count and whether a word begins
or ends.  As the state after a byte depends on that byte alone, numpy looks up
a whole block of texts at once.  The words' spans go into a hash table, which
compares the bytes of words with equal hashes, and so counts distinct words.

From then on Spark counts documents, not texts.  All that any order of filters
removes follows from the numbers of documents that pass each *set* of filters,
so the orders are never run one by one.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from babeltide.llm.text_blocks import IN_WORD, map_blocks, per_text

SYMBOLS = b"#$%&*|"
#: Words put into the hash table at a time.
HELD = 1 << 16

#: What the transducer says of a byte, as bits.
BEGINS, ENDS, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8, 16
#: Its states: between words, and in a word.  They follow from the byte just read.
BETWEEN, WORD = 0, 1
STATE = IN_WORD.astype(np.uint8)


def _outputs() -> np.ndarray:
    """What is said for each state and next byte."""
    byte = np.arange(256)
    always = CODE_POINT * ((byte & 0xC0) != 0x80) + CAPITAL * ((byte >= ord("A")) & (byte <= ord("Z"))) + SYMBOL * np.isin(byte, list(SYMBOLS))
    return np.stack([always + BEGINS * (STATE == WORD), always + ENDS * (STATE == BETWEEN)]).astype(np.uint8)


OUTPUTS = _outputs()


def measure(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words, distinct words, capitals, code points and symbols of each text."""
    state = np.zeros(len(data) + 1, np.uint8)
    state[1:] = STATE[data]
    open_at_end = at[1:][(state[at[1:]] == WORD) & (np.diff(at) > 0)]
    state[at] = BETWEEN
    said = OUTPUTS[state[:-1], data]
    places = lambda bit: np.flatnonzero(said & bit)
    begins = places(BEGINS)
    ends = np.sort(np.concatenate([places(ENDS), open_at_end]), kind="stable")
    text, bounds, distinct = data.tobytes(), np.searchsorted(begins, at), []
    for first, last in zip(bounds[:-1], bounds[1:]):
        words: set[bytes] = set()
        for i in range(first, last, HELD):
            spans = slice(i, min(i + HELD, last))
            words.update([text[a:b] for a, b in zip(begins[spans].tolist(), ends[spans].tolist())])
        distinct.append(len(words))
    return np.diff(bounds), np.array(distinct), *[per_text(places(bit), at) for bit in (CAPITAL, CODE_POINT, SYMBOL)]


def measured(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``text`` replaced by ``n_words, n_distinct, n_capitals,
    n_chars, n_symbols``; a null text is empty."""
    schema = "n_words long, n_distinct long, n_capitals long, n_chars long, n_symbols long"
    return map_blocks(df, text, schema, lambda: lambda own, data, at: measure(data, at))


def repeats_counted(df: DataFrame, digest: str, key: str, groups: list[str]) -> DataFrame:
    """``groups, repeats, n``: rows of ``df`` per group, apart for those whose
    text a row with a smaller key has.

    A null key counts as larger than any other.  Rows of the same text and group
    are counted before they meet the rest of their text, so a text with very
    many copies is a few rows."""
    order = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"))
    rows = df.groupBy(digest, *groups, order.alias("order")).agg(F.count("*").alias("n"))
    sums = rows.groupBy(digest, *groups).agg(F.min(F.struct("order", "n")).alias("least"), F.sum("n").alias("n"))
    first = rows.groupBy(F.col(digest).alias("of_text")).agg(F.min("order").alias("first"))
    joined = sums.join(first, F.col(digest) == F.col("of_text"))
    own = F.when(F.col("least.order") == F.col("first"), F.col("least.n")).otherwise(0)
    counts = F.array(F.struct(F.lit(False).alias("repeats"), own.alias("n")), F.struct(F.lit(True).alias("repeats"), (F.col("n") - own).alias("n")))
    return joined.select(*groups, F.inline(counts)).where("n > 0")


def interactions(df: DataFrame, fails: dict[str, Column], part: str, counts: dict[str, Column]) -> DataFrame:
    """One row per ``part``, order of the filters and step.

    ``fails`` says for each filter, named by a letter, if a row fails it.
    ``counts`` are summed over rows; the first counts documents, and the others
    the documents whose loss matters.  Returns ``part, filter_order, step``,
    ``kept``, ``removed``, ``redundant`` and ``unique_fails`` documents, and
    ``<name>_lost`` for each further count, and ``shapley``: what the step's
    filter removes, summed over all orders."""
    names, everything = list(fails), (1 << len(fails)) - 1
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(fails.values())), F.lit(0))
    sums = df.groupBy(part, failed.alias("failed")).agg(*[F.sum(c).alias(name) for name, c in counts.items()])
    # documents that fail no filter of a set pass it, whatever its order
    sets = F.filter(F.sequence(F.lit(0), F.lit(everything)), lambda s: s.bitwiseAND(F.col("failed")) == 0)
    passes = sums.select(part, F.explode(sets).alias("set"), *counts).groupBy(part, "set").agg(*[F.sum(name).alias(name) for name in counts])
    table = passes.groupBy(part).agg(F.map_from_entries(F.collect_list(F.struct("set", F.struct(*counts)))).alias("passing"))

    orders = [(o, [sum(1 << i for i in o[:k]) for k in range(len(names) + 1)]) for o in permutations(range(len(names)))]
    order = [F.struct(F.lit("".join(names[i] for i in o)).alias("filter_order"), F.lit(list(o)).alias("filters"), F.lit(sets).alias("sets")) for o, sets in orders]
    steps = table.select(part, "passing", F.inline(F.array(*order)))
    steps = steps.select(part, "passing", "filter_order", "sets", F.posexplode("filters").alias("place", "filter"))

    passing = lambda s, name: F.coalesce(F.try_element_at("passing", s)[name], F.lit(0))
    before, after = F.get("sets", F.col("place")), F.get("sets", F.col("place") + 1)
    all_docs, *special = counts
    bit = F.get(F.lit([1 << i for i in range(len(names))]), F.col("filter"))
    removed = passing(before, all_docs) - passing(after, all_docs)
    others = F.lit(everything).bitwiseXOR(bit)
    orders_with = F.lit([factorial(k) * factorial(len(names) - 1 - k) for k in range(len(names))])
    without = F.filter(F.sequence(F.lit(0), F.lit(everything)), lambda s: s.bitwiseAND(bit) == 0)
    gain = lambda s: (passing(s, all_docs) - passing(s.bitwiseOR(bit), all_docs)) * F.get(orders_with, F.bit_count(s))
    return steps.select(
        part, "filter_order", (F.col("place") + 1).alias("step"),
        passing(after, all_docs).alias("kept"),
        removed.alias("removed"),
        (passing(F.lit(0), all_docs) - passing(bit, all_docs) - removed).alias("redundant"),
        (passing(others, all_docs) - passing(F.lit(everything), all_docs)).alias("unique_fails"),
        *[(passing(before, name) - passing(after, name)).alias(f"{name}_lost") for name in special],
        F.aggregate(without, F.lit(0).cast("long"), lambda total, s: total + gain(s)).alias("shapley"),
    )
