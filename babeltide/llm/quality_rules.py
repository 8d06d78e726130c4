"""Quality rules whose limits adapt to each language and source.

Every document is measured once, in the JVM: words, characters, symbols,
repeated lines and repeated five-word windows.  A fixed limit fits one kind of
text only, so each adaptive measure is summarised by a mergeable quantile
sketch (KLL) per language and source, and a document fails where it lies far
above what the clean part of its group is used to: above the median plus
``spread`` times the distance between the quartiles, which is taken as twice the
one from the lower quartile to the median.  Rates of symbols and repeated lines
are lowest in clean text, so there the clean part ends at the first wide gap
between quantiles, and junk can't raise its own limit.  Long words are judged
last, by what passes the other rules.  The sketches of groups are merged for
their language and the whole table, whose limits count the more, the fewer
documents a group has.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from babeltide.llm.shared import WORD, free_name, let, numbered, stored

WINDOW = 5
#: Parts into which the quantiles of a sketch cut a group, and the fewest of them that are clean.
STEPS, CLEAN = 40, 3
SYMBOLS = r"[#*$%&|<>]"

#: Adaptive measures: how each follows from the counts, and the least distance
#: between quartiles.  Clean text hardly varies in some measures, and without
#: this least distance any small difference would be an outlier.
RATES = {"symbol_rate": ("n_symbols / n_words", 0.02), "line_repeat_rate": ("n_dup_lines / n_lines", 0.08)}
LENGTHS = {"word_length": ("word_chars / n_words", 0.3)}
MEASURES = LENGTHS | RATES


@dataclass(frozen=True)
class Rules:
    """``min_words`` and ``max_repeated`` (per cent of words in repeated
    windows) hold everywhere; ``spread`` sets how far above its group a
    document may lie; the limits of a group of ``half_trusted`` documents count
    as much as those of its language or table."""

    min_words: int = 10
    max_repeated: int = 20
    spread: float = 6.0
    half_trusted: int = 50


def repeated_words(words: Column) -> Column:
    """Words inside a five-word window that occurs twice or more in ``words``.

    Windows are compared by 64-bit hashes; sorting these with their positions
    brings equal windows together, so long texts cost n log n."""

    def windows(hashes: Column) -> Column:
        full = F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(full, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    def repeated(ordered: Column) -> Column:
        same = lambda x, k: x["h"].eqNullSafe(F.get(ordered, k)["h"])
        return F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct(
                (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")
            ),
            lambda a: a["n"].cast("long"),
        )

    def count(found: Column) -> Column:
        pairs = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = F.array_sort(F.transform(let(pairs, repeated), lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(covered(starts))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), count))


def counts(text: Column) -> Column:
    """A struct of all counts of one text; a null text counts as empty."""
    return let(F.coalesce(text, F.lit("")), _counts)


def _counts(text: Column) -> Column:

    def of(words: Column) -> list[Column]:
        return [
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        ]

    def lines_of(lines: Column) -> list[Column]:
        return [
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        ]

    words = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(*of(w)))
    lines = let(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)), lambda x: F.struct(*lines_of(x)))
    symbols = (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")
    return F.struct(words.alias("words"), lines.alias("lines"), symbols.alias("n_symbols"))


COUNTS = {
    "n_words": "words.n_words",
    "word_chars": "words.word_chars",
    "n_symbols": "n_symbols",
    "n_lines": "lines.n_lines",
    "n_dup_lines": "lines.n_dup_lines",
    "n_repeat_words": "words.n_repeat_words",
}


def measure(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``key``, ``lang``, ``source`` and all counts, one row per row of ``df``."""
    counted = df.select(
        F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(source).alias("source"), counts(F.col(text)).alias("c")
    )
    return counted.select("key", "lang", "source", *[F.col(f"c.{path}").alias(n) for n, path in COUNTS.items()])


def limits(measured: DataFrame, rules: Rules, measures: dict) -> DataFrame:
    """The highest accepted value of each measure per language and source.

    Sketches of the groups are merged upwards.  A group's limit is a mean of its
    own, its language's and the table's, each with a weight that grows with the
    documents it comes from."""
    rated = measured.where(f"n_words >= {rules.min_words}")
    groups = rated.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.expr(f"double({e})")).alias(m) for m, (e, _) in measures.items()]
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in measures]]
    limits_of = lambda df, name: df.select(
        *[c for c in ("lang", "source") if c in df.columns],
        F.struct("n", *[limit(F.col(m), least, rules.spread, m in RATES).alias(m) for m, (_, least) in measures.items()]).alias(name),
    )
    langs = limits_of(groups.groupBy("lang").agg(*merged), "by_lang").withColumnRenamed("lang", "lang_")
    joined = (
        limits_of(groups, "own")
        .join(langs, F.col("lang").eqNullSafe(F.col("lang_")), "left")
        .join(limits_of(groups.agg(*merged), "whole"), F.lit(True), "left")
    )

    def blended(m: str) -> Column:
        found = F.col("whole")[m]
        for level in ("by_lang", "own"):
            trust = F.col(level)["n"] / (F.col(level)["n"] + rules.half_trusted)
            found = trust * F.col(level)[m] + (1 - trust) * found
        return found.alias(f"max_{m}")

    return joined.select("lang", "source", *[blended(m) for m in measures])


def limit(sketch: Column, least: float, spread: float, lowest: bool) -> Column:
    """The highest accepted value, given the sketch of a group's values.

    If clean texts have the ``lowest``, they reach up to the first wide gap
    between neighbouring quantiles, be they most of the group or few."""
    quantiles = F.array(*[F.kll_sketch_get_quantile_double(sketch, F.lit(i / STEPS)) for i in range(1, STEPS)])

    def of(q: Column) -> Column:
        near = lambda a, i: a & ((i < CLEAN) | F.lit(not lowest) | (F.get(q, i) - F.get(q, i - 1) <= F.lit(spread * least / 2)))
        first_gap = F.aggregate(
            F.sequence(F.lit(1), F.lit(STEPS - 2)), F.struct(F.lit(1).alias("n"), F.lit(True).alias("open")),
            lambda a, i: F.struct((a["n"] + near(a["open"], i).cast("int")).alias("n"), near(a["open"], i).alias("open")), lambda a: a["n"],
        )
        at = lambda n, share: F.get(q, F.floor(n * share).cast("int"))
        return let(first_gap, lambda n: at(n, 0.5) + spread * F.greatest(2 * (at(n, 0.5) - at(n, 0.25)), F.lit(least)))

    return let(quantiles, of)


def judge(measured: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``measured`` with ``base_failed``, the group's limits and ``kept``.

    A document without words fails.  Documents whose group has no limits (all
    of the group's texts are too short) fail by ``min_words`` anyway."""
    judged, within = measured, F.lit(True)
    for measures in (RATES, LENGTHS):
        bounds = limits(judged.where(within), rules, measures).withColumnsRenamed({"lang": "lang_", "source": "source_"})
        same = F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_"))
        judged = judged.join(bounds, same, "left").drop("lang_", "source_")
        within = reduce(lambda a, b: a & b, [F.expr(f"{e} <= max_{m}") for m, (e, _) in measures.items()], within)
    failed = f"n_words < {rules.min_words} or 100 * n_repeat_words > {rules.max_repeated} * n_words"
    judged = judged.withColumn("base_failed", F.expr(failed))
    return judged.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(F.coalesce(within, F.lit(True))))


def judge_documents(df: DataFrame, rules: Rules = Rules(), **columns: str) -> DataFrame:
    """Measure the documents of ``df`` once, store the counts and judge them.

    Null texts count as empty and fail; null languages and sources form groups
    of their own; repeated rows are judged each; an empty table gives no rows.
    Other columns of ``df`` play no part, whatever their names."""
    return judge(stored(measure(df, **columns), "text_counts"), rules)


def accepted(df: DataFrame, rules: Rules = Rules(), **columns: str) -> DataFrame:
    """The rows of ``df`` that pass the rules, with the columns of ``df``.

    Rejected rows are few beside the texts; they are matched by number, so each
    row has its own verdict."""
    rows, row = numbered(df, "numbered_documents")
    mark = free_name(rows, "rejected_row")
    rejected = judge_documents(rows, rules, key=row, **columns).where("not kept").select(F.col("key").alias(mark))
    return rows.join(rejected, F.col(row) == F.col(mark), "left_anti").drop(row)
