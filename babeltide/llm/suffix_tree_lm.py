"""Scoring texts with a probabilistic suffix tree.

A text is a start, its words in lower case (A-Z) and an end.  The tree predicts
each word from the longest context before it that the tree knows.  Every word
is a symbol of its own.  Contexts of up to ``DEPTH`` words that occur often
enough for a test are candidates, and one is retained only if what follows it
diverges from what follows its own shorter suffix.  Next-word distributions are
smoothed towards that of the suffix.

The tree grows with the corpus, so it is never held as a whole.  All contexts
that end in the same word form one branch.  Every place in the texts is dealt
once, to the branch of the word before it; there the branch is grown, and what
it changes in the probabilities of the texts goes back to them as sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from babeltide.llm.shared import stored
from babeltide.llm.text_blocks import IN_WORD, blocks, edges, per_text

#: Longest context in words.
DEPTH = 3
#: Capital letters A-Z become small ones.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: No word holds white space.
START, END = (int(np.uint64(xxhash.xxh64_intdigest(w, 42)).astype(np.int64)) for w in (b" ", b"\n"))


def _stream(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each distinct word of a block; its texts as numbers of these
    words, one after another with their starts and ends; and where each begins."""
    inside = IN_WORD[data]
    begins, ends = edges(inside, at)
    offsets = np.concatenate([[0], np.cumsum(ends - begins)])
    words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]])])
    coded = words.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in coded.dictionary.to_pylist()], np.uint64).view(np.int64)
    sizes = per_text(begins, at) + 2
    until = np.cumsum(sizes)
    stream, is_word = np.full(until[-1], len(hashes)), np.ones(until[-1], bool)
    is_word[until - sizes] = is_word[until - 1] = False
    stream[until - 1] += 1
    stream[is_word] = coded.indices.to_numpy()
    return np.append(hashes, [START, END]), stream, until - sizes


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n, places``: how often each word, by its hash, occurs in texts
    that are ``learned`` from, and in all."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for rows, data, at in blocks(part.column("text")):
                hashes, stream, first = _stream(data, at)
                learned = part.column("learned").to_numpy(zero_copy_only=False)[rows]
                sizes = np.diff(np.append(first, len(stream)))
                n, places = (np.bincount(x, minlength=len(hashes)) for x in (stream[np.repeat(learned, sizes)], stream))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes, n, places)], ["word", "n", "places"])

    counted = texts.select("text", "learned").mapInArrow(batches, "word long, n long, places long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("places").alias("places"))


@dataclass
class Words:
    """Words that occur ``floor`` times or more, the most frequent first, and
    what is known of the whole corpus.  Other words are looked up.  The places
    after the first ``split`` words lie in several branches each."""

    hashes: np.ndarray
    times: np.ndarray
    floor: int
    total: int
    aside: float
    branches: int
    kinds: int
    split: int

    @cached_property
    def ordered(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self.hashes)
        return self.hashes[order], order

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1."""
        ordered, order = self.ordered
        if not len(order):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(ordered, hashes), len(order) - 1)
        return np.where(ordered[at] == hashes, order[at], -1)

    def root(self, n: np.ndarray) -> np.ndarray:
        """The probability of words that occur ``n`` times; a part of each count
        is set aside for words never seen."""
        if not self.total:
            return np.full(len(n), 0.5)
        return np.where(n > 0, n - self.aside, self.aside * self.kinds) / self.total


def known_words(counts: DataFrame, most: int, size: int) -> Words:
    """At most ``most`` words, and branches for ``size`` places each."""
    is_word = F.col("word") != START
    total, kinds, once, places = counts.where(is_word).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0),
        F.count_if((F.col("n") == 1) & (F.col("word") != END)), F.coalesce(F.sum("places"), F.lit(0)),
    ).first()
    floor = 1
    if kinds > most:
        of = counts.where("n > 0").groupBy("n").agg(F.count("*").alias("kinds")).toArrow().sort_by([("n", "descending")])
        fits = np.cumsum(of.column("kinds").to_numpy()) <= most
        floor = int(of.column("n").to_numpy()[~fits][0]) + 1
    found = counts.where(F.col("n") >= floor).select("word", "n").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    aside = min(max(once, 1) / kinds, 0.75) if kinds else 0.0
    n = found.column("n").to_numpy()
    return Words(found.column("word").to_numpy(), n, floor, total, aside, places // size + 1, kinds, int((n > size).sum()))


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of 32-bit numbers, compressed byte by byte."""
    rows = np.stack([c.astype("<i4", copy=False) for c in columns])
    return zstandard.compress(rows.view(np.uint8).reshape(len(rows), -1, 4).transpose(0, 2, 1).tobytes(), 1)


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    planes = planes.reshape(columns, 4, len(planes) // columns // 4).transpose(0, 2, 1)
    return np.array(planes, order="C").view("<i4")[:, :, 0]


class Block:
    """A block of texts and where its places go."""

    def __init__(self, words: Words, least: int, data: np.ndarray, at: np.ndarray):
        self.hashes, self.stream, self.first = _stream(data, at)
        self.words, self.number = words, words.find(self.hashes)
        listed = self.number >= 0
        self.n = np.where(listed, words.times[self.number] if len(words.times) else 0, 0)
        self.rare = ~listed & (words.floor > 1)
        self.split = listed & (self.number < words.split)
        #: Whether a word can end a context.
        self.may_end = np.where(self.rare, words.floor - 1, self.n) >= least
        self.sizes = np.diff(np.append(self.first, len(self.stream)))
        self.text = np.repeat(np.arange(len(self.first)), self.sizes)
        self.inner = np.ones(len(self.stream), bool)
        self.inner[self.first] = False

    def places(self, last: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Places whose last word is in ``last`` or whose own is in ``own``, the
        words before each, nearest first, or -1 from where they make no
        difference, and the branch of each place."""
        place = np.flatnonzero(self.inner)
        place = place[last[self.stream[place - 1]] | own[self.stream[place]]]
        since, before, use = place - self.first[self.text[place]], [], np.ones(len(place), bool)
        for k in range(1, DEPTH + 1):
            word = self.stream[place - np.minimum(k, since)]
            use = use & (since >= k) & self.may_end[word]
            before.append(np.where(use, word, -1))
        own_hash = self.hashes[self.stream[place]]
        further = np.where(before[1] >= 0, self.hashes[before[1]], own_hash)
        nearest = self.hashes[before[0]]
        goal = np.where(before[0] < 0, own_hash, np.where(self.split[before[0]], nearest ^ (further << 1), nearest)).view(np.uint64)
        return place, before, ((goal >> np.uint64(20)) % np.uint64(self.words.branches)).astype(np.int64)


def deal(texts: DataFrame, words: Words, least: int) -> DataFrame:
    """``block, branch, places, rare, texts``: the places of each block of texts by branch.

    ``places`` are the three words before each place, nearest first, its own
    word, and its text's number in the block, doubled, plus one if it is learned
    from.  Words are numbers in ``words``; -2 and below are places in ``rare``,
    and -1 is a word that makes no difference.  Places after a very frequent
    word are dealt on by the word before that.  One row per block
    holds its ``texts`` with their sums over single words."""
    kind = texts.schema["key"].dataType.simpleString()
    sums = "n_tokens: long, n_known: long, base: double, root: double"
    schema = StructType.fromDDL(f"block long, branch int, places binary, rare array<long>, texts array<struct<key: {kind}, scored: boolean, {sums}>>")
    arrow = to_arrow_schema(schema)

    def rows_of(own: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        block = Block(words, least, data, at)
        hashes, stream, text, n, rare = block.hashes, block.stream, block.text, block.n, block.rare
        total = lambda x: np.add.reduceat(np.where(block.inner, np.where(rare, 0, x)[stream], 0), block.first)
        made = [own.column("key"), own.column("scored"), pa.array(block.sizes - 1), *map(pa.array, (total(n > 0), total(np.log10(n + 1.0)), total(np.log10(words.root(n)))))]
        in_block = pa.StructArray.from_arrays(made, fields=list(arrow.field("texts").type.value_type))

        learned = own.column("learned").to_numpy(zero_copy_only=False)
        place, before, branch = block.places(block.may_end, rare)
        code = np.append(np.where(rare, -2 - np.arange(len(hashes)), block.number), -1)
        before = [code[b] for b in before]
        order = np.argsort(branch << 42 | (before[0] & 0x3FFFFF) << 20 | before[1] & 0xFFFFF, kind="stable")
        columns = np.stack([*before, code[stream[place]], text[place] * 2 + learned[text[place]]])[:, order]
        cuts = np.flatnonzero(np.diff(branch[order], prepend=-1))
        found = []
        for a, b in zip(cuts, [*cuts[1:], len(order)]):
            mine = columns[:, a:b]
            codes = mine[: DEPTH + 1]
            odd = codes < -1
            used, now = np.unique(codes[odd], return_inverse=True)
            codes[odd] = -2 - now
            unlisted = hashes[-2 - used]
            found.append((int(branch[order[a]]), _packed(*mine), unlisted))
        found = found or [(0, _packed(*columns), [])]
        blank = pa.nulls(len(found) - 1, arrow.field("texts").type)
        held = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), in_block).cast(arrow.field("texts").type)
        number = np.full(len(found), own.column("row")[0].as_py())
        given = [pa.array(x, t) for x, t in zip((number, *zip(*found)), arrow.types)]
        return pa.RecordBatch.from_arrays([*given, pa.concat_arrays([held, blank])], schema=arrow)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for rows, data, at in blocks(part.column("text")):
                yield rows_of(part.slice(rows.start, rows.stop - rows.start), data, at)

    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(batches, schema)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of two words in a row."""
    return (first << 21 | (first.view(np.uint64) >> np.uint64(43)).view(np.int64)) ^ second


def look_up(texts: DataFrame, words: Words, least: int) -> DataFrame:
    """``branch, run, n``: how often words that are not in ``words`` occur, and
    each word after one whose places are split, for the branches that need it."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for rows, data, at in blocks(part.column("text")):
                block = Block(words, least, data, at)
                learned = part.column("learned").to_numpy(zero_copy_only=False)[rows]
                place, before, branch = block.places(block.split, block.rare)
                own, n = block.hashes[block.stream[place]], learned[block.text[place]].astype(np.int64)
                rare, split = block.rare[block.stream[place]], (before[0] >= 0) & block.split[before[0]]
                run = np.concatenate([own[rare], _pair(block.hashes[before[0][split]], own[split])])
                found = pa.table({"branch": np.append(branch[rare], branch[split]).astype(np.int32), "run": run, "n": np.append(n[rare], n[split])})
                found = found.group_by(["branch", "run"], use_threads=False).aggregate([("n", "sum")])
                yield from found.select(["branch", "run", "n_sum"]).rename_columns(["branch", "run", "n"]).to_batches()

    asked = texts.select("text", "learned").mapInArrow(batches, "branch int, run long, n long")
    found = asked.groupBy("run").agg(F.sum("n").alias("n"), F.collect_set("branch").alias("branches"))
    return found.select(F.explode("branches").alias("branch"), "run", "n")


def grow(before: list[np.ndarray], word: np.ndarray, p: np.ndarray, learned: np.ndarray, often: np.ndarray, n_often: np.ndarray, times_often: np.ndarray, least: int, divergence: float, smoothing: float) -> np.ndarray:
    """Grow one branch of the tree from its places, and return how many times
    likelier than by itself (``p``) the branch makes the word of each place.

    A context is tested if it occurs ``least`` times, whatever the size of the
    corpus.  It is retained if its count times its divergence (in nats) from its
    suffix exceeds the number of words seen after it, which chance alone comes
    near, by ``divergence``, or if a longer retained context needs it.  Places
    marked ``often`` follow a word whose places lie in several branches: its
    counts are given, and it is always retained."""
    at, context, run = np.arange(len(word)), np.zeros(len(word), np.int64), word.astype(np.int64)
    ratio, levels = np.ones(len(word)), []
    _, run = np.unique(run, return_inverse=True)
    for k, earlier in enumerate(before):
        use = earlier[at] != -1
        at, context, run = at[use], context[use], run[use]
        wider = earlier[at].astype(np.int64) << 32
        _, context = np.unique(wider | context, return_inverse=True)
        _, run = np.unique(wider | run, return_inverse=True)
        n, times = np.bincount(context, learned[at])[context], np.bincount(run, learned[at])[run]
        if k == 0:
            n, times = np.where(often[at], n_often[at], n), np.where(often[at], times_often[at], times)
        use = n >= least
        at, context, run, n, times = at[use], context[use], run[use], n[use], times[use]
        if not len(at):
            break
        seen = learned[at]
        apart = np.bincount(context[seen], np.log(times[seen] / n[seen] / (p[at] * ratio[at])[seen]), context.max() + 1)
        _, one = np.unique(run[seen], return_index=True)
        kept = apart - np.bincount(context[seen][one], minlength=len(apart)) >= divergence
        if k == 0:
            kept[context[often[at]]] = True
        ratio[at] = (times / p[at] + smoothing * ratio[at]) / (n + smoothing)
        levels.append((at, context, kept, ratio[at]))
    needed, found = np.zeros(len(word), bool), np.ones(len(word))
    for at, context, kept, _ in reversed(levels):
        kept[context[needed[at]]] = True
        needed[at] = kept[context]
    for at, context, kept, likelier in levels:
        found[at[kept[context]]] = likelier[kept[context]]
    return found


def score_marked(texts: DataFrame, least: int = 50, divergence: float = 20.0, smoothing: float = 20.0, most: int = 2_000_000, size: int = 1 << 20) -> DataFrame:
    """As ``score``, for the rows of ``key, text, learned, scored`` marked so."""
    texts = texts.select("key", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), "learned", "scored")
    words = known_words(stored(count_words(texts), "corpus_words"), most, size)
    dealt = deal(texts, words, least)
    if words.floor > 1 or words.split:
        looked_up = look_up(texts, words, least)
    else:
        looked_up = texts.sparkSession.createDataFrame([], "branch int, run long, n long")
    grown = StructType([*StructType.fromDDL("block long, sums binary, rare binary"), dealt.schema["texts"]])
    scores = StructType([texts.schema["key"], *StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double, scored boolean")])
    grown_arrow, scores_arrow = to_arrow_schema(grown), to_arrow_schema(scores)

    def weigh(rows: pa.Table, counts: pa.Table) -> pa.Table:
        pieces = [_unpacked(x.as_py(), DEPTH + 2) for x in rows.column("places")]
        sizes = [x.shape[1] for x in pieces]
        if words.floor > 1:  # rare words get numbers after those of the others
            unlisted = [np.array(x.as_py() or [], np.int64) for x in rows.column("rare")]
            every = np.unique(np.concatenate(unlisted)) if unlisted else np.zeros(0, np.int64)
            for piece, own in zip(pieces, unlisted):
                codes = piece[: DEPTH + 1]
                codes[codes < -1] = len(words.hashes) + np.searchsorted(every, own)[-2 - codes[codes < -1]]
        else:
            every = np.zeros(0, np.int64)
        *before, word, text = np.concatenate([*pieces, np.zeros((DEPTH + 2, 0), np.int32)], axis=1)
        counts = counts.sort_by("run")
        runs, n_runs = np.append(counts.column("run").to_numpy(), 0), np.append(counts.column("n").to_numpy(), 0)

        def looked(run: np.ndarray) -> np.ndarray:
            at = np.searchsorted(runs[:-1], run)
            return np.where(runs[at] == run, n_runs[at], 0)

        hashes, times = np.concatenate([words.hashes, every, [0]]), np.concatenate([words.times, looked(every), [0]])
        often = (before[0] >= 0) & (before[0] < words.split)
        n_often, times_often = np.where(often, times[before[0]], 0), np.zeros(len(word), np.int64)
        times_often[often] = looked(_pair(hashes[before[0][often]], hashes[word[often]]))
        n = times[word]
        gain = np.log10(grow(before, word, words.root(n), (text & 1).astype(bool), often, n_often, times_often, least, divergence, smoothing))
        made, until = [], np.cumsum([0, *sizes])
        for a, b in zip(until[:-1], until[1:]):
            of, at = np.unique(text[a:b] >> 1, return_inverse=True)
            odd = word[a:b] >= len(words.hashes)
            halves = np.bincount(at, gain[a:b], len(of)).astype("<f8").view("<i4").reshape(-1, 2).T  # of each double
            made.append((_packed(of, *halves), _packed((text[a:b] >> 1)[odd], np.minimum(n[a:b][odd], 2**31 - 1))))
        sums = [pa.array([m[i] for m in made], pa.binary()) for i in (0, 1)]
        return pa.Table.from_arrays([rows.column("block"), *sums, rows.column("texts")], schema=grown_arrow)

    bare = replace(words, hashes=words.hashes[:0], times=words.times[:0])

    def add_up(rows: pa.Table) -> pa.Table:
        own = pa.concat_arrays([x.flatten() for x in rows.column("texts").chunks])
        key, scored, n_tokens, n_known, base, root = own.flatten()
        n_known, base, root = (np.array(x) for x in (n_known, base, root))
        for sums, rare in zip(rows.column("sums"), rows.column("rare")):
            of, *halves = _unpacked(sums.as_py(), 3)
            root[of] += np.stack(halves, axis=1).view("<f8")[:, 0]
            of, n = _unpacked(rare.as_py(), 2)
            for total, x in ((n_known, n > 0), (base, np.log10(n + 1.0)), (root, np.log10(bare.root(n)))):
                np.add.at(total, of, x)
        base -= n_tokens.to_numpy() * np.log10(bare.total + bare.kinds + 1)
        found = [key, n_tokens, n_known, np.full(len(own), bare.total), base, root, scored]
        return pa.Table.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in found], schema=scores_arrow)

    sums = dealt.groupBy("branch").cogroup(looked_up.groupBy("branch")).applyInArrow(weigh, grown)
    return sums.groupBy("block").applyInArrow(add_up, scores).where("scored").drop("scored")


def score_all(df: DataFrame, learned: Column, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """As ``score``, for every row of ``df``, learned from those where ``learned`` is true."""
    marks = F.coalesce(learned, F.lit(False)).alias("learned"), F.lit(True).alias("scored")
    return score_marked(df.select(F.col(key).alias("key"), F.col(text).alias("text"), *marks), **settings)


def score(df: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` per row of
    ``df``, learned from the texts of ``training``.

    Contexts that occur ``least`` times can enter the tree.  The ``most`` frequent
    words travel with the functions; the counts of all rarer ones are looked up.
    A branch of the tree is grown from about ``size`` places at a time.  Part of
    each word's count is set aside for words never seen.  Null and empty texts
    consist of their end only; repeated rows are scored each; without training
    rows every word is unknown and as likely as the end."""
    mark = lambda learned: (F.lit(learned).alias("learned"), F.lit(not learned).alias("scored"))
    rows = df.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"), *mark(False))
    seen = training.select(F.lit(None).cast(rows.schema["key"].dataType).alias("key"), F.col(text).cast("binary").alias("text"), *mark(True))
    return score_marked(rows.union(seen), **settings)
