"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two word boundaries into prefix, middle and suffix, and the
middle moves to the end.  Marks say what follows::

    psm:  <P>prefix<S>suffix<M>middle
    spm:  <S>suffix<P>prefix<M>middle

All texts of a block are rearranged at once.  One scan finds the cuts.  Every
part of a text moves by one distance, so the distances are entered as
differences where parts begin, a cumulative sum hands every byte its own, and
one scatter builds all outputs.  A gather by the opposite distances restores
the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babeltide.llm.text_blocks import IN_WORD, binary, edges, map_blocks

PREFIX, SUFFIX, MIDDLE = MARKS = [np.frombuffer(m, np.uint8) for m in (b"<P>", b"<S>", b"<M>")]
#: Bytes whose distances are worked out at a time.
PIECE = 1 << 20


def _moves(starts: np.ndarray, distances: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For every byte of ``size`` its own place plus the distance of its part.

    ``starts`` are the parts' first bytes in order.  Empty parts may share
    their start with the next, as their differences add up."""
    steps, moved = np.diff(distances, prepend=0), 0
    for a in range(0, size, PIECE):
        b = min(a + PIECE, size)
        distance = np.zeros(b - a, np.int64)
        i, j = np.searchsorted(starts, [a, b])
        np.add.at(distance, starts[i:j] - a, steps[i:j])
        distance[0] += moved
        np.cumsum(distance, out=distance)
        moved = distance[-1]
        yield slice(a, b), np.arange(a, b) + distance


def _marks(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks stand in the texts, and in which text."""
    found = np.flatnonzero(data[:-2] == ord("<"))
    found = found[(data[found + 2] == ord(">")) & np.isin(data[found + 1], [m[1] for m in MARKS])]
    text = np.searchsorted(at, found, "right") - 1
    whole = found + 3 <= at[text + 1]
    return found[whole], text[whole]


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Code points between ``starts`` and ``ends``."""
    later = np.flatnonzero((data & 0xC0) == 0x80)
    return ends - starts - np.searchsorted(later, ends) + np.searchsorted(later, starts)


def rearrange(draws: np.ndarray, data: np.ndarray, at: np.ndarray, rate: int, spm_rate: int) -> tuple:
    """Cut and rearrange the texts of a block by their four ``draws`` each."""
    first, last = at[:-1], at[1:]
    _, ends = edges(IN_WORD[data], at)
    n_words = np.diff(np.searchsorted(ends, at, "right"))
    before = np.searchsorted(ends, first, "right")
    trailing = last > np.where(n_words > 0, np.append(ends, 0)[before + n_words - 1], first)
    n = n_words + trailing

    def cut(units: np.ndarray) -> np.ndarray:
        """Where so many units of each text end."""
        at_word = np.append(ends, 0)[np.minimum(before + units - 1, len(ends))]
        return np.where(units == 0, first, np.where(units <= n_words, at_word, last))

    one, two = draws[0] % (n + 1), draws[1] % (n + 1)
    a, b = cut(np.minimum(one, two)), cut(np.maximum(one, two))
    plain = (first == last) | (draws[2] % 100 >= rate)
    plain[_marks(data, at)[1]] = True
    spm = ~plain & (draws[3] % 100 < spm_rate)
    psm = ~plain & ~spm

    out_at = np.concatenate([[0], np.cumsum(last - first + 9 * ~plain)])
    to = out_at[:-1]
    to_prefix = np.select([plain, psm], [to, to + 3], to + 6 + last - b)
    to_suffix = np.select([plain, psm], [to + b - first, to + 6 + a - first], to + 3)
    to_middle = np.where(plain, to + a - first, to + 9 + last - b + a - first)
    starts = np.stack([first, a, b], 1).ravel()
    distances = np.stack([to_prefix - first, to_middle - a, to_suffix - b], 1).ravel()
    out = np.empty(out_at[-1], np.uint8)
    for part, place in _moves(starts, distances, len(data)):
        out[place] = data[part]
    for mark, place in zip(MARKS, (to_prefix, to_suffix, to_middle)):
        out[place[~plain][:, None] - 3 + np.arange(3)] = mark
    form = np.select([plain, psm], ["plain", "psm"], "spm")
    sizes = [pa.array(_characters(data, x, y), mask=plain) for x, y in ((first, a), (a, b))]
    return n, pa.array(form.tolist(), pa.string()), *sizes, binary(out, out_at, pa.string())


def put_back(form: np.ndarray, data: np.ndarray, at: np.ndarray) -> pa.Array:
    """The texts that :func:`rearrange` made these outputs of."""
    moved = np.flatnonzero(form != "plain")
    marks, text = _marks(data, at)
    marks = marks[form[text] != "plain"].reshape(-1, 3)
    ends = np.stack([marks[:, 1], marks[:, 2], at[moved + 1]], 1)
    sizes = ends - marks - 3
    text_at = np.concatenate([[0], np.cumsum(np.diff(at) - 9 * (form != "plain"))])
    # places of prefix, middle and suffix among the three marks of a text
    order = np.where((form[moved] == "psm")[:, None], [0, 2, 1], [1, 2, 0])
    froms = np.repeat(at[:-1, None], 3, 1)
    starts = np.repeat(text_at[:-1, None], 3, 1)
    froms[moved] = np.take_along_axis(marks + 3, order, 1)
    starts[moved, 1:] += np.cumsum(np.take_along_axis(sizes, order, 1), 1)[:, :2]
    out = np.empty(text_at[-1], np.uint8)
    for part, place in _moves(starts.ravel(), (froms - starts).ravel(), len(out)):
        out[part] = data[place]
    return binary(out, text_at, pa.string())


def arranged(
    df: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, n, form, prefix_chars, middle_chars, output`` for every row.

    A text has ``n`` units: words with the white space before them, and white
    space at its end.  ``rate`` of 100 texts are rearranged, ``spm_rate`` of 100
    of those in the form spm; the others are plain, as are empty and null texts
    and those that hold a mark.  Draws depend on ``seed`` and the key alone, so
    reruns agree and repeated rows come out alike; a null key draws like an
    empty one.  Texts of any length are rearranged whole."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substring(digest, i * 8 + 1, 8), 16, 10).cast("long"))

    def make():
        return lambda own, data, at: rearrange(own.column("draws").flatten().to_numpy().reshape(-1, 4).T, data, at, rate, spm_rate)

    rows = df.select(F.col(key).alias("key"), draws.alias("draws"), F.col(text).alias("text"))
    schema = "n long, form string, prefix_chars long, middle_chars long, output string"
    return map_blocks(rows, "text", schema, make).drop("draws")


def restored(df: DataFrame, output: str = "output", form: str = "form", text: str = "text") -> DataFrame:
    """``df`` with the column ``output`` replaced by ``text``, as it was before
    :func:`arranged`."""

    def make():
        return lambda own, data, at: [put_back(own.column(form).to_numpy(zero_copy_only=False).astype(str), data, at)]

    return map_blocks(df, output, f"`{text}` string", make)
