"""A quality classifier that asks which texts a document compresses like.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts.  A document that shrinks more with the good one reads like good text.
A dictionary helps at the start of a text only, so long texts are compressed in
pieces, each on its own.
The difference of both compressed sizes, relative to their sum, is turned into
a probability by a logistic curve fitted on labelled texts that neither
dictionary has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from babeltide.llm.learning import fit_logistic, labelled_sample, score_rows


#: Bytes of a piece, about.
PIECE = 4000


@dataclass(frozen=True)
class Model:
    """Dictionaries of good and bad text, and the curve's two weights."""

    good: bytes
    bad: bytes
    curve: tuple[float, float]
    level: int = 3

    def scorer(self):
        if not self.good or not self.bad:
            return lambda text: 1 / (1 + np.exp(-self.curve[0]))
        difference = sizes_difference(self.good, self.bad, self.level)
        return lambda text: 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * difference(text), -30, 30)))


def sizes_difference(good: bytes, bad: bytes, level: int):
    """(size with ``bad`` - size with ``good``) / their sum, for one text."""

    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_AUTO)
        words.precompute_compress(level=level)
        return zstandard.ZstdCompressor(level=level, dict_data=words, write_content_size=False, write_dict_id=False)

    with_good, with_bad = compressor(good), compressor(bad)

    def difference(text: bytes) -> float:
        n = max(round(len(text) / PIECE), 1)
        pieces = [text[len(text) * i // n : len(text) * (i + 1) // n] for i in range(n)]
        a, b = (sum(len(c.compress(p)) for p in pieces) for c in (with_bad, with_good))
        return (a - b) / (a + b)

    return difference


def dictionary(texts: list[bytes], size: int) -> bytes:
    """A zstandard dictionary; of few texts, their own last ``size`` bytes,
    which zstandard takes as well."""
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-size:]


def fit(df: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 6000, size: int = 65536, key: str = "doc_id", text: str = "text") -> Model:
    """Learn from at most ``rows`` labelled rows: two of three build the
    dictionaries, the rest the curve.  With labels of one kind or none, every
    text gets the same score: the share of good labels, smoothed."""
    texts, y = labelled_sample(df, labels, label, rows, key=key, text=text)
    teach = np.arange(len(y)) % 3 != 2
    good, bad = ([t for t, v, use in zip(texts, y, teach) if use and v == kind and t] for kind in (1, 0))
    if not good or not bad or teach.all():
        share = (y.sum() + 1) / (len(y) + 2)
        return Model(b"", b"", (float(np.log(share / (1 - share))), 0.0))
    model = Model(dictionary(good, size), dictionary(bad, size), (0.0, 0.0))
    difference = sizes_difference(model.good, model.bad, model.level)
    x = np.array([[1.0, difference(t)] for t, use in zip(texts, teach) if not use])
    # in hundredths, so that the penalty hardly holds the slope back
    w = fit_logistic(x * [1, 100], y[~teach])
    return Model(model.good, model.bad, (float(w[0]), float(w[1] * 100)))


def score(df: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` per row: how likely the text is good.  Null and empty
    texts compress to the same size with both dictionaries and score so; repeated
    rows are scored each, and texts of any length whole."""
    return score_rows(df, model.scorer, key, text)
