"""A linear toxicity classifier on character n-grams.

How densely an n-gram occurs in a text is scaled by its naive Bayes log-count
ratio, the log of how much denser it is in toxic labelled texts, and a logistic
regression is fitted on these features.  Common n-grams get features near zero,
so few telling ones decide.  Densities keep long texts, in which any n-gram may
turn up by chance, comparable with short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from babeltide.llm.learning import labelled_sample, score_rows

#: Lengths of the n-grams, and the bits of their hashes.
LENGTHS = (4, 5, 6)
HASH_BITS = 20

#: An n-gram that occurs once in so many bytes has density one half.
SPAN = 300
MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def grams(text: bytes) -> np.ndarray:
    """Hashes of all n-grams of a text's bytes, A-Z in lower case."""
    letters = np.frombuffer(b" " + text.translate(LOWER) + b" ", np.uint8).astype(np.uint64)
    found = []
    for n in LENGTHS:
        size = len(letters) - n + 1
        if size > 0:
            code = np.full(size, n, np.uint64)
            for i in range(n):
                code = (code << np.uint64(8)) | letters[i : i + size]
            found.append((code * MIX) >> np.uint64(64 - HASH_BITS))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def densities(found: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes among ``found`` and their densities, from 0 to 1,
    in a text of ``size`` bytes."""
    codes, times = np.unique(found, return_counts=True)
    return codes, times / (times + size / SPAN)


@dataclass(frozen=True)
class Model:
    """A weight per hash, zero for most, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: bytes) -> float:
        found = grams(text)
        telling, density = densities(found[self.weights[found] != 0], len(text))
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[telling] @ density, -30, 30))))


def fit(
    df: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 6000, prior: float = 2, ratio: float = 1.5,
    penalty: float = 1e-4, steps: int = 300, key: str = "doc_id", text: str = "text",
) -> Model:
    """Learn from at most ``rows`` labelled rows.

    Sums of densities start from ``prior`` with the usual share of toxic texts,
    which keeps rare n-grams near zero.  A log-count ratio under ``ratio`` either way
    tells nothing and gets weight zero.  With labels of one kind or none, every
    text gets the smoothed share of toxic labels."""
    texts, y = labelled_sample(df, labels, label, rows, key=key, text=text)
    share = (y.sum() + 1) / (len(y) + 2)
    weights = np.zeros(1 << HASH_BITS, np.float32)
    constant = Model(weights, float(np.log(share / (1 - share))))
    if not 0 < y.sum() < len(y):
        return constant
    counts = np.zeros((2, 1 << HASH_BITS))
    for t, v in zip(texts, y):
        codes, density = densities(grams(t), len(t))
        counts[int(v), codes] += density
    toxic = y.mean()
    ratios = np.log((counts[1] + prior * toxic) / (counts[0] + prior * (1 - toxic)) * (1 - toxic) / toxic)
    ratios[np.abs(ratios) < ratio] = 0
    used = np.flatnonzero(ratios)
    if not len(used):
        return constant
    place = np.zeros(1 << HASH_BITS, np.int64)
    place[used] = np.arange(len(used))
    rows_, columns, values = [], [], []
    for i, t in enumerate(texts):
        found = grams(t)
        telling, density = densities(found[ratios[found] != 0], len(t))
        rows_.append(np.full(len(telling), i))
        columns.append(place[telling])
        values.append(density * ratios[telling])
    row, column, value = map(np.concatenate, (rows_, columns, values))
    w, b = _fit_sparse(row, column, value, y, len(used), penalty, steps)
    weights[used] = w * ratios[used]
    return Model(weights, b)


def _fit_sparse(row, column, value, y, width: int, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse features, by accelerated gradient descent."""
    bound = np.bincount(row, value**2, len(y)).mean() / 4 + penalty + 0.25
    w = last = np.zeros(width + 1)
    for k in range(steps):
        at = w + (w - last) * k / (k + 3)
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * at[column], len(y)) + at[-1], -30, 30)))
        slope = np.append(np.bincount(column, value * (p - y)[row], width), (p - y).sum()) / len(y)
        slope[:-1] += penalty * at[:-1]
        last, w = w, at - slope / bound
    return w[:-1], float(w[-1])


def score(df: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` per row: how likely the text is toxic.  A null text
    scores as an empty one: by the intercept alone."""
    return score_rows(df, lambda: model.score, key, text)
