"""Training feed-forward networks on sparse features, in few passes.

Every pass deals the rows to some workers.  Each starts from the same weights,
learns from its rows in small blocks, and the mean of the workers' weights
starts the next pass.  Blocks touch only the weights of features that occur in
them.  Steps shrink with the gradients that a weight has seen (Adagrad), so
one or two passes do most of the work, and larger tables need no more passes
than small ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that make another worker worth its share in the mean, and most workers,
#: which bounds the weights that reach the driver after a pass.
WORKER_ROWS, MOST_WORKERS = 4096, 32
#: Rows whose loss is computed at a time.
SCORED = 1024


@dataclass(frozen=True)
class Losses:
    """The mean loss before the first pass and after each, as Spark's own summary names them."""

    objectiveHistory: list[float]


class TrainedNetwork(MultilayerPerceptronClassificationModel):
    """A network that knows the losses of its training."""

    losses: Losses

    def summary(self) -> Losses:
        return self.losses


class NetworkEstimator(MultilayerPerceptronClassifier):
    def _create_model(self, java_model) -> TrainedNetwork:
        return TrainedNetwork(java_model)


def layers_of(flat: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights and biases of each layer as views of one array, in the order of Spark's models."""
    layers, at = [], 0
    for n_in, n_out in pairwise(sizes):
        middle = at + n_in * n_out
        layers.append((flat[at:middle].reshape(n_in, n_out), flat[middle : middle + n_out]))
        at = middle + n_out
    return layers


def first_weights(sizes: list[int], seed: int) -> np.ndarray:
    flat = np.zeros(sum(a * b + b for a, b in pairwise(sizes)), np.float32)
    rng = np.random.default_rng(seed)
    for weights, _ in layers_of(flat, sizes):
        weights[:] = rng.uniform(-1, 1, weights.shape) * (6 / sum(weights.shape)) ** 0.5
    return flat


class Rows:
    """Sparse feature vectors and classes of an Arrow batch."""

    def __init__(self, batch: pa.RecordBatch):
        vectors, self.classes = batch.column(0), batch.column(1).to_numpy().astype(np.int64)
        features = vectors.field("indices")
        self.at = features.offsets.to_numpy().astype(np.int64)
        first, last = self.at[0], self.at[-1]
        self.at = self.at - first
        self.features = features.flatten().to_numpy()
        self.values = vectors.field("values").flatten().to_numpy().astype(np.float32)
        assert len(self.features) == len(self.values) == last - first

    def block(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The features that occur in ``rows``, their values a row, and the rows' classes."""
        sizes = self.at[rows + 1] - self.at[rows]
        entries = np.repeat(self.at[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        used, place = np.unique(self.features[entries], return_inverse=True)
        values = np.zeros((len(rows), len(used)), np.float32)
        values[np.repeat(np.arange(len(rows)), sizes), place] = self.values[entries]
        return used, values, self.classes[rows]


def _forward(layers: list, used: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """What each layer puts out: sigmoids, and class probabilities in the end."""
    out = []
    for i, (weights, biases) in enumerate(layers):
        x = (out[-1] @ weights if i else values @ weights[used]) + biases
        if i < len(layers) - 1:
            out.append((np.tanh(x / 2) + 1) / 2)
        else:
            x = np.exp(x - x.max(axis=1, keepdims=True))
            out.append(x / x.sum(axis=1, keepdims=True))
    return out


def _loss(layers: list, used: np.ndarray, values: np.ndarray, classes: np.ndarray) -> float:
    found = _forward(layers, used, values)[-1][np.arange(len(classes)), classes]
    return -float(np.log(np.maximum(found, 1e-30), dtype=np.float64).sum())


def _learn(layers: list, squares: list, rate: float, used: np.ndarray, values: np.ndarray, classes: np.ndarray) -> None:
    """One step down the gradient of a block's mean loss."""
    out = _forward(layers, used, values)
    delta = out[-1]
    delta[np.arange(len(classes)), classes] -= 1
    delta /= len(classes)
    for i in range(len(layers) - 1, -1, -1):
        before = out[i - 1] if i else values
        gradients = before.T @ delta, delta.sum(axis=0)
        if i:
            delta = (delta @ layers[i][0].T) * before * (1 - before)
        for own, seen, gradient, some in zip(layers[i], squares[i], gradients, (slice(None) if i else used, slice(None))):
            total = seen[some] + gradient * gradient
            seen[some] = total
            own[some] -= rate * gradient / np.sqrt(total + 1e-8)


def descend(
    data: DataFrame, features: str, label: str, sizes: list[int], weights: np.ndarray,
    block_size: int, max_iter: int, seed: int, rate: float, tol: float,
) -> tuple[np.ndarray, list[float]]:
    """The weights of least loss, and the losses before the first pass and after each.

    There are at most ``max_iter`` passes; they end when one lowers the loss by
    less than ``tol`` times the first loss."""
    context = data.sparkSession.sparkContext
    workers = min(-(-data.count() // WORKER_ROWS), context.defaultParallelism, MOST_WORKERS)
    rows = data.select(features, F.col(label).alias("label")).coalesce(max(1, workers))
    squares, losses, best = np.zeros_like(weights), [], weights

    for n_pass in range(max_iter + 1):
        sent = context.broadcast((weights, squares))

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = layers_of(sent.value[0], sizes)
            own, seen = (x.copy() for x in sent.value)
            layers, sums = layers_of(own, sizes), layers_of(seen, sizes)
            rng = np.random.default_rng([seed, n_pass, TaskContext.get().partitionId()])
            n, loss = 0, 0.0
            for batch in batches:
                part, size = Rows(batch), batch.num_rows
                loss += sum(_loss(start, *part.block(np.arange(i, min(i + SCORED, size)))) for i in range(0, size, SCORED))
                n += size
                order = rng.permutation(size)
                for i in range(0, size if n_pass < max_iter else 0, block_size):
                    _learn(layers, sums, rate, *part.block(order[i : i + block_size]))
            if n:
                yield pa.RecordBatch.from_pydict({"n": [n], "loss": [loss], "weights": [own.tobytes()], "squares": [seen.tobytes()]})

        found = rows.mapInArrow(work, "n long, loss double, weights binary, squares binary").collect()
        sent.destroy()
        n = sum(r["n"] for r in found)
        if not n:
            break
        losses.append(sum(r["loss"] for r in found) / n)
        if losses[-1] <= min(losses):
            best = weights
        if n_pass and losses[-2] - losses[-1] < tol * losses[0]:
            break
        weights, squares = (sum(np.frombuffer(r[c], np.float32) * np.float32(r["n"] / n) for r in found) for c in ("weights", "squares"))
    return best, losses
