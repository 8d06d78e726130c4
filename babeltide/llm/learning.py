"""What the trained text classifiers share: labelled samples and calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    df: DataFrame, labels: DataFrame, label: str, rows: int, longest: int = 50_000, key: str = "doc_id", text: str = "text"
) -> tuple[list[bytes], np.ndarray]:
    """Texts and 0/1 labels of at most ``rows`` labelled rows, for fitting a
    model on the driver.

    Labels are drawn by a hash of their key, so reruns draw the same ones, and
    only the drawn keys, a bounded number, are joined to the texts.  Texts of
    over ``longest`` bytes are not learned from, which with ``rows`` bounds the
    sample's memory; null texts and labels are left out."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    known = known.select(F.col(key).alias("labelled_key"), F.col(label).alias("y"), F.xxhash64(key).alias("order"))
    drawn = known.orderBy("order", "labelled_key", "y").limit(rows)
    texts = df.select(F.col(key).alias("sample_key"), F.col(text).cast("binary").alias("x"))
    short = texts.where(F.octet_length("x") <= longest)
    found = short.join(F.broadcast(drawn), F.col("sample_key") == F.col("labelled_key"))
    chosen = found.select("x", "y", "order").orderBy("order", "y", "x").limit(rows).toArrow()
    return chosen.column("x").to_pylist(), chosen.column("y").to_numpy().astype(float)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression of ``y`` on the columns of ``x``, by
    Newton's method with a small ridge penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def score_rows(df: DataFrame, make: Callable[[], Callable[[bytes], float]], key: str, text: str) -> DataFrame:
    """``key, score`` for every row of ``df``; ``make`` builds the scoring
    function once per task, and a null text is scored as an empty one."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make()
        for part in parts:
            found = [float(score(x.as_py() or b"")) for x in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.float64())], ["key", "score"])

    rows = df.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(batches, f"key {rows.schema['key'].dataType.simpleString()}, score double")
