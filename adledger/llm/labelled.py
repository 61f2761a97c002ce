"""Labelled documents to learn from, and how scores become probabilities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold for each id, from 0 to ``folds`` - 1."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts, their labels (0 or 1), and the rows of each class that there are.

    The texts are about ``per_class`` of each class, at most twice that over
    both. Only rows for which ``learn`` holds count. The sample depends on the
    ids alone, so reruns agree.
    """
    rows = labels.where(F.col(label).isin(0, 1) & learn).select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label"))
    counts = {r["_label"]: r["count"] for r in rows.groupBy("_label").count().collect()}
    chance = F.shiftrightunsigned(F.xxhash64("_id"), 11) / F.lit(float(1 << 53))
    wanted = [F.when(F.col("_label") == k, chance < per_class / n) for k, n in counts.items()]
    if not wanted:
        return pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(2)
    # At most 4 * per_class short rows, so they may go to every executor.
    chosen = F.broadcast(rows.where(F.coalesce(*wanted)).limit(4 * per_class))
    found = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(chosen, "_id").toArrow().sort_by([("_id", "ascending"), ("_label", "ascending")])
    texts = found["text"].combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) and texts.num_chunks else texts
    return texts, found["_label"].to_numpy().astype(np.int64), np.array([counts.get(0, 0), counts.get(1, 0)])


def calibrate(margins: np.ndarray, labels: np.ndarray, totals: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits labels to margins, by Newton's method.

    Each class counts as much as it has rows in ``totals``.
    """
    if len(np.unique(labels)) < 2:
        return 1.0, 0.0
    scale = margins.std() or 1.0
    x, theta = np.stack([margins / scale, np.ones(len(margins))]), np.zeros(2)
    good, bad = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    share = totals / totals.sum()
    weight = np.where(labels == 1, share[1] / good, share[0] / bad) * len(labels)
    for _ in range(rounds):
        p = sigmoid(theta @ x)
        slope = x @ (weight * (p - target)) + 1e-3 * theta
        theta = theta - np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 1e-3 * np.eye(2), slope)
        theta = np.clip(theta, -50, 50)
    return max(float(theta[0]), 0.0) / scale, float(theta[1])


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
