"""Bounded samples of labelled documents, and the small logistic fit that turns their features into probabilities."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, per_class: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts and labels (0 or 1) of at most ``per_class`` documents of each class, those with the smallest id hashes."""
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    parts = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = reduce(DataFrame.unionByName, parts)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")  # two rows of an id and a label for each unit of the bound


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 100) -> np.ndarray:
    """Ridge-penalised logistic weights, the intercept last and unpenalised; ``y`` may hold probabilities."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3

    def loss(w):
        z = x @ w
        return np.logaddexp(0, z).sum() - y @ z + (penalty * w * w).sum() / 2

    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (p - y) + penalty * w
        move = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), slope)
        size, now = 1.0, loss(w)
        while loss(w - size * move) > now and size > 1e-6:
            size /= 2
        w = w - size * move
        if np.abs(size * move).max() < 1e-8:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))
