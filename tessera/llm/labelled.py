"""Labelled documents to learn from: a bounded sample, and a weight against copies."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on at most. Scoring always covers every document.
TRAINING_ROWS = 20_000
#: Rows that a fit computes with at once.
BLOCK_ROWS = 1000


def fold(id_column: str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds


def training_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    folds: int,
    held_out: int,
    rows: int = TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``id, label, text`` of at most ``rows`` labelled documents outside the fold ``held_out``.

    Labels with a null id or null label are left out. The sample is drawn by a
    hash of the id, so it repeats. Its bound makes it small enough to broadcast,
    and the documents are read without a shuffle.
    """
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (fold("id", folds) != held_out))
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "label", "text")


def copy_weights(keys: np.ndarray) -> np.ndarray:
    """One over the size of each row's group of near copies.

    ``keys`` holds a few minimum hashes per row; near copies share most of them.
    """
    size = np.ones(len(keys))
    for column in keys.T:
        _, place, count = np.unique(column, return_inverse=True, return_counts=True)
        size = np.maximum(size, count[place])
    return 1 / size


def fit_logistic(
    rows: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: np.ndarray, steps: int = 60
) -> np.ndarray:
    """Weights of a logistic model by Newton steps; ``penalty`` is a quadratic form on the weights.

    ``rows`` may be of any number type; only a block of them is widened at a time.
    """
    model = np.zeros(rows.shape[1])
    blocks = [slice(k, k + BLOCK_ROWS) for k in range(0, len(rows), BLOCK_ROWS)]

    def scores(m: np.ndarray) -> np.ndarray:
        return np.concatenate([rows[b].astype(np.float64) @ m for b in blocks])

    def loss(m: np.ndarray) -> float:
        score = scores(m)
        return float(weight @ (np.logaddexp(0, score) - target * score) + m @ penalty @ m / 2)

    now = loss(model)
    for _ in range(steps):
        share = 1 / (1 + np.exp(-np.clip(scores(model), -30, 30)))
        gradient, curvature = penalty @ model, penalty.copy()
        for b in blocks:
            wide = rows[b].astype(np.float64)
            gradient += wide.T @ (weight[b] * (share[b] - target[b]))
            curvature += (wide * (weight[b] * share[b] * (1 - share[b]))[:, None]).T @ wide
        step = np.linalg.solve(curvature + 1e-9 * np.eye(len(model)), gradient)
        size = 1.0
        while size > 1e-6 and loss(model - size * step) > now:
            size /= 2
        model = model - size * step
        before, now = now, loss(model)
        if before - now < 1e-9 * (1 + abs(now)):
            break
    return model
