"""Labelled documents to fit a classifier on, and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The document's fold, 0 to ``folds`` - 1: CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents, as ``doc_id``, ``text``, ``label``.

    ``labels`` has ``doc_id`` and ``target`` (0 or 1; rows without either are left
    out) and holds the rows that may be learned from.  More rows than ``max_rows``
    are thinned by a hash of the id, so the choice does not depend on their order.
    """
    chosen = (
        labels.select("doc_id", F.col(target).cast("int").alias("label"))
        .where("doc_id is not null and label in (0, 1)")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # At most max_rows pairs of an id and a label, so broadcasting is bounded.
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression (the last one is the constant), by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + penalty @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, gradient)
        w -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
