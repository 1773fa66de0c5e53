"""Text quality by positive-unlabelled learning.

Only trusted good documents are labelled; web text of unknown quality is the other
sample.  The classifier minimises the non-negative unbiased risk: the share of good
text in the unlabelled sample is taken out of its loss, and where that would make the
loss of bad text negative, the step is reversed instead.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from labtrail.llm.labelled import fit_logistic, labelled_sample, logistic
from labtrail.llm.text import id_columns, text_or_empty, with_null_ids

# Most documents in each of the positive and the unlabelled sample.
MAX_SAMPLE = 10_000
STEPS = 1_500
RATE = 0.03
# How far the loss of bad text may fall below zero before a step is reversed.
TOLERANCE = 0.0

WORD = re.compile(r"\S+")
PUNCTUATION = re.compile(r"[^\w\s]")
DOUBLED = re.compile(r"([^\w\s])\1")


def features(text: str) -> list[float]:
    """Numbers that describe how a text is written, not what it says or in which language."""
    words = WORD.findall(text)
    n, chars = max(len(words), 1), max(len(text), 1)
    lines = [x for x in text.split("\n") if x.strip()]
    counts = Counter(words)
    punctuation = PUNCTUATION.findall(text)
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text)))
    upper = sum(map(len, re.findall(r"[A-ZÀ-ÖØ-Þ]+", text)))
    digits = sum(map(len, re.findall(r"\d+", text)))
    repeated = sum(c for c in Counter(lines).values() if c > 1)
    return [
        np.log1p(n),
        np.log1p(len(lines)),
        min(letters / n, 30) / 10,
        len(punctuation) / n,
        len(set(punctuation)) / 10,
        len(DOUBLED.findall(text)) / n,
        upper / max(letters, 1),
        digits / chars,
        letters / chars,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        repeated / max(len(lines), 1),
        np.log1p(n / max(len(lines), 1)),
        min(len(zlib.compress(text.encode("utf-8", "replace"), 1)) / (chars + 20), 2.0),
        sum(not any(c.isalnum() for c in w) for w in counts) / max(len(counts), 1),
        text.count(".") / n,
    ]


def expand(x: np.ndarray) -> np.ndarray:
    """Scaled features with smooth steps at fixed points, so that a linear model can bend."""
    return np.concatenate([x, *(np.tanh(2 * (x - k)) for k in (-2.0, -1.0, 0.0, 1.0, 2.0))], axis=1)


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        z = expand(np.clip((x - self.mean) / self.spread, -6, 6))
        return 1 / (1 + np.exp(-np.clip(z @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, unknown: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss, by Adam steps on the whole samples."""
    mean, spread = unknown.mean(axis=0), unknown.std(axis=0) + 1e-6
    p, u = (np.column_stack([expand(np.clip((x - mean) / spread, -6, 6)), np.ones(len(x))]) for x in (good, unknown))
    w = np.zeros(p.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        # Loss of calling text bad, on unlabelled text without its good share.
        bad = -np.log1p(-np.minimum(su, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(sp, 1 - 1e-12)).mean()
        bad_gradient = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        gradient = -bad_gradient if bad < -TOLERANCE else prior * (p.T @ (sp - 1)) / len(p) + bad_gradient
        gradient = gradient + 1e-4 * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, spread, w, prior)


def describe(docs: DataFrame, extra: str = "") -> DataFrame:
    """The features of each document's whole text, with ``doc_id`` and the column ``extra``."""
    keep = ["doc_id", *([extra] if extra else [])]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[keep].assign(x=[features(t) for t in batch["text"]])

    return docs.select(*keep, "text").mapInPandas(rows, f"doc_id long, {extra + ' int, ' if extra else ''}x array<double>")


def estimate_prior(good: np.ndarray, unknown: np.ndarray) -> float:
    """The share of good text in the unlabelled sample, at most 0.98.

    Half of both samples trains a classifier that tells trusted from unlabelled text; the
    other half is ranked by it.  However the ranking is cut, the unlabelled text above the
    cut holds at least the good share of it, so the least ratio of the two parts above a
    cut bounds the share from above, and it is close where only good text is left.
    """
    mean, spread = unknown.mean(axis=0), unknown.std(axis=0) + 1e-6
    p, u = (expand(np.clip((x - mean) / spread, -6, 6)) for x in (good, unknown))
    x, y = np.concatenate((p[::2], u[::2])), np.repeat([1, 0], [len(p[::2]), len(u[::2])])
    w = fit_logistic(x, y)
    held_p, held_u = (x[1::2] if len(x) > 1 else x for x in (p, u))
    sp, su = np.sort(logistic(held_p, w)), np.sort(logistic(held_u, w))
    cuts = np.unique(sp)
    above_p = 1 - np.searchsorted(sp, cuts) / len(sp)
    above_u = 1 - np.searchsorted(su, cuts) / len(su)
    # A cut with few texts above it says little: two standard errors are added to each part.
    slack = np.sqrt(1 / len(sp)) + np.sqrt(1 / len(su))
    bound = (above_u + slack) / above_p
    best = int(np.argmin(bound))
    return float(np.clip(above_u[best] / above_p[best], 0.02, 0.98))


def fit_quality(docs: DataFrame, labels: DataFrame, target: str = "quality", max_sample: int = MAX_SAMPLE) -> QualityModel | None:
    """Learn from trusted good documents and unlabelled ones, at most ``max_sample`` each.

    ``labels`` holds only rows that may be learned from.  Those with ``target`` 1 are
    the trusted documents; labels of bad text are never used.  The unlabelled sample is
    drawn from all documents by a hash of the id, and the share of good text in it is
    estimated from the two samples.  Without trusted documents there is no model.
    """
    good = describe(labelled_sample(docs, labels.where(F.col(target) == 1), target, max_sample)).collect()
    if not good:
        return None
    ids = docs.select("doc_id", F.lit(1).alias("any")).where("doc_id is not null")
    unknown = describe(labelled_sample(docs, ids, "any", max_sample)).collect()
    trusted, other = (np.array([r["x"] for r in rows]) for rows in (good, unknown))
    return fit_positive_unlabelled(trusted, other, estimate_prior(trusted, other))


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document.

    A null text is scored as an empty one, and repeated rows alike.  Without a model
    every score is 0.5.  An empty table gives an empty result.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([features(t) for t in batch["text"]]).reshape(len(batch), -1)
            yield batch[["doc_id", "no_id"]].assign(score=model.score(x) if model and len(batch) else 0.5)

    texts = docs.select(*id_columns(id_col), text_or_empty(text_col).alias("text"))
    return with_null_ids(texts.mapInPandas(score, "doc_id long, no_id boolean, score double"))
