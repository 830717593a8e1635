"""Turn raw scores into probabilities, and draw bounded labelled samples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Logistic(NamedTuple):
    """A fitted logistic curve over standardised features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        x = (np.asarray(features, float) - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> Logistic:
    """Fit by Newton steps with a ridge on the slopes; without rows every probability is 1/2."""
    features, labels = np.asarray(features, float), np.asarray(labels, float)
    width = features.shape[1]
    if not len(labels):
        return Logistic(np.zeros(width), np.ones(width), np.zeros(width + 1))
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(labels)), (features - centre) / spread])
    weights, penalty = np.zeros(width + 1), np.diag([1e-3] + [ridge] * width)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - penalty @ weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return Logistic(centre, spread, weights)


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str, rows: int,
                    part: int = 0, parts: int = 1) -> DataFrame:
    """``label, text`` of at most ``rows`` texts for each of the labels 0 and 1.

    Rows are drawn by a hash of the key, from one of ``parts`` disjoint shares. The
    drawn keys are few by construction, so they are broadcast.
    """
    order = F.xxhash64(key, F.lit("sample"))
    known = labels.where(F.col(key).isNotNull() & (F.pmod(F.xxhash64(key), F.lit(parts)) == part)).select(key, label)
    drawn = [known.where(F.col(label) == value).orderBy(order).limit(rows) for value in (0, 1)]
    return docs.select(key, text).where(F.col(text).isNotNull()).join(
        F.broadcast(drawn[0].union(drawn[1])), key).select(F.col(label).cast("int").alias("label"),
                                                           F.col(text).cast("string").alias("text"))
