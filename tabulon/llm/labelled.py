"""Learning from labelled documents: which rows may be learnt from, bounded samples, a small classifier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document lies in the fold kept for testing: by the checksum of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents.

    ``usable`` is a condition on ``doc_id``.  The sample is the same in every
    run.  Of several labels for an id the larger counts, NULL labels do not.
    At most ``rows`` narrow rows are broadcast to pick the texts.
    """
    picked = (labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(picked), "doc_id"))


class Logistic:
    """Logistic regression with a quadratic penalty, for a handful of features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0):
        self.middle, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-9
        x = np.column_stack([np.ones(len(features)), (features - self.middle) / self.spread])
        ridge = np.diag([1e-3] + [penalty] * features.shape[1])

        def loss(weights: np.ndarray) -> float:
            return np.logaddexp(0, np.where(labels > 0, -1, 1) * (x @ weights)).sum() + weights @ ridge @ weights / 2

        self.weights = np.zeros(x.shape[1])
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (labels - p) - ridge @ self.weights
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
            while loss(self.weights + step) > loss(self.weights) and np.abs(step).max() > 1e-6:
                step /= 2
            self.weights += step
            if np.abs(step).max() < 1e-6:
                break

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        sums = self.weights[0] + (features - self.middle) / self.spread @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
