"""Shared training utilities: the holdout split, label cleaning, stratified sampling and logistic regression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesieve.operators.lookup import LookupTable
from sitesieve.operators.ordering import top_rows

_SAMPLE_HASH_BUCKETS = 2**40
_SLICE_ROWS = 100
_NEWTON_STEPS = 50


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the holdout split, a deterministic third of the corpus reserved for evaluation."""
    return F.coalesce(
        F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents labelled 0 or 1 in ``column``, dropping those with conflicts."""
    raw_labels = labels.select("doc_id", F.col(column).cast("int").alias("label"))
    valid_labels = raw_labels.where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.where("label = highest").drop("highest")


def sample_per_class(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows per ``label_col`` value by hashing ``doc_id``, independent of partitioning.

    Each class is downsampled map-side, so only about twice ``size`` of its rows are shuffled. Those rows are ranked
    in hash buckets with equal quotas, so no single task processes an entire class.
    """
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_HASH_BUCKETS))
    class_sizes = LookupTable(
        df.groupBy(label_col).agg(F.count("*").alias("_class_size")), [label_col]
    )
    downsampled = class_sizes.join(df, ["doc_id"]).where(
        id_hash / _SAMPLE_HASH_BUCKETS * F.col("_class_size") < 2 * size + 20
    )
    n_buckets = max(size // _SLICE_ROWS, 1)
    return top_rows(
        downsampled,
        [label_col, id_hash % n_buckets],
        [id_hash, "doc_id"],
        size // n_buckets,
        "_rank",
    ).select(df.columns)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class LogisticModel(NamedTuple):
    """A binary logistic regression model of the log-odds of label 1."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float | np.ndarray = 1.0
    ) -> LogisticModel:
        """Fit using Newton's method on standardized features. Empty input gives a model with all-zero log-odds."""
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        mean = features.mean(axis=0)
        std = features.std(axis=0)
        scale = np.where(std > 1e-9, std, np.inf)
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        penalty = np.append(np.full(len(mean), ridge), np.min(ridge) / 100)
        coefficients = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probabilities = sigmoid(design @ coefficients)
            hessian = (
                design.T * (probabilities * (1 - probabilities))
            ) @ design + np.diag(penalty)
            step = np.linalg.solve(
                hessian, design.T @ (labels - probabilities) - penalty * coefficients
            )
            coefficients += step / max(1.0, np.abs(step).max() / 2)
            if np.abs(step).max() < 1e-8:
                break
        weights = coefficients[:-1] / scale
        return cls(weights, float(coefficients[-1] - weights @ mean))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of ``features``."""
        return sigmoid(features @ self.weights + self.intercept)
