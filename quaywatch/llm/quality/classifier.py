"""Quality classifier using regularised quadratic discriminant analysis (QDA) on document statistics.

Each class is a Gaussian with its own covariance, because low-quality text differs from prose in many ways. Moments are
aggregated over all labelled rows; only their sums are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.sampling import deduplicate_labels

# Variance floor that keeps the covariance matrix invertible when a feature is constant.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional density. ``whitening`` is the covariance's inverse Cholesky factor, computed at fit time."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        mahalanobis = np.square(
            np.einsum("ij,nj->ni", self.whitening, features - self.mean)
        ).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """Fitted model: the prior log odds of label 1 and both class densities (None if either class had no examples)."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            log_odds += self.classes[1].log_density(features) - self.classes[
                0
            ].log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(len(statistics), -1)


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's per-label Gram matrix of (1, statistics...), which holds count, sums and second moments."""
    for batch in batches:
        features, labels = (
            np.insert(_to_feature_matrix(batch["statistics"]), 0, 1, axis=1),
            batch["label"].to_numpy(),
        )
        moments = [
            (features[labels == label].T @ features[labels == label]).ravel()
            for label in (0, 1)
        ]
        yield pa.record_batch({"moments": [np.concatenate(moments)]})


def fit_discriminant(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.2,
    shrinkage: float = 0.1,
) -> Discriminant:
    """Fit the classifier on the output of ``compute_document_statistics``, joined to ``labels`` on ``doc_id``.

    Each class covariance is blended with the pooled covariance by weight ``pooling``, then shrunk towards the diagonal
    of overall variances by weight ``shrinkage``. A ``label`` other than 0 or 1, including null, is ignored, and
    conflicting labels resolve to 1. If a class has no examples, the model scores every document with the smoothed prior
    of label 1, which is 0.5 when there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    examples = statistics.select("doc_id", "statistics").join(
        deduplicate_labels(labels), "doc_id"
    )
    partial_moments = examples.mapInArrow(
        _compute_partial_moments, "moments array<double>"
    ).select(F.posexplode("moments"))
    sums = [
        total
        for _, total in sorted(partial_moments.groupBy("pos").sum("col").collect())
    ]
    if not sums:
        return Discriminant(0.0, None)
    dim = round((len(sums) / 2) ** 0.5)
    moments = np.reshape(sums, (2, dim, dim))
    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return Discriminant(prior_log_odds, None)

    def compute_mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / sums[0, 0]
        return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    means, covariances = zip(*map(compute_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    diagonal_cov = np.diag(
        np.maximum(
            np.diag(compute_mean_and_covariance(moments.sum(axis=0))[1]), _MIN_VARIANCE
        )
    )

    def build_gaussian(mean: np.ndarray, class_cov: np.ndarray) -> Gaussian:
        covariance = (1 - shrinkage) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        ) + shrinkage * diagonal_cov
        return Gaussian(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    return Discriminant(prior_log_odds, tuple(map(build_gaussian, means, covariances)))


def score_quality(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of label 1) for each row of ``compute_document_statistics``.

    Statistics cover the full text, so identical texts get the same score, and a null text scores like an empty one.
    Every row is scored regardless of its id, and empty input gives empty output. Other columns are ignored.
    """

    def predict_probability(batch: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(batch)))

    return statistics.select(
        "doc_id",
        F.arrow_udf(predict_probability, "double")("statistics").alias("score"),
    )
