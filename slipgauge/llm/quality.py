"""Document quality classifier using regularized quadratic discriminant analysis (Friedman) on text statistics.

Each class is a Gaussian over the features in :mod:`slipgauge.llm.document_statistics`. Its covariance is shrunk towards
the pooled covariance and then towards a diagonal matrix, so it stays invertible when a class is small or a feature is
constant. Training is a single aggregation of moments. Neither training nor scoring shuffles any text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipgauge.errors import ParameterError
from slipgauge.llm.document_statistics import STATISTIC_NAMES, compute_text_statistics
from slipgauge.llm.support.inputs import select_id_and_text, repartition_small_input
from slipgauge.llm.support.texts import TextBuffer, iter_block_ranges, iter_text_blocks

# Minimum probability to accept a document. Below 0.5 because dropping good text costs more than keeping poor text.
ACCEPTANCE_THRESHOLD = 0.3

_MIN_VARIANCE = 1e-4


class Gaussian(NamedTuple):
    """The distribution of one class. Stores the covariance's inverse Cholesky factor, so scoring needs no solve."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_prior: float

    def log_weight(self, features: np.ndarray) -> np.ndarray:
        """Return the log prior plus the log density, up to a constant shared by all classes."""
        squared_distances = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return (
            self.log_prior
            + np.log(self.inverse_factor.diagonal()).sum()
            - squared_distances / 2
        )


class QualityModel(NamedTuple):
    """A fitted classifier, as returned by :func:`fit_quality_model`."""

    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of good quality for each row of features."""
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_weight(features) - self.good.log_weight(features)
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    pooling: float = 0.5,
    shrinkage: float = 0.1,
    max_examples: int = 50_000,
) -> QualityModel:
    """Fit on the documents that have a row in ``labels`` (1 is good, 0 is poor). Features come from the text only.

    ``pooling`` is the weight of the pooled covariance, and ``shrinkage`` the weight of the overall feature variances.
    At most ``max_examples`` labels are used, sampled by a hash of the id, which limits the broadcast size.

    Null ids and labels other than 0 or 1 are ignored. Duplicate labels count once, conflicting labels once each, and
    duplicate documents once per occurrence. A class with no examples uses the other's mean and covariance, so the
    score is then the smoothed fraction of good examples, or 0.5 if there are no examples at all.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ParameterError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    parsed_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("double").alias("label")
    )
    valid_labels = parsed_labels.filter("id IS NOT NULL AND label IN (0, 1)").distinct()
    sampled_labels = valid_labels.orderBy(F.xxhash64("id"), "id", "label").limit(
        max_examples
    )
    examples = (
        select_id_and_text(docs, id_col, text_col)
        .join(F.broadcast(sampled_labels), "id")
        .select("label", "text")
    )
    partial_moments = examples.mapInArrow(
        _compute_partial_moments, "place long, value double"
    )
    flat_indices, values = (
        partial_moments.groupBy("place").sum("value").toArrow().columns
    )
    dim = len(STATISTIC_NAMES) + 1
    moments = np.bincount(
        flat_indices.to_numpy(), values.to_numpy(), 2 * dim * dim
    ).reshape(2, dim, dim)
    return _fit_discriminant(moments, pooling, shrinkage)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Return the probability, from 0 to 1, that the full text is good quality. A null text is scored as empty."""

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        blocks = (
            TextBuffer.of(texts[start:end]) for start, end in iter_block_ranges(texts)
        )
        return pa.array(
            np.concatenate(
                [
                    [],
                    *[
                        model.probability(compute_text_statistics(block))
                        for block in blocks
                    ],
                ]
            )
        )

    return probability(text.cast("string"))


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with each row's :func:`quality_score`, replacing any existing column of that name."""
    return repartition_small_input(docs).withColumn(
        "score", quality_score(model, F.col(text_col))
    )


def drop_poor_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    acceptance: float = ACCEPTANCE_THRESHOLD,
) -> DataFrame:
    """Filter to the rows whose :func:`quality_score` is at least ``acceptance``, leaving them unchanged."""
    return repartition_small_input(docs).filter(
        quality_score(model, F.col(text_col)) >= acceptance
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate per-class Gram matrices of the features. A leading 1 makes them include the count and sums too."""
    moments = np.zeros((2, len(STATISTIC_NAMES) + 1, len(STATISTIC_NAMES) + 1))
    for block in iter_text_blocks(batches):
        features = np.insert(
            compute_text_statistics(TextBuffer.of(block["text"])), 0, 1.0, axis=1
        )
        for label in (0, 1):
            class_features = features[block["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch(
        [np.arange(moments.size), moments.ravel()], ["place", "value"]
    )


def _fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    total_moments = moments.sum(axis=0)
    priors = (counts + 1) / (counts.sum() + 2)
    means, covariances = zip(
        *[
            _mean_and_covariance(
                class_moments if class_moments[0, 0] else total_moments
            )
            for class_moments in moments
        ]
    )
    pooled = np.average(covariances, axis=0, weights=priors)
    diagonal = np.diag(
        np.maximum(_mean_and_covariance(total_moments)[1].diagonal(), _MIN_VARIANCE)
    )

    gaussians = []
    for mean, covariance, prior in zip(means, covariances, priors):
        regularized = (1 - shrinkage) * (
            (1 - pooling) * covariance + pooling * pooled
        ) + shrinkage * diagonal
        gaussians.append(
            Gaussian(
                mean, np.linalg.inv(np.linalg.cholesky(regularized)), np.log(prior)
            )
        )
    return QualityModel(*gaussians)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
