"""Brute-force reference implementations of the classification metrics."""

from collections.abc import Iterable

import numpy as np

Case = tuple[bool, float]


def roc_auc(cases: Iterable[Case]) -> float | None:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    cases = list(cases)
    positives = np.array([score for label, score in cases if label])
    negatives = np.array([score for label, score in cases if not label])
    if not (len(positives) and len(negatives)):
        return None
    return float((np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2)


def average_precision(cases: Iterable[Case]) -> float | None:
    """Compute the mean precision, using each positive case's score as the threshold."""
    cases = list(cases)
    precisions = [
        np.mean([label for label, score in cases if score >= threshold])
        for is_positive, threshold in cases
        if is_positive
    ]
    return float(np.mean(precisions)) if precisions else None
