"""Brute-force reference implementations of the library's distributed computations."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike


def roc_area(labels: ArrayLike, scores: ArrayLike) -> float:
    """Compute ROC AUC as the fraction of (fraud, non-fraud) pairs where fraud scores higher; ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1) / 2
    )


def precision_recall_area(labels: ArrayLike, scores: ArrayLike) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    flagged_labels = [
        labels[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    precision = [np.mean(group) for group in flagged_labels]
    recall = [np.sum(group) / np.sum(labels) for group in flagged_labels]
    return float(np.trapezoid([precision[0], *precision], [0, *recall]))


def assert_quantiles_within(
    values: ArrayLike, estimates: Mapping[float, float], rank_error: float
) -> None:
    """Assert that each estimate occurs in ``values`` within the allowed error of its target rank."""
    sorted_values = np.sort(values)
    for probability, estimate in estimates.items():
        ranks = np.flatnonzero(sorted_values == estimate) + 1
        assert (
            np.abs(ranks - probability * len(sorted_values)).min()
            <= rank_error * len(sorted_values) + 1
        )
