"""Calibrate probabilities and select thresholds from a histogram of labelled logits."""

import numpy as np

from degreewatch.llm.convnet import sigmoid

# The standard normal quantile for a one-sided 95% confidence bound.
_Z_SCORE = 1.645
_NEWTON_STEPS = 50


def fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate the logits (Platt, 1999).

    ``counts`` holds the frequency of each (logit, label) pair. Returns the identity transform if
    either class is missing.
    """
    positives = counts[labels].sum()
    negatives = counts[~labels].sum()
    if not positives or not negatives:
        return 1.0, 0.0
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.stack([logits, np.ones(len(logits))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        fitted = sigmoid(weights @ design)
        hessian = (design * counts * fitted * (1 - fitted)) @ design.T + 1e-6 * np.eye(
            2
        )
        weights -= np.linalg.solve(hessian, design @ (counts * (fitted - targets)))
    return float(weights[0]), float(weights[1])


def find_recall_threshold(
    probabilities: np.ndarray, counts: np.ndarray, min_recall: float
) -> float:
    """Return the highest threshold that achieves ``min_recall`` with 95% confidence.

    ``counts`` holds the number of positives at each probability. If there are too few for the
    Wilson lower bound to reach ``min_recall``, the threshold accepts all positives.
    """
    order = np.argsort(-probabilities)
    total = counts.sum()
    recall = np.cumsum(counts[order]) / total
    margin = _Z_SCORE * np.sqrt(
        recall * (1 - recall) / total + (_Z_SCORE / (2 * total)) ** 2
    )
    meets_recall = (recall + _Z_SCORE**2 / (2 * total) - margin) / (
        1 + _Z_SCORE**2 / total
    ) >= min_recall
    return float(
        probabilities[order][meets_recall.argmax() if meets_recall.any() else -1]
    )
