"""Fit a noisy-or model, ``P(positive) = 1 - exp(-x @ w)``, with non-negative weights.

The loss of a negative example is ``x @ w``, which is linear, so column sums are sufficient
statistics for the negatives. The loss of a positive example is ``-log(1 - exp(-x @ w))``. The total
loss is convex, and remains so with a quadratic penalty ``w @ Q @ w / 2``.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_WEIGHT = 32.0


class Feature(NamedTuple):
    """A sparse column of the feature matrix.

    ``rows`` and ``values`` are its entries in the positive examples, and ``cost`` is its sum over
    the negative ones. ``alone`` counts additional positive examples with only this feature.
    ``partners`` and ``couplings`` are the column indices and values of its row in Q.
    """

    rows: np.ndarray
    values: np.ndarray
    cost: float
    alone: float = 0.0
    partners: np.ndarray = np.zeros(0, int)
    couplings: np.ndarray = np.zeros(0)


def fit_weights(
    features: Sequence[Feature], positive_count: int, max_iter: int = 30
) -> np.ndarray:
    """Minimise the loss by coordinate descent, until convergence or ``max_iter`` passes."""
    weights = np.zeros(len(features))
    scores = np.zeros(positive_count)
    for _ in range(max_iter):
        previous_weights = weights.copy()
        for index, feature in enumerate(features):
            other_scores = np.maximum(
                scores[feature.rows] - weights[index] * feature.values, 0
            )
            weights[index] = 0.0
            penalty_gradient = feature.couplings @ weights[feature.partners]
            penalty_curvature = feature.couplings @ (feature.partners == index)
            weights[index] = _solve_weight(
                feature, other_scores, penalty_gradient, penalty_curvature
            )
            scores[feature.rows] = other_scores + weights[index] * feature.values
        if np.abs(weights - previous_weights).max() < 2e-3:
            break
    return weights


def _solve_weight(
    feature: Feature,
    other_scores: np.ndarray,
    penalty_gradient: float,
    penalty_curvature: float,
) -> float:
    """Bisect for the weight where the loss gradient is zero, holding the other weights fixed."""

    def has_negative_gradient(weight: float) -> bool:
        p_negative = np.exp(-other_scores - weight * feature.values)
        gain = feature.values @ (
            p_negative / (1 - p_negative)
        ) + feature.alone / math.expm1(weight)
        return gain > feature.cost + penalty_gradient + penalty_curvature * weight

    low, high = 1e-5, _MAX_WEIGHT
    if not has_negative_gradient(low):
        return 0.0
    while high > 1.0005 * low:
        middle = math.sqrt(low * high)
        low, high = (middle, high) if has_negative_gradient(middle) else (low, middle)
    return high
