"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np

_L2_PENALTY = 1.0
_NEWTON_STEPS = 50


def fit_ridge_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Newton's method and return the weights.

    The penalty keeps the weights finite when the classes are separable.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - targets) + _L2_PENALTY * weights
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
