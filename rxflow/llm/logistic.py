"""Logistic regression on small, bounded training matrices."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights of one logistic model per column of ``y`` (0 or 1).

    ``x`` has one row per example; the last weight row is the intercept.
    Accelerated gradient descent, with the step taken from the largest
    eigenvalue of the Gram matrix.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    n, v = len(x), np.ones(x.shape[1], x.dtype)
    for _ in range(12):
        v = x.T @ (x @ v) / n
        size = float(np.linalg.norm(v))
        v /= max(size, 1e-12)
    rate = 1.0 / (0.3 * size + l2)
    w = np.zeros((x.shape[1], y.shape[1]), x.dtype)
    ahead = w
    for k in range(steps):
        slope = x.T @ (sigmoid(x @ ahead) - y) / n + l2 * ahead
        new = ahead - rate * slope
        ahead = new + k / (k + 3.0) * (new - w)
        w = new
    return w
