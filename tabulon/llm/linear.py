"""Logistic regression on weighted rows with soft labels, for tables small enough for the driver."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, counts: np.ndarray, share: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights for the columns of ``x``, then the constant. Row i stands for ``counts[i]`` cases, of
    which ``share[i]`` are positive. Newton's method; the constant isn't held back by ``ridge``."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    w = np.zeros(x.shape[1])
    penalty = np.append(np.full(x.shape[1] - 1, ridge), 1e-6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (share - p)) - penalty * w
        bend = (x * (counts * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        w += step * min(1.0, 3 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return w
