"""Logistic regression on sparse features, for models that are fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    target: np.ndarray,
    n_columns: int,
    decay: float = 1e-4,
    steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Weights and bias for entries (row, column, value) and targets between 0 and 1.

    Minimises the mean logistic loss plus ``decay`` times the squared weights,
    by full-batch Adam steps. Without rows, all weights are zero.
    """
    weights, bias, n = np.zeros(n_columns + 1), 0.0, len(target)
    if not n:
        return weights[:-1], bias
    weights[-1] = np.log((target.sum() + 0.5) / (n - target.sum() + 0.5))
    rows = np.concatenate([rows, np.arange(n)])
    columns = np.concatenate([columns, np.full(n, n_columns)])
    values = np.concatenate([values, np.ones(n)]).astype(np.float64)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = sigmoid(np.bincount(rows, weights[columns] * values, n)) - target
        slope = np.bincount(columns, error[rows] * values, n_columns + 1) / n + 2 * decay * weights
        slope[-1] -= 2 * decay * weights[-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        rate = 0.1 * min(1.0, 2 * (1 - step / (steps + 1)))
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
