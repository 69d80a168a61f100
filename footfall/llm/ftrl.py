"""Follow-the-regularised-leader updates for logistic regression on sparse features."""

from __future__ import annotations

import numpy as np


class Ftrl:
    """Per-coordinate learning rates; weights whose evidence stays under ``l1`` are exactly zero."""

    def __init__(self, size: int, rate: float = 0.1, l1: float = 1.0, l2: float = 1.0, beta: float = 1.0):
        self.rate, self.l1, self.l2, self.beta = rate, l1, l2, beta
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) > self.l1, shrunk / ((self.beta + np.sqrt(self.n[at])) / self.rate + self.l2), 0.0)

    def update(self, at: np.ndarray, gradient: float | np.ndarray) -> None:
        """Learn from one example: its features (no repeats) and the gradient of all or of each."""
        w, n = self.weights(at), self.n[at]
        grown = n + gradient * gradient
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.rate * w
        self.n[at] = grown


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
