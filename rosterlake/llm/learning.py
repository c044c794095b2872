"""Shared training utilities: named views of a flat parameter vector and the Adam optimizer."""

from __future__ import annotations

import math

import numpy as np

# Standard Adam decay rates (beta1, beta2) for the first and second moment estimates.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def parameter_count(shapes: dict[str, tuple[int, ...]]) -> int:
    return sum(map(math.prod, shapes.values()))


def named_views(
    vector: np.ndarray, shapes: dict[str, tuple[int, ...]]
) -> dict[str, np.ndarray]:
    """Split ``vector`` into named views of the given shapes that share its memory."""
    views, offset = {}, 0
    for name, shape in shapes.items():
        views[name] = vector[offset : offset + math.prod(shape)].reshape(shape)
        offset += math.prod(shape)
    return views


class AdamOptimizer:
    """Adam optimizer that updates a flat parameter vector in place."""

    def __init__(self, parameters: np.ndarray) -> None:
        self.parameters = parameters
        self.mean = np.zeros_like(parameters)
        self.square = np.zeros_like(parameters)
        self.n_steps = 0

    def step(self, gradient: np.ndarray, lr: float) -> None:
        self.n_steps += 1
        self.mean += (1 - MEAN_DECAY) * (gradient - self.mean)
        self.square += (1 - SQUARE_DECAY) * (gradient * gradient - self.square)
        lr *= math.sqrt(1 - SQUARE_DECAY**self.n_steps) / (1 - MEAN_DECAY**self.n_steps)
        self.parameters -= lr * self.mean / (np.sqrt(self.square) + 1e-8)
