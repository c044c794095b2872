"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and fed into a single tanh layer. The output is a two-level
hierarchical softmax, over token classes and then within the token's class, which is exactly
normalised at the cost of two small softmaxes. Both levels are initialised from token frequencies.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np

from rosterlake.llm.learning import AdamOptimizer, named_views, parameter_count

# Number of context tokens on each side of the masked token.
CONTEXT_RADIUS = 2
WINDOW_SIZE = 2 * CONTEXT_RADIUS + 1
N_CLASSES = CLASS_SIZE = 64
N_IDS = N_CLASSES * CLASS_SIZE
EMBEDDING_SIZE = 16
HIDDEN_UNITS = 32
SHAPES = {
    "embedding": (N_IDS, EMBEDDING_SIZE),
    "hidden": (2 * CONTEXT_RADIUS * EMBEDDING_SIZE, HIDDEN_UNITS),
    "class": (HIDDEN_UNITS, N_CLASSES),
    "member": (N_CLASSES, HIDDEN_UNITS, CLASS_SIZE),
}
WINDOWS_PER_STEP = 2048
# Small datasets use a smaller batch size to get at least this many optimizer steps.
MIN_STEPS = 64
WINDOWS_PER_PASS = 1024


class WindowNetwork:
    """Masked-token model over token ID arrays: one row per window, the target in the middle."""

    def __init__(self, frequencies: np.ndarray, seed: int = 0) -> None:
        counts = frequencies.reshape(N_CLASSES, CLASS_SIZE) + 0.1
        class_counts = counts.sum(axis=1)
        self.class_prior = np.log(class_counts / counts.sum()).astype(np.float32)
        self.member_prior = np.log(counts / class_counts[:, None]).astype(np.float32)
        self.parameters = np.zeros(parameter_count(SHAPES), np.float32)
        rng = np.random.default_rng(seed)
        weights = named_views(self.parameters, SHAPES)
        for name in ("embedding", "hidden"):
            weights[name][:] = rng.normal(0, 0.1, SHAPES[name])

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the log-probability of each window's target token given its context."""
        log_probs = np.empty(len(windows))
        order = np.argsort(windows[:, CONTEXT_RADIUS], kind="stable")
        for start in range(0, len(order), WINDOWS_PER_PASS):
            rows = order[start : start + WINDOWS_PER_PASS]
            log_probs[rows] = _ForwardPass(
                self, windows.take(rows, axis=0)
            ).log_probabilities()
        return log_probs

    def train(self, windows: np.ndarray, learning_rate: float, seed: int = 0) -> None:
        """Train for one epoch with Adam on shuffled mini-batches."""
        order = np.random.default_rng(seed).permutation(len(windows))
        optimizer = AdamOptimizer(self.parameters)
        batch_size = int(np.clip(len(windows) // MIN_STEPS, 1, WINDOWS_PER_STEP))
        for start in range(0, len(order), batch_size):
            optimizer.step(
                self.gradient(windows[order[start : start + batch_size]]), learning_rate
            )

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood w.r.t. ``parameters``."""
        return _ForwardPass(
            self, windows[np.argsort(windows[:, CONTEXT_RADIUS], kind="stable")]
        ).gradient()


class _ForwardPass:
    """Activations for a batch of windows, which must be sorted by target token."""

    def __init__(self, network: WindowNetwork, windows: np.ndarray) -> None:
        self.weights = weights = named_views(network.parameters, SHAPES)
        self.rows = np.arange(len(windows))
        self.token_class, self.member = np.divmod(
            windows[:, CONTEXT_RADIUS], CLASS_SIZE
        )
        self.context = np.delete(windows, CONTEXT_RADIUS, axis=1).astype(np.int64)
        self.inputs = (
            weights["embedding"].take(self.context, axis=0).reshape(len(windows), -1)
        )
        self.hidden = np.tanh(self.inputs @ weights["hidden"])
        self.class_odds = _clipped_exp(
            self.hidden @ weights["class"] + network.class_prior
        )
        logits = network.member_prior.take(self.token_class, axis=0)
        for class_id, rows in self._classes():
            logits[rows] += self.hidden[rows] @ weights["member"][class_id]
        self.member_odds = _clipped_exp(logits)

    def log_probabilities(self) -> np.ndarray:
        class_probs = self.class_odds[self.rows, self.token_class] / _totals(
            self.class_odds
        )
        member_probs = self.member_odds[self.rows, self.member] / _totals(
            self.member_odds
        )
        return np.log(class_probs) + np.log(member_probs)

    def gradient(self) -> np.ndarray:
        gradient = np.zeros(parameter_count(SHAPES), np.float32)
        grads = named_views(gradient, SHAPES)
        weights = self.weights
        grad_class_logits = self._by_logits(self.class_odds, self.token_class)
        grad_member_logits = self._by_logits(self.member_odds, self.member)
        grads["class"][:] = self.hidden.T @ grad_class_logits
        grad_hidden = grad_class_logits @ weights["class"].T
        for class_id, rows in self._classes():
            grads["member"][class_id] = self.hidden[rows].T @ grad_member_logits[rows]
            grad_hidden[rows] += (
                grad_member_logits[rows] @ weights["member"][class_id].T
            )
        grad_hidden *= 1 - self.hidden * self.hidden
        grads["hidden"][:] = self.inputs.T @ grad_hidden
        flat_indices = self.context.reshape(-1, 1) * EMBEDDING_SIZE + np.arange(
            EMBEDDING_SIZE
        )
        grad_inputs = grad_hidden @ weights["hidden"].T
        np.add.at(grads["embedding"].ravel(), flat_indices.ravel(), grad_inputs.ravel())
        return gradient

    def _by_logits(self, exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
        grad_logits = exp_logits / (len(exp_logits) * _totals(exp_logits))[:, None]
        grad_logits[self.rows, targets] -= 1 / len(exp_logits)
        return grad_logits

    def _classes(self) -> Iterator[tuple[int, slice]]:
        offsets = np.searchsorted(self.token_class, np.arange(N_CLASSES + 1)).tolist()
        for class_id, (start, end) in enumerate(itertools.pairwise(offsets)):
            if start < end:
                yield class_id, slice(start, end)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    """Exponentiate ``logits`` in place, clipping first to stay within float32 range."""
    return np.exp(logits.clip(-40, 40, out=logits), out=logits)


def _totals(exp_logits: np.ndarray) -> np.ndarray:
    return exp_logits @ np.ones(exp_logits.shape[1], exp_logits.dtype)
