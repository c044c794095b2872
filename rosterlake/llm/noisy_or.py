"""Noisy-OR multiple-instance learning: fit sentence-level logistic scores to document labels.

A sentence is toxic with probability p = sigmoid(SENTENCE_BIAS + sum of its cue weights). A document
is toxic if any of its sentences is, or through an unobserved cause (the leak term). The hazards
-log(1 - p) are additive, so the document probability is 1 - exp(-leak - sum of hazards).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rosterlake.llm.learning import AdamOptimizer, sigmoid

SENTENCE_BIAS = -4.0
N_STEPS = 300
LEARNING_RATE = 0.3
MIN_LEAK = 1e-4


class TrainingBags(NamedTuple):
    """Training documents, reduced to the sentences that contain cues."""

    cue: np.ndarray
    sentence_of_cue: np.ndarray
    document_of_sentence: np.ndarray
    label: np.ndarray


def softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


def fit_noisy_or(bags: TrainingBags, penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the cue weights and leak that maximize the log-likelihood minus ``penalties @ weights``.

    Weights are non-negative, so benign words cannot offset toxic ones. A cue that only co-occurs
    with stronger cues adds no signal, and the L1 penalty shrinks its weight to zero.
    """
    parameters = np.append(np.zeros(len(penalties)), np.log(0.1))
    weights = parameters[:-1]
    optimizer = AdamOptimizer(parameters)
    for step in range(N_STEPS):
        leak = np.exp(parameters[-1])
        logits = SENTENCE_BIAS + np.bincount(bags.sentence_of_cue, weights[bags.cue])
        hazards = leak + np.bincount(
            bags.document_of_sentence, softplus(logits), len(bags.label)
        )
        grad_hazards = np.where(
            bags.label == 1, np.exp(-hazards) / np.expm1(-hazards), 1
        )
        grad_logits = grad_hazards[bags.document_of_sentence] * sigmoid(logits)
        grad_weights = np.bincount(
            bags.cue, grad_logits[bags.sentence_of_cue], len(weights)
        )
        gradient = np.append(grad_weights + penalties, leak * grad_hazards.sum())
        optimizer.step(gradient, LEARNING_RATE * (1 - step / N_STEPS))
        np.maximum(weights, 0, out=weights)
        parameters[-1] = max(parameters[-1], np.log(MIN_LEAK))
    return weights, float(np.exp(parameters[-1]))
