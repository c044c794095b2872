"""Quality classifier using pooled word vectors, a two-layer network and temperature scaling.

Word vectors are built from the whole corpus without labels. Only the network is trained on a
bounded sample of labelled rows. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlake.llm.arrays import to_binary_array, from_binary_array
from rosterlake.llm.documents import Columns, select_keyed_texts, map_text_batches
from rosterlake.llm.labels import MAX_TRAINING_ROWS, sample_training_data
from rosterlake.llm.learning import AdamOptimizer, named_views, parameter_count, sigmoid
from rosterlake.llm.random_indexing import (
    POOLED_SIZE,
    pool_word_vectors,
    build_word_vectors,
)

HIDDEN_UNITS = 48
SHAPES = {
    "hidden": (POOLED_SIZE, HIDDEN_UNITS),
    "hidden_bias": (HIDDEN_UNITS,),
    "output": (HIDDEN_UNITS,),
    "output_bias": (1,),
}
N_STEPS = 2000
BATCH_SIZE = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
# Every n-th labelled row is held out from training for calibration.
CALIBRATION_STRIDE = 5
TEMPERATURE_GRID = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class QualityClassifier:
    vectors: np.ndarray
    network: FeedForwardNetwork
    temperature: float

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that it is high quality.

        Texts with no words, including nulls, are scored as a zero vector.
        """

        def score_batch(batch: pa.RecordBatch) -> Columns:
            logits = self.network.logits(pool_word_vectors(batch["text"], self.vectors))
            return {
                "doc_id": batch["doc_id"],
                "score": sigmoid(logits / self.temperature),
            }

        texts_df = select_keyed_texts(documents_df).select("doc_id", "text")
        return map_text_batches(texts_df, score_batch, "doc_id long, score double")


def fit_quality_classifier(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityClassifier:
    """Train on up to ``max_training_rows`` rows of ``labels_df`` (``doc_id``, ``quality`` 0 or 1).

    Null and conflicting labels are ignored. With no labels, every text scores 0.5.
    """
    vectors = build_word_vectors(documents_df)

    def embed_batch(batch: pa.RecordBatch) -> Columns:
        pooled = to_binary_array(
            pool_word_vectors(batch["text"], vectors), np.arange(batch.num_rows + 1)
        )
        return {
            "text_hash": batch["text_hash"],
            "label": batch["label"],
            "pooled": pooled,
        }

    sample_df = sample_training_data(
        documents_df, labels_df, "quality", max_training_rows
    )
    table = map_text_batches(
        sample_df, embed_batch, "text_hash long, label int, pooled binary"
    ).toArrow()
    table = table.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    features = from_binary_array(table["pooled"], np.float32).reshape(-1, POOLED_SIZE)
    label = table["label"].to_numpy()
    is_holdout = np.arange(1, len(label) + 1) % CALIBRATION_STRIDE == 0
    network = FeedForwardNetwork(features[~is_holdout], label[~is_holdout])
    temperature = calibrate_temperature(
        network.logits(features[is_holdout]), label[is_holdout]
    )
    return QualityClassifier(vectors, network, temperature)


def calibrate_temperature(logits: np.ndarray, label: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out rows.

    Uses Platt's target smoothing so that a small, perfectly classified holdout set does not produce
    overconfident scores.
    """
    if not len(label):
        return 1.0
    n_positive = label.sum()
    n_negative = len(label) - label.sum()
    target = np.where(
        label == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled = logits / TEMPERATURE_GRID[:, None]
    return float(
        TEMPERATURE_GRID[
            np.argmin((np.logaddexp(0, scaled) - target * scaled).sum(axis=1))
        ]
    )


class FeedForwardNetwork:
    """Binary classifier with standardized inputs and one ReLU hidden layer, fitted to ``label``."""

    def __init__(self, features: np.ndarray, label: np.ndarray, seed: int = 0) -> None:
        self.parameters = np.zeros(parameter_count(SHAPES))
        self.centre, self.scale = 0.0, 1.0
        if len(features):
            self.centre = features.mean(axis=0)
            self.scale = features.std(axis=0).mean() + 1e-3
            self._fit(
                (features - self.centre) / self.scale,
                label,
                np.random.default_rng(seed),
            )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward((features - self.centre) / self.scale)[1]

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = named_views(self.parameters, SHAPES)
        hidden = np.maximum(inputs @ weights["hidden"] + weights["hidden_bias"], 0)
        return hidden, hidden @ weights["output"] + weights["output_bias"]

    def _fit(
        self, inputs: np.ndarray, label: np.ndarray, rng: np.random.Generator
    ) -> None:
        self.parameters[:] = rng.normal(0, POOLED_SIZE**-0.5, len(self.parameters))
        weights = named_views(self.parameters, SHAPES)
        optimizer = AdamOptimizer(self.parameters)
        for step in range(N_STEPS):
            batch_indices = rng.integers(len(inputs), size=BATCH_SIZE)
            hidden, logits = self._forward(inputs[batch_indices])
            grad_logits = (sigmoid(logits) - label[batch_indices]) / BATCH_SIZE
            grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
            gradient = WEIGHT_DECAY * self.parameters
            grad_views = named_views(gradient, SHAPES)
            grad_views["hidden"] += inputs[batch_indices].T @ grad_hidden
            grad_views["hidden_bias"][:] = grad_hidden.sum(axis=0)
            grad_views["output"] += grad_logits @ hidden
            grad_views["output_bias"][:] = grad_logits.sum()
            optimizer.step(gradient, LEARNING_RATE * (1 - step / N_STEPS))
