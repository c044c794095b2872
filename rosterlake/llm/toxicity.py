"""Document-level and sentence-level toxicity scoring, trained on document labels only.

Spark selects the features (*cues*): words and word prefixes that are more frequent in toxic than in
non-toxic documents. It then reduces the training documents to the sentences containing them, and
``noisy_or`` fits the feature weights. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, log, size

from rosterlake.llm.arrays import (
    HashLookup,
    to_list_array,
    lengths_to_offsets,
    hash_bytes,
    segment_sums,
    owners,
    run_start_mask,
)
from rosterlake.llm.documents import Columns, sanitize_utf8, map_text_batches
from rosterlake.llm.labels import MAX_TRAINING_ROWS, sample_training_data
from rosterlake.llm.learning import sigmoid
from rosterlake.llm.noisy_or import SENTENCE_BIAS, TrainingBags, fit_noisy_or, softplus
from rosterlake.llm.text import ALPHANUMERIC, TextBatch
from rosterlake.storage import materialize

# Prefix lengths, in bytes, used to approximate the stems of inflected words.
STEM_BYTES = range(4, 11)
MAX_FEATURES = 4096
# Minimum ratio of a feature's rate in toxic documents to its rate in non-toxic documents.
MIN_LIFT = 3
# Minimum log-likelihood ratio, in nats, for the association between a feature and the label.
MIN_EVIDENCE = 5.0
# L1 penalty for a feature at MIN_EVIDENCE. It scales inversely with the log-likelihood ratio.
PENALTY = 1.5
COUNTING_BATCH_BYTES = 2 << 20
MAX_TRAINING_OCCURRENCES = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    weights: HashLookup
    leak: float

    def score(self, documents: DataFrame, sentence_threshold: float = 0.2) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and the ``offending`` sentences for each row.

        Offending sentences score at least ``sentence_threshold``. Each has a zero-based ``number``,
        ``text`` and ``score``. Text with no features, including null, scores the leak probability.
        """

        def score_batch(batch: pa.RecordBatch) -> Columns:
            features = _Features(batch["text"])
            sentences = features.sentences
            weights = self.weights.get(features.hashes, 0)
            weight_sums = np.bincount(features.sentence, weights, len(sentences.starts))
            logits = np.where(weight_sums > 0, SENTENCE_BIAS + weight_sums, -np.inf)
            is_offending = sigmoid(logits) >= sentence_threshold
            sentence_numbers = (
                np.arange(len(logits)) - sentences.bounds[sentences.owners()]
            )
            offending = pa.StructArray.from_arrays(
                [
                    sentence_numbers[is_offending],
                    sentences.select(is_offending).values().cast(pa.string()),
                    sigmoid(logits[is_offending]),
                ],
                ["number", "text", "score"],
            )
            return {
                "doc_id": batch["doc_id"],
                "score": -np.expm1(
                    -self.leak - segment_sums(softplus(logits), sentences.bounds)
                ),
                "offending": to_list_array(
                    offending, lengths_to_offsets(is_offending)[sentences.bounds]
                ),
            }

        schema = (
            "doc_id long, score double, "
            "offending array<struct<number: long, text: string, score: double>>"
        )
        return map_text_batches(sanitize_utf8(documents), score_batch, schema)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_cues: int = MAX_FEATURES,
    max_training_cues: int = MAX_TRAINING_OCCURRENCES,
) -> ToxicityModel:
    """Fit a model on up to ``max_training_rows`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Uses the top ``max_cues`` features by log-likelihood ratio. To bound memory on very large
    documents, the sample is capped at ``max_training_cues`` feature occurrences, in whole rows.

    Null and conflicting labels are ignored. If either class is missing, no features are selected
    and every text gets the same score.
    """
    sample_df = materialize(
        sample_training_data(documents, labels, "toxic", max_training_rows)
    )
    feature_hashes, llr = _select_features(sample_df, max_cues)
    bags = _build_feature_bags(sample_df, feature_hashes, max_training_cues)
    weights, leak = fit_noisy_or(bags, PENALTY * MIN_EVIDENCE / llr)
    return ToxicityModel(
        HashLookup(feature_hashes[weights > 0], weights[weights > 0]), leak
    )


class _Features:
    """The ``hashes`` of a batch's lowercased words and stems, and each one's ``sentence`` index."""

    def __init__(self, column: pa.Array) -> None:
        self.sentences = TextBatch(column).sentences()
        words = TextBatch(
            pc.utf8_lower(self.sentences.values().cast(pa.string()))
        ).runs(ALPHANUMERIC)
        lengths = words.ends - words.starts
        sentence_idx = words.owners()
        # Invert whole-word hashes so they do not collide with a prefix of the same bytes.
        hash_arrays = [~words.hashes()]
        sentence_idx_arrays = [sentence_idx]
        for stem_length in STEM_BYTES:
            eligible_idx = np.flatnonzero(lengths >= stem_length)
            starts = words.starts[eligible_idx]
            hash_arrays.append(
                hash_bytes(words.texts.data, starts, starts + stem_length)
            )
            sentence_idx_arrays.append(sentence_idx[eligible_idx])
        self.hashes = np.concatenate(hash_arrays)
        self.sentence = np.concatenate(sentence_idx_arrays)


def _select_features(
    sample_df: DataFrame, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxicity and their log-likelihood ratios (LLR)."""

    def count_features(batch: pa.RecordBatch) -> Columns:
        features = _Features(batch["text"])
        doc_idx = features.sentences.owners()[features.sentence]
        unique_idx = np.unique(features.hashes + doc_idx, return_index=True)[1]
        hashes, codes = np.unique(features.hashes[unique_idx], return_inverse=True)
        toxic_counts = np.bincount(
            codes, batch["label"].to_numpy()[doc_idx[unique_idx]]
        )
        return {
            "feature": hashes,
            "n_toxic": toxic_counts.astype(np.int64),
            "n": np.bincount(codes),
        }

    n_all, n_toxic_all = sample_df.agg(count("*"), count_if(col("label") == 1)).first()
    n, n_toxic = col("n"), col("n_toxic")
    llr = (
        _log_likelihood(n_toxic, n)
        + _log_likelihood(n_toxic_all - n_toxic, n_all - n)
        - _log_likelihood(lit(n_toxic_all), lit(n_all))
    )
    meets_min_lift = (
        n_toxic * (n_all - n_toxic_all) >= MIN_LIFT * (n - n_toxic) * n_toxic_all
    )
    top_features = (
        map_text_batches(
            sample_df,
            count_features,
            "feature long, n_toxic long, n long",
            COUNTING_BATCH_BYTES,
        )
        .groupBy("feature")
        .agg(F.sum(n_toxic).alias("n_toxic"), F.sum(n).alias("n"))
        .filter(meets_min_lift & (llr >= MIN_EVIDENCE))
        .select("feature", llr.alias("evidence"))
        .orderBy(desc("evidence"), "feature")
        .limit(max_cues)
        .toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()


def _log_likelihood(n_toxic: Column, n: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``n`` labels at their observed toxic rate."""

    def x_log_x(x: Column) -> Column:
        return x * log(greatest(x, lit(1)))

    return x_log_x(n_toxic) + x_log_x(n - n_toxic) - x_log_x(n)


def _build_feature_bags(
    sample_df: DataFrame, feature_hashes: np.ndarray, max_occurrences: int
) -> TrainingBags:
    """Collect distinct features per sentence, keeping whole documents up to ``max_occurrences``."""
    feature_lookup = HashLookup(feature_hashes, np.arange(len(feature_hashes)))
    n_features = max(len(feature_hashes), 1)

    def extract_pairs(batch: pa.RecordBatch) -> Columns:
        features = _Features(batch["text"])
        feature_idx = feature_lookup.get(features.hashes, -1)
        pairs = np.unique(
            (features.sentence * n_features + feature_idx)[feature_idx >= 0]
        )
        offsets = np.searchsorted(pairs, features.sentences.bounds * n_features)
        key_columns = {name: batch[name] for name in ("text_hash", "label")}
        return {**key_columns, "pairs": to_list_array(pairs, offsets)}

    cumulative_window = Window.orderBy("text_hash", "label")
    table = (
        map_text_batches(
            sample_df, extract_pairs, "text_hash long, label int, pairs array<long>"
        )
        .withColumn("so_far", F.sum(size("pairs")).over(cumulative_window))
        .filter(col("so_far") <= max_occurrences)
        .toArrow()
    )
    sentence_idx, feature_idx = np.divmod(
        pc.list_flatten(table["pairs"]).to_numpy(), n_features
    )
    doc_idx = owners(
        lengths_to_offsets(pc.list_value_length(table["pairs"]).to_numpy())
    )
    is_sentence_start = run_start_mask(doc_idx, sentence_idx)
    return TrainingBags(
        feature_idx,
        np.cumsum(is_sentence_start) - 1,
        doc_idx[is_sentence_start],
        table["label"].to_numpy(),
    )
