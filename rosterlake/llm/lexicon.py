"""Open vocabulary for the masked language model, built from corpus-wide token counts.

Frequent tokens get their own network ids, and *rare* tokens share one id per first byte. If ``k``
distinct tokens with ``total`` occurrences share an id, a token that occurs ``n`` times has the
conditional probability ``(max(n - 1, 0) + k * spelling) / total``: each count is discounted by one
and the freed mass goes to a byte-bigram spelling model. Gibberish is therefore penalized per byte,
even in the training corpus, while any repeated word is in the vocabulary. This part of the model
is a table that grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rosterlake.llm.arrays import HashLookup
from rosterlake.llm.documents import (
    BATCH_BYTES,
    Columns,
    map_text_batches,
    split_batch,
    iter_text_batches,
)
from rosterlake.llm.exchange import (
    VECTOR_SCHEMA,
    take_lowest_ranked,
    sum_vectors,
    vector_to_rows,
)
from rosterlake.llm.text import WORDS_AND_PUNCTUATION, Segments, TextBatch
from rosterlake.llm.window_network import N_IDS

# Id layout: frequent tokens, then rare tokens by first byte, then padding for text boundaries.
PAD_ID = N_IDS - 1
FIRST_RARE_ID = PAD_ID - 256
# End-of-token marker in the spelling model.
END_OF_TOKEN_BYTE = ord("\n")
COUNTING_BATCH_BYTES = 32 << 20
# Gains are quantized to positive multiples of this step so their sum is order-independent.
GAIN_STEP = 2.0**-20


@dataclass(frozen=True)
class Lexicon:
    """Token-to-id mapping with a spelling model for rare tokens.

    ``frequent`` maps frequent tokens to ids, and ``frequencies`` holds the count of every id.
    ``n_sharing`` counts the distinct rare tokens per first byte, and ``spelling[a, b]`` is the
    log-probability of byte b following byte a.
    """

    frequent: HashLookup
    frequencies: np.ndarray
    n_sharing: np.ndarray
    spelling: np.ndarray

    def ids(self, tokens: Segments, hashes: np.ndarray) -> np.ndarray:
        frequent_ids = self.frequent.get(hashes, -1)
        return np.where(
            frequent_ids >= 0, frequent_ids, FIRST_RARE_ID + _first_bytes(tokens)
        ).astype(np.uint16)

    def scores_if_new(self, tokens: Segments) -> np.ndarray:
        """Return each rare token's log-probability given its id, assuming a count of at most 1."""
        data, last = tokens.texts.bytes, tokens.ends - 1
        prefix_sums = np.append(0, np.cumsum(self.spelling.take(_byte_pairs(data))))
        log_probs = (
            prefix_sums[last]
            - prefix_sums[tokens.starts]
            + self.spelling[data[last], END_OF_TOKEN_BYTE]
        )
        log_backoff_weights = np.log(np.maximum(self.n_sharing, 1) / self._totals())
        return log_backoff_weights[_first_bytes(tokens)] + log_probs

    def gains(self, counts_df: DataFrame) -> DataFrame:
        """Compute each repeated rare token's log-probability gain over scoring it as unseen.

        Returns the ``token`` hash, its count ``n`` (greater than 1) and its ``gain``.
        """

        def compute_gains(batch: pa.RecordBatch) -> Columns:
            tokens = TextBatch(batch["text"]).runs(WORDS_AND_PUNCTUATION)
            n = batch["n"].to_numpy()
            discounted_log_probs = np.log(
                (n - 1) / self._totals()[_first_bytes(tokens)]
            )
            steps = np.ceil(
                np.logaddexp(0, discounted_log_probs - self.scores_if_new(tokens))
                / GAIN_STEP
            )
            hashes = tokens.hashes()
            is_rare = self.ids(tokens, hashes) >= FIRST_RARE_ID
            return {
                "token": hashes[is_rare],
                "n": n[is_rare],
                "gain": steps[is_rare] * GAIN_STEP,
            }

        return map_text_batches(
            counts_df.filter("n > 1"), compute_gains, "token long, n long, gain double"
        )

    def _totals(self) -> np.ndarray:
        return np.maximum(self.frequencies[FIRST_RARE_ID:PAD_ID], 1)


def count_tokens(texts_df: DataFrame) -> DataFrame:
    """Return one row per distinct token, with its bytes as ``text`` and its count as ``n``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, COUNTING_BATCH_BYTES):
            chunks = split_batch(batch)
            tokens = [
                TextBatch(chunk["text"]).runs(WORDS_AND_PUNCTUATION).values()
                for chunk in chunks
            ]
            yield pa.record_batch(
                pa.chunked_array(tokens).value_counts().flatten(), ["text", "n"]
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "text binary, n long"
    )
    return partial_counts_df.groupBy("text").agg(F.sum("n").alias("n"))


def fit_lexicon(counts_df: DataFrame) -> Lexicon:
    """Fit a lexicon on the output of ``count_tokens``."""

    def aggregate_byte_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bigram_counts = np.zeros(256 * 256)
        totals = np.zeros(256)
        n_distinct = np.zeros(256)
        for batch in iter_text_batches(batches, BATCH_BYTES):
            tokens = TextBatch(batch["text"]).runs(WORDS_AND_PUNCTUATION)
            is_rare = id_lookup.get(tokens.hashes(), -1) < 0
            first_bytes = _first_bytes(tokens)[is_rare]
            bigram_counts += np.bincount(
                _byte_pairs(tokens.texts.bytes), minlength=len(bigram_counts)
            )
            totals += np.bincount(first_bytes, batch["n"].to_numpy()[is_rare], 256)
            n_distinct += np.bincount(first_bytes, minlength=256)
        yield vector_to_rows(np.concatenate([totals, n_distinct, bigram_counts]))

    top_tokens = take_lowest_ranked(
        counts_df, FIRST_RARE_ID, -col("n"), "text"
    ).toArrow()
    hashes = (
        TextBatch(top_tokens["text"].combine_chunks())
        .runs(WORDS_AND_PUNCTUATION)
        .hashes()
    )
    id_lookup = HashLookup(hashes, np.arange(len(hashes)))
    byte_stats = sum_vectors(
        counts_df.mapInArrow(aggregate_byte_stats, VECTOR_SCHEMA), 258 * 256
    )
    totals, n_distinct, bigram_counts = np.split(
        byte_stats.astype(np.float64), [256, 512]
    )
    frequencies = np.zeros(N_IDS)
    frequencies[: len(hashes)], frequencies[FIRST_RARE_ID:PAD_ID] = (
        top_tokens["n"].to_numpy(),
        totals,
    )
    bigram_counts = bigram_counts.reshape(256, 256) + 0.1
    bigram_log_probs = np.log(bigram_counts / bigram_counts.sum(axis=1, keepdims=True))
    return Lexicon(id_lookup, frequencies, n_distinct, bigram_log_probs)


def _first_bytes(tokens: Segments) -> np.ndarray:
    return tokens.texts.bytes[tokens.starts].astype(np.int64)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return (data[:-1].astype(np.uint16) << 8) | data[1:]
