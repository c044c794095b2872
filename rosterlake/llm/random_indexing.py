"""Random indexing word vectors, pooled into one feature vector per text.

Every word has a sparse random index vector. Its word vector is the sum of the index vectors of its
context words across the corpus, so words in similar contexts get similar vectors. Words are
hashed into a fixed-size table. See Sahlgren, "An introduction to random indexing" (2005).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlake.llm.documents import BATCH_BYTES, select_keyed_texts, iter_text_batches
from rosterlake.llm.exchange import VECTOR_SCHEMA, sum_vectors, vector_to_rows
from rosterlake.llm.text import WORDS_AND_PUNCTUATION, TextBatch

TABLE_ROWS = 1 << 15
DIMENSIONS = 64
CONTEXT_WORDS = 2
# Bit offsets into a word's hash. Each yields one sign and dimension of the word's index vector.
INDEX_SHIFTS = (24, 40)
POOLED_SIZE = 2 * DIMENSIONS + 1
WORDS_PER_GATHER = 2048


def build_word_vectors(documents: DataFrame) -> np.ndarray:
    """Build L2-normalized word vectors, mean-centred so their common component does not dominate.

    Punctuation runs count as words and case is preserved, as both help distinguish junk from prose.
    """

    def sum_partition_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros(TABLE_ROWS * DIMENSIONS, np.int32)
        for batch in iter_text_batches(batches, BATCH_BYTES):
            _add_contexts(table, batch["text"])
        if table.any():
            yield vector_to_rows(table)

    partial_sums = (
        select_keyed_texts(documents)
        .select("text")
        .mapInArrow(sum_partition_contexts, VECTOR_SCHEMA)
    )
    vectors = _l2_normalize(
        sum_vectors(partial_sums, TABLE_ROWS * DIMENSIONS).reshape(
            TABLE_ROWS, DIMENSIONS
        )
    )
    is_nonzero = vectors.any(axis=1, keepdims=True)
    return _l2_normalize(
        is_nonzero * (vectors - vectors.sum(axis=0) / max(int(is_nonzero.sum()), 1))
    )


def pool_word_vectors(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's word vector mean, standard deviation and mean adjacent-word similarity.

    Texts with no words get a zero vector.
    """
    words = TextBatch(column).runs(WORDS_AND_PUNCTUATION)
    row_indices = words.hashes() & (TABLE_ROWS - 1)
    offsets = words.bounds.tolist()
    sums, square_sums = np.zeros((2, len(column), DIMENSIONS))
    similarity_sums = np.zeros((len(column), 1))
    ones = np.ones(WORDS_PER_GATHER, np.float32)
    for text_idx, end in enumerate(offsets[1:]):
        for start in range(offsets[text_idx], end, WORDS_PER_GATHER):
            chunk_with_next = vectors.take(
                row_indices[start : min(start + WORDS_PER_GATHER + 1, end)], axis=0
            )
            chunk = chunk_with_next[:WORDS_PER_GATHER]
            similarity_sums[text_idx] += np.vdot(
                chunk_with_next[:-1], chunk_with_next[1:]
            )
            sums[text_idx] += ones[: len(chunk)] @ chunk
            square_sums[text_idx] += ones[: len(chunk)] @ (chunk * chunk)
    n_words = np.maximum(words.counts, 1)[:, None]
    mean = sums / n_words
    std = np.sqrt(np.maximum(square_sums / n_words - mean * mean, 0))
    return np.hstack([mean, std, similarity_sums / n_words], dtype=np.float32)


def _add_contexts(table: np.ndarray, column: pa.Array) -> None:
    words = TextBatch(column).runs(WORDS_AND_PUNCTUATION)
    hashes = words.hashes()
    text_indices = words.owners()
    row_offsets = (hashes & (TABLE_ROWS - 1)) * DIMENSIONS
    for shift in INDEX_SHIFTS:
        sign = (((hashes >> shift) & 1) * 2 - 1).astype(table.dtype)
        dimension = (hashes >> (shift + 1)) & (DIMENSIONS - 1)
        for distance in range(1, CONTEXT_WORDS + 1):
            left = slice(-distance)
            right = slice(distance, None)
            in_same_text = text_indices[left] == text_indices[right]
            np.add.at(
                table, row_offsets[left] + dimension[right], sign[right] * in_same_text
            )
            np.add.at(
                table, row_offsets[right] + dimension[left], sign[left] * in_same_text
            )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
