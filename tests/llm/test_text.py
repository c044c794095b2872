"""Tests for the array kernels against Python's built-in string functions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm.arrays import HashLookup, SequenceHasher, segment_sums, mix64
from rosterlake.llm.text import NON_SPACE, WORDS_AND_PUNCTUATION, TextBatch
from tests.llm.corpus import ascii_words

TEXTS = st.lists(st.none() | st.text("aaaAb é\x00\n\t\u00a0.", max_size=40), max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = TextBatch(
        pa.array(["sliced off", *texts], pa.string())[1:], lower=True
    ).runs(NON_SPACE)
    expected = [word for text in texts for word in ascii_words(text)]
    assert actual.values().cast(pa.string()).to_pylist() == expected
    assert actual.counts.tolist() == [len(ascii_words(text)) for text in texts]
    hashes = actual.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_sequence_hash_is_position_independent_and_order_sensitive():
    hasher = SequenceHasher(mix64(np.array([1, 2, 3, 1, 2, 1])))
    starts = np.arange(5)
    pair_hashes = hasher.of(starts, starts + 2).tolist()
    assert pair_hashes[0] == pair_hashes[3]
    assert len(set(pair_hashes)) == 4


def test_splits_sentences_on_punctuation_and_newlines():
    batch = TextBatch(pa.array(['A b. "C d!" e\nf 3.5 g', None, " h? "]))
    sentences = batch.sentences()
    assert sentences.values().to_pylist() == [
        b"A b.",
        b'"C d!"',
        b"e",
        b"f 3.5 g",
        b"h?",
    ]
    assert sentences.counts.tolist() == [4, 0, 1]
    assert batch.runs(WORDS_AND_PUNCTUATION).values().to_pylist()[2:7] == [
        b".",
        b'"',
        b"C",
        b"d",
        b'!"',
    ]


def test_empty_segments_sum_to_zero_and_missing_keys_return_default():
    assert segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
    lookup = HashLookup(np.array([7, -3]), np.array([1, 2]))
    assert lookup.get(np.array([-3, 7, 7 + 2**40, 0]), -1).tolist() == [2, 1, -1, -1]
