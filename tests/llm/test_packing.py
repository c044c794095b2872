"""Tests that sequence packing keeps every token exactly once and is near-optimal."""

from __future__ import annotations

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm.linear_grouping import plan_packing, group_lengths
from rosterlake.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    build_packing_manifest,
    place_pieces,
)
from rosterlake.llm.tokenizer import Vocabulary
from rosterlake.operators.reshape import create_local_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose
from tests.llm.test_token_counts import generate_edge_case_texts


def n_sequences(plan):
    return max((entry.first_sequence + entry.n_sequences for entry in plan), default=0)


def best_fit_decreasing(lengths, capacity):
    remaining = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(remaining, length)
        bisect.insort(
            remaining,
            (remaining.pop(idx) if idx < len(remaining) else capacity) - length,
        )
    return len(remaining)


def assert_contiguous(placements, capacity):
    """Assert that (sequence, offset, length) placements are contiguous and within capacity."""
    used = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == used[sequence]
        used[sequence] += length
    assert max(used.values(), default=0) <= capacity
    assert sorted(used) == list(range(len(used)))


def expected_pieces(rows, capacity):
    tokenizer = Vocabulary().tokenizer()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=80), st.integers(1, 12), st.integers(1, 4))
def test_plan_places_each_piece_exactly_once(lengths, n_groups, copies):
    histogram = copies * np.bincount(np.array(lengths, int), minlength=41)
    placements = [
        (first + sequence, offset + slot * length, length)
        for length, first, count, per_sequence, offset in plan_packing(
            histogram, n_groups, 0.125
        )
        for sequence in range(count)
        for slot in range(per_sequence)
    ]
    assert sorted(placement[2] for placement in placements) == sorted(lengths * copies)
    assert_contiguous(placements, 40)


def test_length_groups_are_equal_sized_and_rounded_up():
    sizes, demand = group_lengths(np.bincount([3, 4, 5, 6, 9, 9, 9, 9]), 4)
    assert (sizes.tolist(), demand.tolist()) == ([4, 6, 9], [2, 2, 4])


def test_plan_beats_best_fit_decreasing_on_adversarial_input():
    lengths = [510] * 600 + [270] * 600 + [260] * 600 + [230] * 1200
    plan = plan_packing(np.bincount(lengths, minlength=1001), 60, 0.125)
    assert (n_sequences(plan), best_fit_decreasing(lengths, 1000)) == (900, 1100)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(2).lognormal(6.5, 1, 200_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049) * 100_003
    plan = plan_packing(histogram, 64, 0.125)
    assert len(plan) < 50_000
    assert n_sequences(plan) < 1.002 * (histogram @ np.arange(2049)) / 2048


def test_packed_sequences_round_trip_all_documents(spark):
    rng = random.Random(7)
    texts = [
        *generate_edge_case_texts(300),
        *(generate_prose(rng, rng.randrange(20)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), *[(None, texts[-1])] * 200, *make_edge_case_rows()]
    placed_df = place_pieces(
        tokenize_and_split(documents(spark, rows), capacity=128), 128
    )
    actual, placements = [], []
    for sequence in assemble_sequences(placed_df).collect():
        assert len(sequence.ids) == 4 * sequence.n_tokens
        for offset, *piece, length in sequence.pieces:
            actual.append(
                (
                    *piece,
                    length,
                    bytes(sequence.ids[4 * offset : 4 * (offset + length)]),
                )
            )
            placements.append((sequence.sequence_id, offset, length))
    assert sorted(actual, key=repr) == sorted(expected_pieces(rows, 128), key=repr)
    assert_contiguous(placements, 128)


def test_splits_only_documents_exceeding_sequence_capacity(spark):
    rows = [(n, " a" * n) for n in (0, 2046, 2047, 2048, 4095)]
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 2048)
    ]
    assert [piece[3] for piece in expected] == [1, 2047, 2048, 1, 2048, 2048, 2048]
    assert_rows_equal(
        build_packing_manifest(documents(spark, rows)).drop("sequence_id", "offset"),
        expected,
    )


def test_batch_of_null_and_empty_texts_yields_eos_tokens(spark):
    rows = [(1, None), (2, "")]
    assert_rows_equal(
        tokenize_and_split(documents(spark, rows)), expected_pieces(rows, 2048)
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = create_local_dataframe(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(pieces_df, 8)
