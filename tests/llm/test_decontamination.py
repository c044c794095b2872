"""Tests that winnowing finds the same matches as a brute-force lookup of every window."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from rosterlake.llm import decontamination, queries
from rosterlake.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from rosterlake.operators.reshape import create_local_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ascii_words,
    documents,
    make_edge_case_rows,
    run_reference_sql,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def brute_force(rows, items, window_size):
    ids_by_window = defaultdict(set)
    for item_id, text in items:
        tokens = ascii_words(text, WORD_PATTERN)
        for start in range(max(len(tokens) - window_size + 1, 1) if tokens else 0):
            ids_by_window[tuple(tokens[start : start + window_size])].add(item_id)
    for doc_id, text in rows:
        tokens = ascii_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ids_by_window)):
            for start in range(len(tokens) - length + 1):
                if item_ids := ids_by_window.get(tuple(tokens[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(tokens), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "winnowing",
    [WinnowingConfig(), WinnowingConfig(10, 2), WinnowingConfig(9, 9)],
    ids=str,
)
def test_winnowing_matches_brute_force(spark, winnowing):
    rng = random.Random(5)

    def generate_text(n_words):
        """Generate text from a tiny vocabulary, so ties, overlaps and near misses are frequent."""
        return "".join(
            rng.choice("aAé") + rng.choice([" ", "_", ", "]) for _ in range(n_words)
        )

    items = [
        (item_id, generate_text(rng.choice([8, 9, 10, 11, 14])))
        for item_id in range(12)
    ]
    items += [
        items[0],
        (3, generate_text(12)),
        (None, generate_text(10)),
        (20, None),
        (21, "..."),
        (22, "ONE"),
    ]
    items.append((23, make_edge_case_rows()[-1][1][-200:]))
    rows = [
        (doc_id, generate_text(rng.randrange(40))) for doc_id in range(300)
    ] + make_edge_case_rows()
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), winnowing
    )
    assert_rows_equal(
        result_df.drop("spans"), brute_force(rows, items, winnowing.window_words)
    )


def test_saturated_filter_and_shuffle_join_do_not_affect_results(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    tokens = [str(number) for number in range(300)]
    clean = [
        (1, " ".join(tokens[:9])),
        (2, " ".join(tokens[9:18])),
        (None, None),
        (None, None),
    ]
    contaminated = [(1, "See " + "-".join(tokens[100:110])), (None, " ".join(tokens))]
    benchmark_df = benchmark(spark, [(1, " ".join(tokens))])
    result_df = drop_contaminated(documents(spark, clean + contaminated), benchmark_df)
    assert_rows_equal(result_df, [(*row, *CONFLICTING_COLUMNS) for row in clean])


def test_empty_benchmark_yields_no_matches(spark):
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert_rows_equal(result_df, [(1, 2, 0, [], [])])


def test_query_matches_reference_sql(spark, sample_export):
    data_dir = sample_export("0.001")
    assert_rows_equal(
        queries.benchmark_overlap(spark, data_dir),
        run_reference_sql("benchmark_overlap", data_dir),
    )
