"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from rosterlake.llm import adaptive_prefix, jaccard, queries, shingles, tiles
from rosterlake.llm.arrays import lengths_to_offsets
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ascii_words,
    documents,
    make_edge_case_rows,
    run_reference_sql,
    words,
)

OUTPUT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force(rows, shingle_size, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        tokens = ascii_words(text)
        starts = range(max(len(tokens) - shingle_size + 1, 1))
        shingle_sets.append(
            {tuple(tokens[pos : pos + shingle_size]) for pos in starts if tokens}
        )
    components, n_links = list(range(len(rows))), [0] * len(rows)
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            components = [
                components[i] if c == components[j] else c for c in components
            ]
    min_ids = {}
    for (doc_id, _), component in zip(rows, components, strict=True):
        if doc_id is not None:
            min_ids[component] = min(doc_id, min_ids.get(component, doc_id))
    ids = (doc_id for doc_id, _ in rows)
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            map(min_ids.get, components),
            n_links,
            strict=True,
        )
    )


def generate_near_duplicates(rng):
    """Generate clusters of texts by editing earlier ones; many texts share a common footer."""
    footer, texts = words(rng, 25), []
    for length, n_copies in [(2, 4), (5, 8), (12, 15), (40, 30), (90, 80), (200, 20)]:
        cluster = [words(rng, length)]
        for _ in range(n_copies):
            variant = list(rng.choice(cluster))
            pos = rng.randint(0, len(variant))
            variant[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
            cluster.append(variant)
        texts += [
            " ".join(variant + footer * (rng.random() < 0.6)) for variant in cluster
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size, percent", [(4, 85), (2, 50)])
def test_groups_and_link_counts_are_exact_over_many_tiles(
    spark, monkeypatch, size, percent
):
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 20_000)
    monkeypatch.setattr(shingles, "MAX_COMMON_SHINGLES", 30)
    rows = generate_near_duplicates(random.Random(percent)) + make_edge_case_rows()
    groups_df = jaccard.find_near_duplicate_groups(
        documents(spark, rows), size, percent / 100, block_weight=50_000
    )
    assert_rows_equal(
        groups_df.select(*OUTPUT_COLUMNS), brute_force(rows, size, percent)
    )


def test_groups_are_exact_when_skipping_already_connected_pairs(spark):
    rows = generate_near_duplicates(random.Random(1))
    groups_df = jaccard.find_near_duplicate_groups(
        documents(spark, rows), count_links=False, block_weight=16_000
    )
    expected = [(*row, n_links > 0) for *row, n_links in brute_force(rows, 5, 80)]
    assert_rows_equal(groups_df.select(*OUTPUT_COLUMNS[:3], "has_links"), expected)


def test_large_near_duplicate_cluster_is_not_replicated_to_every_block(
    spark, monkeypatch
):
    original = words(random.Random(2), 200)
    join_input_counts = []
    variants = (
        [*original[: n % 200], str(n), *original[n % 200 :]] for n in range(2000)
    )
    rows = list(enumerate(map(" ".join, variants)))

    def count_and_join(sets_df, *args, **kwargs):
        join_input_counts.append(sets_df.count())
        return original_join_tiles(sets_df, *args, **kwargs)

    original_join_tiles = tiles._join_tiles
    monkeypatch.setattr(tiles, "_join_tiles", count_and_join)
    groups_df = jaccard.find_near_duplicate_groups(
        documents(spark, rows), count_links=False, block_weight=55_000
    )
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, len(rows))])
    assert sum(join_input_counts) < 6 * len(rows)


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark, as_if_large):
    tokens = [f"w{number}" for number in range(14)]
    at_threshold = " ".join(tokens[:-2])
    below_threshold = " ".join(tokens[3:])
    retained = [
        (1, at_threshold),
        (3, below_threshold),
        (4, None),
        (4, None),
        (None, "alone"),
        (6, "a"),
    ]
    duplicates = [
        (1, at_threshold),
        (2, "\n".join(tokens).upper()),
        (None, at_threshold),
        (None, "alone"),
        (7, " A "),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, duplicates + retained)
    )
    assert_rows_equal(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in retained]
    )


def test_prefixes_are_extended_only_to_reduce_verification_cost(monkeypatch):
    rng = np.random.default_rng(1)
    overlapping_sets = [
        np.sort(rng.choice(600, 200, replace=False)) for _ in range(400)
    ]
    sets = [
        *overlapping_sets,
        np.arange(1000, 1020),
        np.arange(1000, 1020),
        overlapping_sets[7],
    ]
    elements = np.concatenate(sets)
    sizes = np.array([len(members) for members in sets])
    index = adaptive_prefix.PrefixIndex(
        elements, lengths_to_offsets(sizes), sizes, Fraction(4, 5)
    )

    assert index.candidates(401, 401)[1] == 1
    candidates, required_overlap = index.candidates(402, 402)
    assert required_overlap > 8
    assert index.verified(402, candidates).tolist() == [7]
    monkeypatch.setattr(adaptive_prefix, "PROBE_COST", np.inf)
    assert len(index.candidates(402, 402)[0]) > 5 * len(candidates)


def test_query_matches_reference_sql(spark, sample_export):
    data_dir = sample_export("0.01")
    expected = run_reference_sql("near_duplicate_groups", data_dir)
    assert_rows_equal(queries.near_duplicate_groups(spark, data_dir), expected)
