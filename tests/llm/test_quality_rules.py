"""Tests for rule statistics against a Python reference and anomaly detection on unlabeled rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from rosterlake.llm import quality_rules
from rosterlake.llm.isolation_forest import IsolationForest
from tests.comparison import assert_rows_equal, physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_low_quality_text,
    labels,
    make_edge_case_rows,
    generate_prose,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


@pytest.fixture(scope="module")
def rows():
    """Return (doc_id, text) rows in which every tenth text is low quality."""
    rng = random.Random(8)
    return [
        (
            n,
            (
                generate_prose(rng, rng.randint(8, 30))
                if n % 10
                else generate_low_quality_text(rng)
            ),
        )
        for n in range(900)
    ]


def test_statistics_and_base_rules(spark):
    rng = random.Random(9)
    fragments = ["a ", "A ", "é\n", "b\r\n", "\n", "<#> ", "\u00a0", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    distinct_words = [f"w{i}" for i in range(75)]
    boundary_cases = [(distinct_words * 2)[:n_words] for n_words in (49, 50, 100, 101)]
    rows = [
        *enumerate([*texts, *map(" ".join, boundary_cases)]),
        *make_edge_case_rows(),
    ]
    actual_df = quality_rules.evaluate_quality(
        documents(spark, rows), labels(spark, "quality", [])
    )
    assert_rows_equal(
        actual_df.drop("kept", "anomaly"),
        [
            (n, *brute_force(text or ""), quality_rules.DEFAULT_THRESHOLD)
            for n, text in rows
        ],
    )
    assert actual_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_drops_unlabeled_low_quality_text_and_keeps_prose(spark, rows):
    labels_df = labels(spark, "quality", [(n, int(n % 10 > 0)) for n in range(300)])
    predictions = quality_rules.evaluate_quality(
        documents(spark, rows), labels_df
    ).collect()
    assert sum(not row.kept and not row.base_failed for row in predictions) > 80
    assert sum(row.kept != (row.doc_id % 10 > 0) for row in predictions) <= 3

    filtered_df = quality_rules.drop_low_quality(documents(spark, rows), labels_df)
    assert "Exchange" not in physical_plan(filtered_df)
    assert_rows_equal(
        filtered_df,
        [(*rows[row.doc_id], *CONFLICTING_COLUMNS) for row in predictions if row.kept],
    )


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(200, 3)), [[9, 0, 0]]])
    scores = IsolationForest(points).anomaly(points)
    assert scores.argmax() == 200
    assert np.median(scores) < 0.5
    assert IsolationForest(np.ones((99, 3))).anomaly(points[:1]) == pytest.approx(0.5)


def test_calibrated_threshold_is_midway_between_classes():
    bad_hist, good_hist = (
        np.bincount(bins, minlength=1001) for bins in ([100, 800, 900], [300, 399] * 2)
    )
    assert quality_rules.calibrate_threshold(bad_hist, good_hist) == 0.6
