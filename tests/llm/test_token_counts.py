"""Tests that prefix token counts match encoding each prefix independently."""

from __future__ import annotations

import os
import random

import pytest

from rosterlake.llm import queries
from rosterlake.llm.token_counts import (
    prefix_token_counts,
    tokens_in_prefix,
    total_tokens,
    truncated,
)
from rosterlake.llm.tokenizer import Vocabulary
from tests.comparison import assert_rows_equal, physical_plan
from tests.llm.corpus import documents, make_edge_case_rows

# Synthetic fragments that combine to cover every kind of pre-tokenizer boundary.
FRAGMENTS = [
    *"    \n\n\t\r.,!'\u00a0\u2003\u3000\x85\x1c\x00é日🙂²",
    *"the information The x 're 'll 've 's n't 2024 ---- <|endoftext|> <| |> e\u0301".split(),
]


def generate_edge_case_texts(n_texts):
    rng = random.Random(6)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def count():
    tokenizer = Vocabulary().tokenizer()
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_independent_encoding(spark, count):
    rows = list(enumerate(generate_edge_case_texts(1500)))
    expected = [
        (*row, [count(row[1][: n + 1]) for n in range(len(row[1]))]) for row in rows
    ]
    assert any(counts != sorted(counts) for *_, counts in expected)
    assert_rows_equal(prefix_token_counts(documents(spark, rows)), expected)


def test_truncation_returns_longest_prefix_within_token_budget(spark, count):
    budgets = (0, 1, 5)
    texts = [*generate_edge_case_texts(200), " information age"]

    def find_longest_prefix(text, budget):
        return max(text[:n] for n in range(len(text) + 1) if count(text[:n]) <= budget)

    actual_df = prefix_token_counts(documents(spark, enumerate([*texts, None])))
    expected = [
        tuple(find_longest_prefix(text, budget) for budget in budgets) for text in texts
    ]
    assert_rows_equal(
        actual_df.select(*map(truncated, budgets)), [*expected, (None, None, None)]
    )


def test_counts_tokens_in_edge_case_rows(spark, count):
    actual_df = prefix_token_counts(documents(spark, make_edge_case_rows()))
    assert_rows_equal(
        actual_df.select(
            "doc_id", total_tokens(), tokens_in_prefix(0), tokens_in_prefix(1000)
        ),
        [
            (doc_id, count(text), 0, count(text and text[:1000]))
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_counts_total_tokens_without_shuffle(spark, sample_export, count):
    rows = queries.read_table(spark, sample_export("0.001"), "documents").collect()
    actual_df = queries.token_budgets(spark, sample_export("0.001"))
    assert "Exchange" not in physical_plan(actual_df)
    assert_rows_equal(
        actual_df.drop("n_chars_within_limit"),
        [
            (r.doc_id, len(r.text.encode()), count(r.text), count(r.text) > 1024)
            for r in rows
        ],
    )
