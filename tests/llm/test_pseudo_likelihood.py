"""Tests for the masked language model's probabilities, gradients and scoring."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from rosterlake.llm import pseudo_likelihood
from rosterlake.llm.learning import named_views
from rosterlake.llm.lexicon import PAD_ID, FIRST_RARE_ID
from rosterlake.llm.window_network import (
    N_IDS,
    CONTEXT_RADIUS,
    SHAPES,
    WINDOW_SIZE,
    WindowNetwork,
)
from tests.llm.corpus import SYLLABLES, WORDS, documents, make_edge_case_rows


@pytest.fixture
def network() -> WindowNetwork:
    rng = np.random.default_rng(4)
    net = WindowNetwork(rng.integers(0, 50, N_IDS))
    net.parameters[:] = rng.normal(0, 0.3, len(net.parameters))
    return net


def generate_phrases(rng, n_pairs):
    """Sample fixed word pairs, so half the words are predictable only from their right context."""
    return [
        word
        for i in rng.choices(range(0, 60, 2), k=n_pairs)
        for word in WORDS[i : i + 2]
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows = [(n, " ".join(generate_phrases(rng, 100))) for n in range(600)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pseudo_likelihood, "WINDOWS_PER_SHARD", 2000)
        return pseudo_likelihood.fit_masked_model(
            documents(spark, rows + make_edge_case_rows()[:-2])
        )


def test_token_probabilities_sum_to_one(network):
    windows = np.tile(np.arange(WINDOW_SIZE), (N_IDS, 1))
    windows[:, CONTEXT_RADIUS] = np.arange(N_IDS)[::-1]
    assert np.exp(network.log_probabilities(windows)).sum() == pytest.approx(
        1, abs=1e-4
    )


@pytest.mark.parametrize("layer", SHAPES)
def test_gradient_matches_finite_difference(network, layer):
    windows = np.random.default_rng(5).integers(0, 200, (50, WINDOW_SIZE))
    gradient = named_views(network.gradient(windows), SHAPES)[layer]
    weights = named_views(network.parameters, SHAPES)[layer]
    grad_norm = np.linalg.norm(gradient)
    losses = []
    for step in (0.01, -0.02):
        weights += step * gradient / grad_norm
        losses.append(-network.log_probabilities(windows).mean())
    assert (losses[0] - losses[1]) / 0.02 == pytest.approx(grad_norm, rel=0.01)


def test_predicts_unseen_text_from_bidirectional_context(spark, model):
    rng = random.Random(13)
    fluent = generate_phrases(rng, 200)
    gibberish = ["".join(rng.choices("qxzwy", k=6)) for _ in fluent]
    texts = map(" ".join, [fluent, rng.sample(fluent, len(fluent)), gibberish])
    perplexities = [
        row.perplexity
        for row in model.score(documents(spark, enumerate(texts))).collect()
    ]
    best_unidirectional_perplexity = math.sqrt(30)
    assert perplexities[0] < best_unidirectional_perplexity / 2
    assert 30 < perplexities[1] < perplexities[2]


def test_scores_edge_case_rows(spark, model):
    actual = model.score(documents(spark, make_edge_case_rows())).collect()
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert {row[1:] for row in actual[:4]} == {(0, 0.0, None)}
    assert all(-math.inf < row.log_likelihood < 0 for row in actual[4:])
    assert all(1 < row.perplexity < math.inf for row in actual[4:])
    assert actual[5].log_likelihood == pytest.approx(actual[7].log_likelihood)
    assert actual[-1].n_tokens == len(
        make_edge_case_rows()[-1][1].replace(".", " .").split()
    )


def brute_force(model, counts: Counter, text: str) -> float:
    """Compute a reference score token by token from the network and corpus token counts."""
    ranked = sorted(counts, key=lambda token: (-counts[token], token))
    vocab = {token: token_id for token_id, token in enumerate(ranked[:FIRST_RARE_ID])}
    tokens, score = text.encode().split(), 0.0
    ids = (
        [PAD_ID] * CONTEXT_RADIUS
        + [vocab.get(t, FIRST_RARE_ID + t[0]) for t in tokens]
        + [PAD_ID] * CONTEXT_RADIUS
    )
    for i, token in enumerate(tokens):
        score += model.network.log_probabilities(np.array([ids[i : i + WINDOW_SIZE]]))[
            0
        ]
        if token not in vocab:
            bucket_counts = [
                counts[t] for t in ranked[FIRST_RARE_ID:] if t[0] == token[0]
            ] or [1]
            bigrams = zip(token, token[1:] + b"\n", strict=True)
            spelling_prob = math.exp(
                sum(model.lexicon.spelling[bigram] for bigram in bigrams)
            )
            score += math.log(
                (max(counts[token] - 1, 0) + len(bucket_counts) * spelling_prob)
                / sum(bucket_counts)
            )
    return score


@pytest.mark.parametrize("shipped_tokens, large", [(100, True), (100_000, False)])
def test_scores_use_all_recurring_tokens_regardless_of_broadcast_limit(
    spark, request, shipped_tokens, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(14)
    vocabulary = [word + suffix for word in WORDS for suffix in SYLLABLES[:2]]
    rows = [(n, " ".join(rng.choices(vocabulary, k=200))) for n in range(120)]
    model = pseudo_likelihood.fit_masked_model(
        documents(spark, rows), 15, 1, shipped_tokens
    )
    counts = Counter(token for _, text in rows for token in text.encode().split())
    assert (
        model.gains.count()
        == sum(n > 1 for n in counts.values()) - FIRST_RARE_ID
        > 1000
    )

    eval_rows = [
        *rows[:3],
        rows[0],
        (None, f"{rows[5][1]} {rows[5][1]}"),
        (-1, "unseen unseen"),
    ]
    expected = {doc_id: brute_force(model, counts, text) for doc_id, text in eval_rows}
    actual = model.score(documents(spark, eval_rows)).collect()
    assert len(actual) == len(eval_rows)
    for row in actual:
        assert row.log_likelihood == pytest.approx(expected[row.doc_id], rel=1e-5)
