"""Language-model scoring with masked pseudo-log-likelihood.

Each token of a text is predicted from its left and right context, and the text's score is the sum
of those conditional log probabilities. See Salazar et al., "Masked language model scoring" (2020).
The network predicts a token's id, and ``lexicon`` uses corpus-wide token counts to predict the
token among those that share that id.

Training uses every distinct text and runs in rounds of model averaging: tasks train copies of the
network on bounded shards of masked windows, and the copies are averaged. More data means more
shards and a larger lexicon, while the network size and the number of rounds stay the same.
"""

from __future__ import annotations

import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    exp,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
)

from rosterlake.llm.arrays import (
    HashLookup,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    segment_sums,
    mix64,
)
from rosterlake.llm.documents import Columns, select_keyed_texts, map_text_batches
from rosterlake.llm.exchange import (
    VECTOR_SCHEMA,
    take_lowest_ranked,
    sum_vectors,
    vector_to_rows,
)
from rosterlake.llm.lexicon import (
    PAD_ID,
    FIRST_RARE_ID,
    Lexicon,
    fit_lexicon,
    count_tokens,
)
from rosterlake.llm.text import WORDS_AND_PUNCTUATION, Segments, TextBatch
from rosterlake.llm.window_network import CONTEXT_RADIUS, WINDOW_SIZE, WindowNetwork
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.storage import materialize

WINDOWS_PER_SHARD = 500_000
LEARNING_RATE = 0.01
MAX_BROADCAST_TOKENS = 250_000
# Keeps perplexity finite for a text that is a single very long, improbable token.
MAX_EXPONENT = 700.0


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A fitted masked language model.

    ``gains`` is the output of ``Lexicon.gains``, and ``shipped`` is an in-memory lookup of its most
    frequent tokens that is sent to the scoring tasks.
    """

    lexicon: Lexicon
    network: WindowNetwork
    gains: DataFrame
    shipped: HashLookup

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` (base e) and ``perplexity`` per row.

        Tokens are runs of letters and digits, and runs of punctuation. Lower perplexity means the
        text is more similar to the training corpus. A text without tokens has a log-likelihood of 0
        and a null perplexity.
        """
        partial_scores = materialize(self._scan(documents))
        remaining_gains = (
            partial_scores.select("row", inline(arrays_zip("token", "times")))
            .join(self.gains.hint("merge"), "token")
            .groupBy("row")
            .agg(F.sum(col("gain") * col("times")).alias("gain"))
        )
        log_likelihood = col("so_far") + coalesce("gain", lit(0.0))
        scores = partial_scores.join(
            broadcast_if_small(materialize(remaining_gains)), "row", "left"
        ).select("doc_id", "n_tokens", log_likelihood.alias("log_likelihood"))
        cross_entropy = least(
            -col("log_likelihood") / col("n_tokens"), lit(MAX_EXPONENT)
        )
        return scores.withColumn(
            "perplexity", when(col("n_tokens") > 0, exp(cross_entropy))
        )

    def _scan(self, documents: DataFrame) -> DataFrame:
        """Return each row's partial score (``so_far``) and counts of rare tokens not in the lookup."""
        lexicon = self.lexicon
        network = self.network
        gain_lookup = self.shipped

        def score_batch(batch: pa.RecordBatch) -> Columns:
            tokens = TextBatch(batch["text"]).runs(WORDS_AND_PUNCTUATION)
            hashes = tokens.hashes()
            ids = lexicon.ids(tokens, hashes)
            scores = network.log_probabilities(
                _extract_context_windows(ids, tokens, slice(None))
            )
            rare_indices = np.flatnonzero(ids >= FIRST_RARE_ID)
            gains = gain_lookup.get(hashes[rare_indices], 0)
            scores[rare_indices] += (
                lexicon.scores_if_new(tokens.select(rare_indices)) + gains
            )
            unmatched_indices = rare_indices[gains == 0]
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.counts,
                "so_far": segment_sums(scores, tokens.bounds),
                **_count_tokens_per_text(
                    tokens.select(unmatched_indices), hashes[unmatched_indices]
                ),
            }

        schema = "doc_id long, n_tokens long, so_far double, token array<long>, times array<int>"
        texts = select_keyed_texts(documents).select("doc_id", "text")
        return map_text_batches(texts, score_batch, schema).withColumn(
            "row", monotonically_increasing_id()
        )


def fit_masked_model(
    documents: DataFrame,
    mask_percent: int = 15,
    n_rounds: int = 4,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> MaskedLanguageModel:
    """Count all tokens, and train on ``mask_percent`` of the tokens of every distinct text.

    Which tokens are masked depends only on the text. An empty corpus gives a uniform model.
    ``max_broadcast_tokens`` does not affect scores: it sets how many of the most frequent tokens
    are sent to the scoring tasks, which keeps hot keys out of the join for the remaining tokens.
    """
    texts = select_keyed_texts(documents).select("text_hash", "text")
    token_counts = materialize(count_tokens(texts))
    lexicon = fit_lexicon(token_counts)
    gains = materialize(lexicon.gains(token_counts))
    top_tokens = (
        take_lowest_ranked(gains, max_broadcast_tokens, -col("n"), "token")
        .drop("n")
        .toArrow()
    )
    gain_lookup = HashLookup(
        top_tokens["token"].to_numpy(), top_tokens["gain"].to_numpy()
    )

    masked_windows = materialize(_build_masked_windows(texts, lexicon, mask_percent))
    n_windows = masked_windows.agg(F.sum("n_windows")).first()[0] or 0
    shard_id = pmod(
        F.hash("text_hash"), lit(1 + n_windows // (n_rounds * WINDOWS_PER_SHARD))
    )
    network = WindowNetwork(lexicon.frequencies)
    for round_index in range(n_rounds):
        round_windows = masked_windows.filter(
            pmod("text_hash", lit(n_rounds)) == round_index
        )
        learning_rate = LEARNING_RATE * (1 - round_index / n_rounds)
        network.parameters += _compute_mean_update(
            round_windows.withColumn("shard", shard_id), network, learning_rate
        )
    return MaskedLanguageModel(lexicon, network, gains, gain_lookup)


def _count_tokens_per_text(tokens: Segments, hashes: np.ndarray) -> Columns:
    """Return each text's distinct token hashes (``token``) and their counts (``times``)."""
    occurrences = np.zeros(len(hashes), np.int32)
    _, first_indices, counts = np.unique(
        hashes + tokens.owners(), return_index=True, return_counts=True
    )
    occurrences[first_indices] = counts
    is_first = occurrences > 0
    offsets = lengths_to_offsets(is_first)[tokens.bounds]
    return {
        "token": to_list_array(hashes[is_first], offsets),
        "times": to_list_array(occurrences[is_first], offsets),
    }


def _extract_context_windows(
    ids: np.ndarray, tokens: Segments, selection: np.ndarray | slice
) -> np.ndarray:
    """Return the ids around each selected token, padded with ``PAD_ID`` at text boundaries."""
    starts = np.arange(len(ids)) + CONTEXT_RADIUS * tokens.owners()
    padded = np.full(
        len(ids) + CONTEXT_RADIUS * len(tokens.counts) + WINDOW_SIZE, PAD_ID, ids.dtype
    )
    padded[starts + CONTEXT_RADIUS] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW_SIZE)[
        starts[selection]
    ]


def _build_masked_windows(
    texts: DataFrame, lexicon: Lexicon, mask_percent: int
) -> DataFrame:
    """Return one row per distinct text, with the context ``windows`` around its masked tokens."""

    def mask_batch(batch: pa.RecordBatch) -> Columns:
        tokens = TextBatch(batch["text"]).runs(WORDS_AND_PUNCTUATION)
        seeds = np.repeat(
            batch["text_hash"].to_numpy() - tokens.bounds[:-1], tokens.counts
        )
        is_masked = mix64(seeds + np.arange(len(seeds))) % 100 < mask_percent
        n_windows = segment_sums(is_masked, tokens.bounds)
        ids = lexicon.ids(tokens, tokens.hashes())
        windows = to_binary_array(
            _extract_context_windows(ids, tokens, is_masked),
            lengths_to_offsets(n_windows),
        )
        return {
            "text_hash": batch["text_hash"],
            "n_windows": n_windows,
            "windows": windows,
        }

    return map_text_batches(
        texts, mask_batch, "text_hash long, n_windows long, windows binary"
    ).distinct()


def _compute_mean_update(
    masked_windows: DataFrame, network: WindowNetwork, learning_rate: float
) -> np.ndarray:
    """Train one epoch per ``shard`` and return the mean parameter update, weighted by shard size."""

    def train_shard(shard: pa.Table) -> pa.Table:
        windows = from_binary_array(
            shard.sort_by("text_hash")["windows"], np.uint16
        ).reshape(-1, WINDOW_SIZE)
        local_network = copy.deepcopy(network)
        local_network.train(windows, learning_rate)
        weighted_update = len(windows) * np.append(
            local_network.parameters - network.parameters, 1
        )
        return pa.Table.from_batches([vector_to_rows(weighted_update)])

    updates = masked_windows.groupBy("shard").applyInArrow(train_shard, VECTOR_SCHEMA)
    total = sum_vectors(updates, len(network.parameters) + 1)
    return total[:-1] / max(total[-1], 1)
