"""Set similarity join within one size-bounded tile, using adaptive prefix filtering.

All sets sort their elements in the same global order, rarest first. If a set of size n is similar
to another, they share at least o = ceil(threshold * n) elements, so the first m shared elements are
among its first n - o + m: its m-prefix. Longer prefixes scan more index entries, but only sets with
m prefix matches need verification. See Wang, Li and Feng, "Can we beat the prefix filtering?" (2012).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from rosterlake.llm.arrays import (
    lengths_to_offsets,
    factorize,
    segment_sums,
    concat_ranges,
)

# Options for the required number of prefix matches; one is chosen per probe set.
MATCH_STEPS = np.array([1, 2, 4, 8, 16, 32])
# Cost model, in units of elements verified: fixed cost of a longer probe, and cost per index entry.
PROBE_COST = 2000
ENTRY_COST = 1


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap each set needs to reach the similarity threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


class PrefixIndex:
    """Inverted index of set prefixes, with posting lists sorted by the step that adds each entry.

    ``elements`` and ``offsets`` may omit elements unique to one set in the corpus, since those sort
    first and never match; ``sizes`` still includes them.
    """

    def __init__(
        self,
        elements: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ) -> None:
        self.elements = factorize(elements)
        self.bounds = offsets
        self.sizes = sizes
        self.threshold = threshold
        self.lengths = np.diff(offsets)
        self.overlap = min_overlap(sizes, threshold)
        self.spare = self.lengths - self.overlap
        self.marked = np.zeros(self.elements.max() + 1, bool)

        prefix_lengths = np.minimum(self.lengths, self.spare + MATCH_STEPS[-1])
        set_ids = np.repeat(np.arange(len(sizes)), prefix_lengths)
        positions = concat_ranges(offsets[:-1], prefix_lengths)
        steps = np.searchsorted(
            MATCH_STEPS, positions - (offsets[:-1] + self.spare)[set_ids], "right"
        )
        self.lists = factorize(elements[positions]).astype(np.int64) * len(MATCH_STEPS)
        self.first_lists = lengths_to_offsets(prefix_lengths)
        self.holders = set_ids[np.argsort(self.lists + steps)]
        n_segments = self.lists.max() + len(MATCH_STEPS)
        self.list_starts = lengths_to_offsets(
            np.bincount(self.lists + steps, minlength=n_segments)
        )

    def verified(self, probe_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the probe set meets the threshold."""
        if not len(candidate_ids):
            return candidate_ids
        probe_elements = self.elements[
            self.bounds[probe_id] : self.bounds[probe_id + 1]
        ]
        self.marked[probe_elements] = True
        match_mask = self.marked[
            self.elements[
                concat_ranges(self.bounds[candidate_ids], self.lengths[candidate_ids])
            ]
        ]
        self.marked[probe_elements] = False
        intersection_sizes = segment_sums(
            match_mask, lengths_to_offsets(self.lengths[candidate_ids])
        )
        union_sizes = (
            self.sizes[candidate_ids] + self.sizes[probe_id] - intersection_sizes
        )
        return candidate_ids[
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        ]

    def candidates(self, probe_id: int, before: int) -> tuple[np.ndarray, int]:
        """Return candidate set IDs below ``before`` and the number of prefix matches required.

        The shortest prefix is probed first. Its match rates are extrapolated to estimate how many
        candidates would remain at each longer prefix length. The length with the lowest combined
        index scan and verification cost is used.
        """
        size = self.sizes[probe_id]
        overlap = self.overlap[probe_id]
        match_counts = self._matches(probe_id, 0)
        candidate_ids = np.flatnonzero(match_counts[:before])
        candidate_ids = candidate_ids[
            (self.sizes[candidate_ids] >= overlap)
            & (self.overlap[candidate_ids] <= size)
        ]
        costs = [self.lengths[candidate_ids].sum()]
        if costs[0] <= PROBE_COST:
            return candidate_ids, 1
        match_rates = match_counts[candidate_ids] / (size - overlap + 1)
        for step, min_matches in enumerate(MATCH_STEPS[MATCH_STEPS <= overlap][1:], 1):
            likely_ids = candidate_ids[
                match_rates * (size - overlap + min_matches) >= min_matches
            ]
            n_entries = self._entries(probe_id, step)[1].sum()
            costs.append(
                PROBE_COST + ENTRY_COST * n_entries + self.lengths[likely_ids].sum()
            )
        if best_step := np.argmin(costs):
            candidate_ids = candidate_ids[
                self._matches(probe_id, best_step)[candidate_ids]
                >= MATCH_STEPS[best_step]
            ]
        return candidate_ids, int(MATCH_STEPS[best_step])

    def _matches(self, probe_id: int, step: int) -> np.ndarray:
        """Count the elements each set's prefix shares with the probe's prefix at the given step."""
        set_ids = self.holders[concat_ranges(*self._entries(probe_id, step))]
        return np.bincount(set_ids, minlength=len(self.sizes))

    def _entries(self, probe_id: int, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return posting list offsets and lengths for the probe's prefix, up to the given step."""
        list_indices = self.lists[self.first_lists[probe_id] :][
            : self.spare[probe_id] + MATCH_STEPS[step]
        ]
        return (
            self.list_starts[list_indices],
            self.list_starts[list_indices + step + 1] - self.list_starts[list_indices],
        )
