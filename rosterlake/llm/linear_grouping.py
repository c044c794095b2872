"""Bin packing by linear grouping over a histogram of piece lengths.

Large pieces are split into equal-count groups, and their lengths are rounded up to the group
maximum. A linear program chooses how often to use each configuration of these few sizes. Actual
lengths then replace the rounded ones, and small pieces are placed by best fit. See Fernandez de la
Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear time" (1981).

Sequences with the same layout are processed as one run, so time and memory depend only on the
capacity, not on the number of pieces.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from typing import NamedTuple

import numpy as np

# The solver stops when no configuration can reduce the sequence count by more than this fraction.
TOLERANCE = 1e-4
# Guards against simplex cycling. Every intermediate solution is a valid packing.
MAX_PIVOTS_PER_SIZE = 100


class Placement(NamedTuple):
    """Slots for ``per_sequence`` equal-length pieces at ``offset`` in each sequence of a run."""

    length: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    offset: int


def plan_packing(
    histogram: np.ndarray, n_groups: int, small_fraction: float
) -> list[Placement]:
    """Plan placements for ``histogram[n]`` pieces of each length n; the last index is the capacity.

    Pieces up to ``small_fraction`` of the capacity count as small. Full-length pieces need no
    planning and are excluded from grouping. Sequences are numbered from zero and have no gaps.
    """
    capacity = len(histogram) - 1
    large_counts = histogram.copy()
    large_counts[: int(small_fraction * capacity) + 1] = large_counts[capacity] = 0
    packer = _Packer(capacity)
    unplaced = large_counts.copy()
    if large_counts.any():
        sizes, demand = group_lengths(large_counts, n_groups)
        for slots, multiplicity in sorted(
            choose_configurations(sizes, demand, capacity), reverse=True
        ):
            packer.substitute(slots, multiplicity, unplaced)
    unplaced += histogram - large_counts
    for length in np.flatnonzero(unplaced)[::-1].tolist():
        packer.best_fit(length, int(unplaced[length]))
    return packer.placements


def group_lengths(
    histogram: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each equal-count group's maximum length and the number of pieces rounded up to it."""
    cumulative_counts = np.cumsum(histogram)
    group_ends = np.unique(
        -(-np.arange(1, n_groups + 1) * cumulative_counts[-1] // n_groups)
    )
    sizes, first_indices = np.unique(
        np.searchsorted(cumulative_counts, group_ends), return_index=True
    )
    return sizes, np.add.reduceat(np.diff(group_ends, prepend=0), first_indices)


def choose_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return packing configurations and their multiplicities, rounded down.

    A configuration is a descending list of sizes that fit in one sequence. Uses the simplex method
    with column generation: a knapsack over the current dual prices selects the entering column.
    """
    basis = np.diag(capacity // sizes)
    for _ in range(MAX_PIVOTS_PER_SIZE * len(sizes)):
        inverse = np.linalg.inv(basis)
        dual_prices = inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + TOLERANCE:
            break
        solution, direction = inverse @ demand, inverse @ entering
        candidates = np.flatnonzero(direction > 1e-9)
        basis[
            :, candidates[np.argmin(solution[candidates] / direction[candidates])]
        ] = entering
    solution = np.floor(np.linalg.solve(basis, demand) + 1e-6).astype(np.int64)
    return [
        (np.repeat(sizes, column)[::-1].tolist(), count)
        for column, count in zip(basis.T, solution.tolist(), strict=True)
        if count > 0
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack, vectorized over capacity blocks as wide as the smallest size."""
    best = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        # A size that does not fit gives a negative index, which wraps into the -inf padding.
        best[capacities] = (best[capacities - sizes[:, None]] + prices[:, None]).max(
            axis=0, initial=0
        )
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while best[free_space] > 0:
        size_index = np.argmax(best[free_space - sizes] + prices)
        counts[size_index] += 1
        free_space -= sizes[size_index]
    return counts


class _Packer:
    """Tracks placements and indexes runs of sequences (first, count) by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.n_sequences = 0
        self.placements: list[Placement] = []
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rooms: list[int] = []

    def substitute(
        self, slots: list[int], multiplicity: int, unplaced: np.ndarray
    ) -> None:
        """Fill a configuration up to ``multiplicity`` times, decrementing ``unplaced`` in place.

        Each slot takes the longest piece in that histogram that leaves space for the later slots,
        so slack from rounding up in one slot carries over to the next.
        """
        while multiplicity:
            lengths, remaining = [], unplaced.copy()
            for slot_index in range(len(slots)):
                max_length = self.capacity - sum(lengths) - sum(slots[slot_index + 1 :])
                longest_fit = np.flatnonzero(remaining[: max_length + 1])[-1:]
                remaining[longest_fit] -= 1
                lengths += longest_fit.tolist()
            if not lengths:
                return
            consumed = unplaced - remaining
            count = min(
                multiplicity, int((unplaced[lengths] // consumed[lengths]).min())
            )
            unplaced -= count * consumed
            multiplicity -= count
            first_sequence, offset = self._open(count), 0
            for length in lengths:
                self.placements.append(
                    Placement(length, first_sequence, count, 1, offset)
                )
                offset += length
            self._keep(first_sequence, count, self.capacity - offset)

    def best_fit(self, length: int, n_pieces: int) -> None:
        """Place each piece in the fullest sequence it fits, opening a new sequence if needed."""
        while n_pieces:
            best_index = bisect.bisect_left(self.rooms, length)
            free_space = (
                self.rooms[best_index]
                if best_index < len(self.rooms)
                else self.capacity
            )
            per_sequence = min(free_space // length, n_pieces)
            count = n_pieces // per_sequence
            if free_space == self.capacity:
                first_sequence = self._open(count)
            else:
                first_sequence, available = self.runs[free_space].pop()
                if not self.runs[free_space]:
                    del self.rooms[best_index]
                count = min(count, available)
                self._keep(first_sequence + count, available - count, free_space)
            offset = self.capacity - free_space
            self.placements.append(
                Placement(length, first_sequence, count, per_sequence, offset)
            )
            self._keep(first_sequence, count, free_space - per_sequence * length)
            n_pieces -= count * per_sequence

    def _open(self, count: int) -> int:
        self.n_sequences += count
        return self.n_sequences - count

    def _keep(self, first_sequence: int, count: int, free_space: int) -> None:
        if count and free_space:
            if not self.runs[free_space]:
                bisect.insort(self.rooms, free_space)
            self.runs[free_space].append((first_sequence, count))
