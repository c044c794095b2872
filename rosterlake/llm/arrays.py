"""NumPy helpers for ragged arrays and vectorized 64-bit hashing.

A ragged array is stored as flat values plus offsets: list ``i`` spans ``offsets[i]`` to
``offsets[i + 1]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros((len(non_empty), *non_empty_sums.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each list as raw bytes, so Spark can move it without per-element overhead."""
    element_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(offsets * element_bytes, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> np.ndarray:
    """Deserialize a column produced by ``to_binary_array`` into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return the number of occurrences of each element's value."""
    codes = factorize(values)
    return np.bincount(codes)[codes]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    bits = values.view(np.uint64) + np.uint64(GOLDEN_RATIO_64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def hash_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range of ``data`` in 8-byte blocks. Ranges must be non-empty."""
    int64_view = np.ndarray(len(data), "<i8", data + bytes(7), strides=1)
    lengths = ends - starts
    n_blocks = (lengths + 7) >> 3
    offsets = lengths_to_offsets(n_blocks)
    block_idx = np.arange(offsets[-1]) - np.repeat(offsets[:-1], n_blocks)
    blocks = int64_view[np.repeat(starts, n_blocks) + (block_idx << 3)]
    blocks[offsets[1:] - 1] <<= (-lengths & 7) << 3
    blocks ^= mix64(np.arange(n_blocks.max(initial=0)))[block_idx]
    prefix_sums = np.cumsum(mix64(blocks))[offsets[1:] - 1]
    return mix64(np.diff(prefix_sums, prepend=0) + lengths)


class SequenceHasher:
    """Polynomial rolling hash that gives a position-independent hash of any slice in O(1)."""

    def __init__(self, hashes: np.ndarray) -> None:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(hashes), base, np.uint64)).view(np.int64)

        self.totals = lengths_to_offsets(hashes * compute_powers(GOLDEN_RATIO_64))
        self.inverse_powers = compute_powers(pow(GOLDEN_RATIO_64, -1, 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self.totals[ends] - self.totals[starts]) * self.inverse_powers[starts]
        )


class HashLookup:
    """Read-only map from hashes to numbers. A bitmap on the low bits rejects most misses early."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = values[order]
        self.occupied = np.zeros(8 << len(keys).bit_length(), bool)
        self.occupied[keys & (len(self.occupied) - 1)] = True

    def get(self, hashes: np.ndarray, default: int) -> np.ndarray:
        candidates = np.flatnonzero(self.occupied[hashes & (len(self.occupied) - 1)])
        idx = np.searchsorted(self.keys[:-1], hashes[candidates])
        out = np.full(len(hashes), default, self.values.dtype)
        out[candidates] = np.where(
            self.keys[idx] == hashes[candidates], self.values[idx], default
        )
        return out
