"""Vectorized word, line and sentence segmentation over the UTF-8 bytes of a text batch."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    hash_bytes,
    segment_sums,
    owners,
    concat_ranges,
)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first matching pattern, or 0 if none matches."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_SPACE = build_byte_class_table(rb"\S")
# Non-ASCII characters are treated as letters.
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")
WORDS_AND_PUNCTUATION = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"\S")
SENTENCE_END_PUNCTUATION = build_byte_class_table(rb"[.!?]", rb"[\"')\]]")


def utf8_bytes(column: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated text bytes (zero-copy unless there are nulls) and their offsets."""
    texts = column.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class TextBatch:
    """A batch of newline-terminated texts. ``lower`` lowercases ASCII letters only."""

    def __init__(self, column: pa.Array, lower: bool = False) -> None:
        texts = column.cast(pa.binary()).fill_null(b"")
        data, self.bounds = utf8_bytes(pc.binary_join_element_wise(texts, b"", b"\n"))
        self.data = bytes(data).lower() if lower else bytes(data)
        self.bytes = np.frombuffer(self.data, np.uint8)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that have a nonzero class."""
        return segment_sums(
            np.frombuffer(self.data.translate(class_table), bool), self.bounds
        )

    def runs(self, class_table: bytes) -> Segments:
        """Return the maximal runs of bytes with the same nonzero class."""
        class_ids = np.frombuffer(b"\0" + self.data.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1])
        run_indices = np.flatnonzero(class_ids[1:][boundaries] > 0)
        return Segments(self, boundaries[run_indices], boundaries[1:][run_indices])

    def lines(self, words: Segments) -> Segments:
        """Return the lines containing any of ``words``, excluding trailing newlines."""
        ends = np.flatnonzero(self.bytes == ord("\n"))
        starts = np.concatenate([[0], ends[:-1] + 1])
        has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
        return Segments(self, starts[has_words], ends[has_words])

    def sentences(self) -> Segments:
        """Return the sentences, excluding surrounding whitespace."""
        words = self.runs(NON_SPACE)
        is_sentence_start = self.sentence_openers(words)
        return Segments(
            self,
            words.starts[is_sentence_start],
            words.ends[np.roll(is_sentence_start, -1)],
        )

    def sentence_openers(self, words: Segments) -> np.ndarray:
        """Flag the whitespace-delimited words that start a line or follow ``.``, ``!`` or ``?``.

        One closing quote or bracket is allowed after the punctuation mark.
        """
        class_table = np.frombuffer(SENTENCE_END_PUNCTUATION, np.uint8)
        last_class = class_table[self.bytes[words.ends - 1]]
        prev_class = class_table[self.bytes[words.ends - 2]]
        is_sentence_start = np.roll(
            (last_class == 1) | ((last_class == 2) & (prev_class == 1)), 1
        )
        is_sentence_start[np.searchsorted(words.starts, self.lines(words).starts)] = (
            True
        )
        return is_sentence_start


class Segments:
    """Sorted byte ranges in ``texts``, with per-text segment offsets (``bounds``) and ``counts``."""

    def __init__(self, texts: TextBatch, starts: np.ndarray, ends: np.ndarray) -> None:
        self.texts = texts
        self.starts = starts
        self.ends = ends
        self.bounds = np.searchsorted(starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return owners(self.bounds)

    def select(self, indexer: np.ndarray) -> Segments:
        return Segments(self.texts, self.starts[indexer], self.ends[indexer])

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.texts.data, self.starts, self.ends)

    def values(self) -> pa.BinaryArray:
        lengths = self.ends - self.starts
        return to_binary_array(
            self.texts.bytes[concat_ranges(self.starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` segments that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))
