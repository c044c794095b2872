"""Exact token counts for every prefix of a text, computed with dynamic programming.

A BPE token sequence is the encoding of its text if and only if each adjacent pair is the encoding
of its own text. Each prefix therefore has exactly one final token that forms a valid pair with the
final token of the preceding prefix, and its count is the preceding prefix's count plus one.

Counts are not monotonic: appending a character can merge several tokens. Truncating a text's token
sequence therefore cannot find the longest prefix within a token budget, but the stored counts can.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    get,
    least,
    lit,
    reverse,
    size,
    transform,
    when,
)

from rosterlake.llm.arrays import to_list_array, lengths_to_offsets
from rosterlake.llm.documents import sanitize_utf8
from rosterlake.llm.tokenizer import Vocabulary, map_chunks

PAIR_CACHE_SIZE = 200_000


def prefix_token_counts(
    documents: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_tokens`` (one count per character) for each row.

    Element ``i`` is the token count of the first ``i + 1`` characters, encoded in isolation without
    adding special tokens. A special token in the text counts as one token. Null text has no counts.
    The column helpers in this module read these columns and do not need a tokenizer.
    """
    vocabulary = vocabulary or Vocabulary()

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, deltas, offsets in map_chunks(
            batches, PrefixCounter(vocabulary).steps
        ):
            cumulative = lengths_to_offsets(deltas)
            counts = cumulative[1:] - np.repeat(
                cumulative[offsets[:-1]], np.diff(offsets)
            )
            yield batch.append_column(
                "prefix_tokens", to_list_array(counts.astype(np.int32), offsets)
            )

    schema = "doc_id long, text string, prefix_tokens array<int>"
    return sanitize_utf8(documents).mapInArrow(count_batches, schema)


def total_tokens() -> Column:
    return tokens_in_prefix(size("prefix_tokens"))


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or the full text if shorter."""
    last_index = least(lit(n_chars), size("prefix_tokens")).cast("int") - 1
    return coalesce(get("prefix_tokens", last_index), lit(0)).cast("long")


def longest_prefix(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    n_chars = size("prefix_tokens").cast("long")
    fits_reversed = transform(reverse("prefix_tokens"), lambda count: count <= budget)
    n_dropped = array_position(array_append(fits_reversed, True), True) - 1
    return when(total_tokens() <= budget, n_chars).otherwise(n_chars - n_dropped)


def truncated(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` that encodes to at most ``budget`` tokens."""
    return F.left("text", longest_prefix(budget).cast("int"))


class PrefixCounter:
    """Computes prefix token counts with dynamic programming, one text chunk at a time.

    Caches the previous word's DP table, since consecutive words in sorted input share most of it.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokenizer = vocabulary.tokenizer()
        model = tokenizer.model
        self.tokens = {
            token: token for token in tokenizer.get_vocab(with_added_tokens=False)
        }
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(vocabulary.special_strings, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

        @functools.lru_cache(PAIR_CACHE_SIZE)
        def is_valid_pair(left: str, right: str) -> bool:
            return model.tokenize(left + right)[-1].value == right

        self.may_follow = is_valid_pair
        self._word = ""
        self._last_tokens = [""]
        self._counts = [0]

    def steps(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta for each character and the length of each chunk."""
        texts = chunks.to_pylist()
        counts = np.fromiter(
            itertools.chain.from_iterable(map(self.counts, texts)), np.int32
        )
        lengths = np.fromiter(map(len, texts), np.int64)
        return np.delete(np.diff(counts), np.cumsum(lengths + 1)[:-1] - 1), lengths

    def counts(self, text: str) -> list[int]:
        """Count tokens per prefix, from length 0. Incomplete special tokens count as plain text."""
        counts = [0]
        for match in self.special.finditer(text):
            self._extend(counts, text[len(counts) - 1 : match.end() - 1])
            counts.append(counts[match.start()] + 1)
        self._extend(counts, text[len(counts) - 1 :])
        return counts

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the prefix counts for plain text, encoding each word separately.

        Truncation changes pre-tokenization in two cases: whitespace that was split before a visible
        character merges into one word, and a contraction missing its last letter splits into two.
        """
        base_count = prev_base_count = counts[-1]
        prev_source = ""
        for word, (start, end) in self.split(text):
            source = text[start:end]
            byte_prefix_counts = self._word_counts(word, base_count)
            first_index = len(counts)
            counts += (
                byte_prefix_counts[1:]
                if len(word) == len(source)
                else _counts_at_char_boundaries(byte_prefix_counts, source)
            )
            if prev_source.isspace():
                counts[first_index] = prev_base_count + self._total(
                    prev_source + source[0]
                )
            if source[0] == "'" and len(source) == 3:
                counts[first_index + 1] = base_count + self._total(source[:2])
            prev_source = source
            prev_base_count = base_count
            base_count = byte_prefix_counts[-1]

    def _total(self, text: str) -> int:
        return sum(self._word_counts(word, 0)[-1] for word, _ in self.split(text))

    def _word_counts(self, word: str, base_count: int) -> list[int]:
        """Return ``base_count`` plus the token count of each byte prefix, from length 0."""
        last_tokens = self._last_tokens
        counts = self._counts
        common_prefix = self._word[: len(word)]
        while not word.startswith(common_prefix):
            common_prefix = common_prefix[:-1]
        self._word = word
        del last_tokens[len(common_prefix) + 1 :], counts[len(common_prefix) + 1 :]
        lookup_token = self.tokens.get
        is_valid_pair = self.may_follow
        for end in range(len(counts), len(word) + 1):
            for start in range(end - 1, -1, -1):
                token = lookup_token(word[start:end])
                if token and is_valid_pair(last_tokens[start], token):
                    break
            else:
                raise ValueError(f"the vocabulary cannot encode {word[:end]!r}")
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return [base_count + count for count in counts] if base_count else counts.copy()


def _counts_at_char_boundaries(byte_prefix_counts: list[int], source: str) -> list[int]:
    """Return the counts of prefixes that are not followed by a UTF-8 continuation byte."""
    next_bytes = source.encode()[1:] + b"\0"
    return [
        n
        for n, byte in zip(byte_prefix_counts[1:], next_bytes, strict=True)
        if byte & 0xC0 != 0x80
    ]
