"""Load a byte-level BPE vocabulary and split text into independently encodable chunks.

Most words in a corpus repeat. Splitting at boundaries that no token can span lets a task process
each distinct chunk in a batch once, then reassemble the per-text results with array lookups.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rosterlake.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from rosterlake.llm.documents import split_batch, iter_text_batches
from rosterlake.llm.text import build_byte_class_table, utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Bytes of text that share one chunk dictionary.
DICTIONARY_BYTES = 32 << 20
CHUNKS_PER_CALL = 512

# Maps each chunk in a sorted array to a list. Returns the flattened values and the list lengths.
ChunkMapper = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

BLANK = build_byte_class_table(rb"[ \n]")
VISIBLE = build_byte_class_table(rb"[^\x00-\x20]")
ASCII_LETTER = build_byte_class_table(rb"[A-Za-z]")
PUNCTUATION = build_byte_class_table(rb"[.,;:!?]")
# UTF-8 lead bytes of the two-byte and three-byte Unicode whitespace characters.
TWO_BYTE_SPACE = build_byte_class_table(rb"\xc2")
THREE_BYTE_SPACE = build_byte_class_table(rb"[\xe1-\xe3]")


class Vocabulary:
    """A ``tokenizers`` definition file, read on the driver and serialized with the tasks.

    ``path`` defaults to the default vocabulary in the TOKENIZER_DIR directory. The vocabulary must
    be plain byte-level BPE, the only type for which chunks are known to encode independently.
    """

    def __init__(self, path: str | None = None) -> None:
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self.definition = vocab_path.read_text(encoding="utf-8")
        config = json.loads(self.definition)
        self.special_strings = [token["content"] for token in config["added_tokens"]]
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{vocab_path} is not a plain byte-level BPE vocabulary")

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _chunk_start_mask(token["content"].encode()).any()
            for token in config["added_tokens"]
        )
    )


def _chunk_start_mask(data: bytes) -> np.ndarray:
    """Return a boolean mask of chunk starts, with one entry per byte plus one for the end offset.

    The pre-tokenizer never joins a space or newline to a preceding visible character, or
    punctuation to a preceding letter. This still holds if the text is truncated at a later offset.
    """

    def class_mask(class_table: bytes, lag: int) -> np.ndarray:
        return np.frombuffer(
            bytes(lag) + data.translate(class_table) + b"\0", bool, len(data) + 1
        )

    after_visible = (
        class_mask(VISIBLE, 1)
        & ~class_mask(TWO_BYTE_SPACE, 2)
        & ~class_mask(THREE_BYTE_SPACE, 3)
    )
    return (class_mask(BLANK, 0) & after_visible) | (
        class_mask(PUNCTUATION, 0) & class_mask(ASCII_LETTER, 1)
    )


def map_chunks(
    batches: Iterator[pa.RecordBatch], mapper: ChunkMapper
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Apply ``mapper`` to text chunks and yield (sub-batch, flattened values, per-text offsets)."""
    for batch in iter_text_batches(batches, DICTIONARY_BYTES):
        yield from _map_distinct_chunks(list(split_batch(batch)), mapper)


def make_chunk_encoder(vocabulary: Vocabulary) -> ChunkMapper:
    """Build a mapper that encodes each chunk to token IDs.

    ``tokenizers`` is twice as fast on long strings, so adjacent chunks stay concatenated wherever
    it would split them again. Token byte lengths then map each token back to its chunk.
    """
    tokenizer = vocabulary.tokenizer()
    ids_by_token = tokenizer.get_vocab()
    token_lengths = np.zeros(max(ids_by_token.values()) + 1, np.int64)
    token_lengths[list(ids_by_token.values())] = list(map(len, ids_by_token))
    for special_token in vocabulary.special_strings:
        token_lengths[ids_by_token[special_token]] = len(special_token.encode())

    def encode(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8_bytes(chunks)
        run_offsets = offsets[~_chunk_start_mask(bytes(data))[offsets]]
        runs = (
            to_binary_array(np.frombuffer(data, np.uint8), run_offsets)
            .cast(pa.string())
            .to_pylist()
        )
        encoding = tokenizer.encode(
            runs, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )

    return encode


def _map_distinct_chunks(
    batches: list[pa.RecordBatch], mapper: ChunkMapper
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    chunks, offsets_by_batch = zip(
        *(_split_into_chunks(batch["text"]) for batch in batches), strict=True
    )
    dict_arrays = pa.chunked_array(chunks).dictionary_encode().chunks
    del chunks
    distinct_chunks = dict_arrays[-1].dictionary.cast(pa.string())
    order = pc.sort_indices(distinct_chunks).to_numpy()
    index_groups = np.array_split(order, 1 + len(order) // CHUNKS_PER_CALL)
    results = (mapper(distinct_chunks.take(indices)) for indices in index_groups)
    values, sorted_lengths = map(np.concatenate, zip(*results, strict=True))
    starts, lengths = np.empty((2, len(order)), np.int64)
    starts[order], lengths[order] = (
        lengths_to_offsets(sorted_lengths)[:-1],
        sorted_lengths,
    )
    for batch, dict_array, text_offsets in zip(
        batches, dict_arrays, offsets_by_batch, strict=True
    ):
        codes = dict_array.indices.to_numpy()
        sizes = lengths[codes]
        yield batch, values[concat_ranges(starts[codes], sizes)], lengths_to_offsets(
            sizes
        )[text_offsets]


def _split_into_chunks(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return chunks and per-text offsets. Append an empty chunk, as Arrow drops empty arrays."""
    data, text_offsets = utf8_bytes(column)
    is_chunk_start = _chunk_start_mask(bytes(data))
    is_chunk_start[text_offsets] = True
    chunk_offsets = np.append(np.flatnonzero(is_chunk_start), len(data))
    return to_binary_array(
        np.frombuffer(data, np.uint8), chunk_offsets
    ), np.searchsorted(chunk_offsets, text_offsets)
