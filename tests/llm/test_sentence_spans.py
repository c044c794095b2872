"""Tests for span deduplication against a sequential reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter

from rosterlake.llm.sentence_spans import (
    SpanRule,
    remove_repeated_spans,
    apply_span_deduplication,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ascii_words,
    documents,
    make_edge_case_rows,
    generate_prose,
    words,
)

SENTENCE_PATTERN = re.compile(r"\S.*?(?:(?<=[.!?])\s|\n|\Z)\s*", re.ASCII | re.DOTALL)


def brute_force(rows, rule):
    """Deduplicate by checking every sentence span that satisfies ``rule``, with no length cap."""
    seen, results = set(), {}
    # A span whose prefix is unique in the corpus cannot become a duplicate when extended.
    prefix_counts = Counter(
        tuple(doc_words[i : i + rule.min_words])
        for doc_words in (ascii_words(text) for _, text in set(rows))
        for i in range(len(doc_words))
    )
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        text = row[1] or ""
        sentences, duplicate_indices = SENTENCE_PATTERN.findall(text), set()
        for first in range(len(sentences)):
            span = ()
            for last in range(first, len(sentences)):
                span += tuple(ascii_words(sentences[last]))
                has_min_sentences = last - first + 1 >= rule.sentences
                if len(span) >= (
                    rule.min_words if has_min_sentences else rule.enough_words
                ):
                    duplicate_indices.update(
                        range(first, last + 1) if span in seen else ()
                    )
                    seen.add(span)
                    if prefix_counts[span[: rule.min_words]] == 1:
                        break
        indent = text[: len(text) - len("".join(sentences))]
        deduped = indent + "".join(
            s for i, s in enumerate(sentences) if i not in duplicate_indices
        )
        results[row] = (row[1] and deduped, len(text.encode()) - len(deduped.encode()))
    return [(row[0], *results[row]) for row in rows]


def test_span_removal_matches_brute_force(spark, any_size):
    rng = random.Random(3)
    shared = [generate_prose(rng, n) for n in (1, 2, 3, 4, 9)] + [
        "Yes. No. Oh.",
        " ".join(words(rng, 35)),
    ]

    def generate_text():
        parts = [
            rng.choice([*shared, shared[-1], generate_prose(rng, 2)])
            for _ in range(rng.randint(1, 4))
        ]
        return rng.choice(["", " "]) + rng.choice(["\n", " \r\n\n"]).join(parts)

    rows = [
        (doc_id, generate_text()) for doc_id in rng.sample(range(200), 200)
    ] + make_edge_case_rows()
    actual_df = remove_repeated_spans(documents(spark, rows))
    expected = brute_force(rows, SpanRule())
    assert sum(row[2] > 0 for row in expected) > 100
    assert_rows_equal(actual_df.drop("removed"), expected)


def test_keeps_first_occurrence_and_drops_emptied_documents(spark):
    rows = [
        (2, "Mine é. A b. C d! Also mine."),
        (1, "a  b. c d!"),
        (3, "A b.\nC d!\n"),
        (4, "A b. Not that."),
        (5, None),
    ]
    deduped_df = apply_span_deduplication(documents(spark, rows), SpanRule(2, 1))
    expected = [(2, "Mine é. Also mine."), rows[1], *rows[3:]]
    assert_rows_equal(deduped_df, [(*row, *CONFLICTING_COLUMNS) for row in expected])


def test_removes_entire_passage_regardless_of_sentence_lengths(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for doc_id in range(0, 400, 2):
        lengths = []
        while sum(lengths) < SpanRule.enough_words:
            lengths += [rng.choice([1, 3, 8, 19, 35, 60]) for _ in range(2)]
        passage = " ".join(" ".join(words(rng, n)) + "." for n in lengths)
        original = f"{generate_prose(rng, 2)} {passage}"
        prefix = generate_prose(rng, 2)
        suffix = generate_prose(rng, 2)
        rows += [(doc_id, original), (doc_id + 1, f"{prefix} {passage} {suffix}")]
        expected += [(doc_id, original), (doc_id + 1, f"{prefix} {suffix}")]
    assert_rows_equal(
        remove_repeated_spans(documents(spark, rows)).select("doc_id", "text"), expected
    )


def test_detects_duplicate_passage_without_punctuation(spark):
    rng = random.Random(4)
    passage = " ".join(words(rng, 150))
    rows = [(n, " ".join([*words(rng, 60), passage, *words(rng, 60)])) for n in (1, 2)]
    first, second = (
        remove_repeated_spans(documents(spark, rows)).orderBy("doc_id").collect()
    )
    [(start, end)] = second.removed
    assert first.text == rows[0][1]
    assert rows[1][1].encode()[start:end].decode().strip() in passage
    assert end - start > 0.7 * len(passage.encode())
