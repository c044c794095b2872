"""Builders for synthetic prose, edge-case rows and small test corpora."""

from __future__ import annotations

import itertools
import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterlake.crosscheck import build_reference_sql
from rosterlake.operators.reshape import create_local_dataframe

SYLLABLES = "ba de fi go hu ja ke li mo nu pa ré si to vü".split()
WORDS = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(SYLLABLES, repeat=n)
]
ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / rank for rank in range(5, len(WORDS) + 5))
)
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "text_hash row spans start score label length kept count a.b".split()
)


def words(rng: random.Random, n: int) -> list[str]:
    return rng.choices(WORDS, cum_weights=ZIPF_CUM_WEIGHTS, k=n)


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    sentences = (" ".join(words(rng, rng.randint(7, 12))) for _ in range(n_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, blanks, duplicates, unusual characters and text exceeding a batch."""
    rng = random.Random(0)
    duplicate_text = generate_prose(rng, 9)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, generate_prose(rng, 8)),
        (None, duplicate_text),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, generate_prose(rng, 8)),
        (-5, "One"),
        (2**62, "ÄB\u00a0c\u2028d \x00 日本語。🙂 İ\x1c\x85 <|endoftext|>"),
        (9005, "x" * 70_000),
        (9006, generate_prose(rng, 13_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (id, text) rows in a few partitions, with ``CONFLICTING_COLUMNS``."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def labels(spark: SparkSession, column: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (id, label) rows, adding null, duplicate and conflicting ones."""
    edge_cases = [
        (None, 1),
        (9001, None),
        (9004, 0),
        (9004, 1),
        (9004, 1),
        (123_456, 0),
    ]
    return create_local_dataframe(
        spark, [*rows, *edge_cases], f"doc_id long, {column} int"
    )


def ascii_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Lowercase the ASCII letters in ``text`` and return all matches of ``pattern``."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def generate_low_quality_text(rng: random.Random) -> str:
    """Generate a keyword list, symbol-heavy text or all-caps text."""
    tokens = words(rng, rng.randint(60, 150))
    return rng.choice(
        [
            " | ".join(tokens),
            " ".join(word + rng.choice("#*$%") * 3 for word in tokens),
            " ".join(f"{word.upper()}!!" for word in tokens),
        ]
    )


def run_reference_sql(query_name: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(build_reference_sql(query_name)).fetchall()
