"""Tests for the pipeline stages on synthetic cases and for every query on empty tables."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from rosterlake.llm.__main__ import main
from rosterlake.llm.queries import QUERIES
from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.storage import materialize
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    documents,
    generate_low_quality_text,
    labels,
    make_edge_case_rows,
    generate_prose,
)
from tests.llm.test_packing import assert_contiguous, expected_pieces


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    rng = random.Random(16)
    texts = {
        n: (
            generate_prose(rng, rng.randint(20, 40))
            if n % 10
            else generate_low_quality_text(rng)
        )
        for n in range(300)
    }
    passage = generate_prose(rng, 8)
    item = generate_prose(rng, 2)
    unique_text = texts[12]
    texts |= {2: texts[1], 3: f"Once more. {texts[1]}", 4: "Too short."}
    texts |= {
        11: f"{texts[11]} {passage}",
        12: f"{passage} {unique_text}",
        21: f"{texts[21]} {item}",
    }
    labels_df = labels(
        spark, "quality", [(n, int(n % 10 > 0)) for n in range(150, 300)]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark_df = create_local_dataframe(
        spark, [(1, item), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [
        *texts.items(),
        (5, texts[5]),
        (None, generate_prose(rng, 20)),
        *make_edge_case_rows()[:4],
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))

    removed_by_stage = {
        "quality_rules": [(n, texts[n]) for n in (4, *range(0, 300, 10))]
        + make_edge_case_rows()[:4],
        "near_duplicates": [(n, texts[n]) for n in (2, 3, 5)],
        "repeated_passages": [(12, texts[12])],
        "decontamination": [(21, texts[21])],
    }
    *filters, (_, packing) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        for row in removed_by_stage[name]:
            rows.remove(row)
        rows += [(12, unique_text)] if name == "repeated_passages" else []
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(
            docs_df.select("doc_id", "text", "n_chars"),
            [(*row, len(row[1])) for row in rows],
        )

    pieces = packing(spark, docs_df, str(tmp_path)).collect()
    assert {piece[:5] for piece in pieces} == set(expected_pieces(rows, 2048))
    assert_contiguous(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 2048
    )


def write_null_corpus(source_dir: str, output_dir, n_rows: int) -> str:
    """Write a corpus with the schemas of ``source_dir`` and ``n_rows`` all-null rows per table."""
    for table in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{source_dir}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}] * n_rows, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("n_rows", [0, 2])
def test_preserves_row_count_of_empty_and_all_null_tables(
    spark, sample_export, tmp_path, query, n_rows
):
    corpus_dir = write_null_corpus(sample_export("0.001"), tmp_path, n_rows)
    assert len(query(spark, corpus_dir).collect()) == n_rows


def test_pipeline_runs_when_first_stage_drops_all_rows(spark, sample_export, tmp_path):
    corpus_dir = write_null_corpus(sample_export("0.001"), tmp_path, 2)
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []


def test_cli_writes_query_output(spark, sample_export, tmp_path):
    main(["deduplicated_texts", sample_export("0.001"), str(tmp_path / "texts")])
    n_documents = pq.read_metadata(
        f"{sample_export('0.001')}/documents.parquet"
    ).num_rows
    assert spark.read.parquet(str(tmp_path / "texts")).count() == n_documents
