"""Tests for the toxicity and quality classifiers on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from rosterlake.llm import queries
from rosterlake.llm.labels import is_held_out, sample_training_data
from rosterlake.llm.learning import sigmoid
from rosterlake.llm.quality_classifier import (
    calibrate_temperature,
    fit_quality_classifier,
)
from rosterlake.llm.toxicity import fit_toxicity
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_low_quality_text,
    labels,
    make_edge_case_rows,
    generate_prose,
    words,
)

# Stems of synthetic insults, which can take any suffix.
STEMS = ["zorx", "blix", "quomp", "wrag"]


def assert_edge_case_rows_have_scores(model, spark):
    scored_rows = model.score(documents(spark, make_edge_case_rows())).collect()
    assert [row.doc_id for row in scored_rows] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert scored_rows[0].score == pytest.approx(scored_rows[2].score)
    assert scored_rows[6].score == pytest.approx(scored_rows[7].score)
    return scored_rows


def test_learns_toxic_sentences_from_document_labels(spark):
    rng = random.Random(10)
    rows, toxic_by_id = [], {}
    for doc_id in range(900):
        sentences = [generate_prose(rng, 1) for _ in range(rng.randint(2, 30))]
        if doc_id % 5 == 0:
            insult = rng.choice(STEMS) + "".join(rng.choices(SYLLABLES, k=2))
            idx = rng.randrange(len(sentences))
            sentences[idx] = (
                " ".join([*words(rng, 4), rng.choice([insult, insult.upper()])]) + "."
            )
            toxic_by_id[doc_id] = [(idx, sentences[idx])]
        rows.append((doc_id, " ".join(sentences)))
    labels_df = labels(spark, "toxic", [(n, int(n in toxic_by_id)) for n in range(600)])
    model = fit_toxicity(documents(spark, rows + make_edge_case_rows()), labels_df)

    for row in model.score(documents(spark, rows[600:])).collect():
        assert (row.score >= 0.7) == (row.doc_id in toxic_by_id)
        assert [sentence[:2] for sentence in row.offending] == toxic_by_id.get(
            row.doc_id, []
        )
        assert all(sentence.score <= row.score for sentence in row.offending)
    assert all(
        row.score < 0.7 for row in assert_edge_case_rows_have_scores(model, spark)
    )
    toxic_suffix_df = documents(
        spark, [(1, f"{make_edge_case_rows()[-1][1]} You zorx!")]
    )
    assert model.score(toxic_suffix_df).first().score >= 0.7


def test_fit_toxicity_respects_cue_limits(spark):
    rng = random.Random(17)
    insults = {0: "Zorx!", 1: "Zorx!", 2: "Blix!"}
    docs_df = documents(
        spark,
        [
            (n, f"{generate_prose(rng, 2)} {insults.get(n % 10, '')}")
            for n in range(200)
        ],
    )
    labels_df = labels(
        spark, "toxic", [(n, int(n % 10 in insults)) for n in range(200)]
    )

    def get_flagged_groups(**limits):
        flagged_df = (
            fit_toxicity(docs_df, labels_df, **limits)
            .score(docs_df)
            .filter("score >= 0.7")
        )
        return {row.doc_id % 10 for row in flagged_df.collect()}

    assert get_flagged_groups() == {0, 1, 2}
    assert get_flagged_groups(max_cues=1) == {0, 1}
    assert get_flagged_groups(max_training_cues=0) == set()


def test_learns_quality_from_pooled_vectors(spark):
    rng = random.Random(11)

    def generate_text(doc_id):
        if doc_id % 8 == 0:
            return " ".join(
                " ".join([word] * rng.randint(5, 20)) for word in words(rng, 8)
            )
        return (
            generate_prose(rng, rng.randint(3, 30))
            if doc_id % 4
            else generate_low_quality_text(rng)
        )

    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(900)]
    labels_df = labels(spark, "quality", [(n, int(n % 4 > 0)) for n in range(600)])
    model = fit_quality_classifier(
        documents(spark, rows + make_edge_case_rows()), labels_df
    )
    held_out_rows = model.score(documents(spark, rows[600:])).collect()
    errors = np.array([row.score - (row.doc_id % 4 > 0) for row in held_out_rows])
    assert (abs(errors) > 0.5).mean() <= 0.01
    assert (errors**2).mean() < 0.01
    assert_edge_case_rows_have_scores(model, spark)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert calibrate_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_training_sample_respects_size_limit_with_duplicate_ids(spark):
    docs_df = documents(spark, [(n % 50, f"text {n}") for n in range(500)])
    labels_df = labels(spark, "toxic", [(n, n % 2) for n in range(50)])
    assert 9 <= sample_training_data(docs_df, labels_df, "toxic", 10).count() <= 10


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, sample_export, tmp_path, query):
    data_dir = sample_export("0.001")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_labels = {
        name: when(is_held_out(), 1 - col(name)).otherwise(col(name))
        for name in ("toxic", "quality")
    }
    labels_df = queries.read_table(spark, data_dir, "labels")
    labels_df.withColumns(flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    baseline = query(spark, data_dir).drop("offending").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in baseline
    )
    assert_rows_equal(query(spark, str(tmp_path)).drop("offending"), baseline)


@pytest.mark.parametrize(
    "query, column, least",
    [
        (queries.toxicity_scores, "toxic", 0.9),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_balanced_accuracy_on_sample_corpus(spark, sample_export, query, column, least):
    labels_df = queries.read_table(spark, sample_export("0.1"), "labels")
    held_out_df = (
        query(spark, sample_export("0.1")).filter("held_out").join(labels_df, "doc_id")
    )
    recalls = (
        held_out_df.groupBy(column)
        .agg(expr(f"avg(int(predicted = {column}))"))
        .collect()
    )
    assert np.mean([recall for _, recall in recalls]) >= least
