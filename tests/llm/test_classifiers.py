"""Tests for the toxicity and quality classifiers. The toxic and low-quality examples below are synthetic."""

from __future__ import annotations

import os
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, make_edge_case_documents, random_words
from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.llm import queries
from tonebridge.llm.examples import SampleLimits, sample_labelled_documents
from tonebridge.llm.quality import (
    QualityModel,
    QualitySettings,
    drop_low_quality,
    fit_quality,
)
from tonebridge.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    filter_toxic_documents,
    fit_toxicity,
)
from tonebridge.plans.literals import dataframe_from_rows


def labels(spark, rows):
    return dataframe_from_rows(spark, rows, "doc_id long, label int")


def make_labelled_corpus(spark, make_suffix, num_partitions=3):
    """Build 400 documents, every fourth labelled 1. ``make_suffix(label, doc_id)`` returns the trailing words."""
    rows = [(n, random_words(30, n) + make_suffix(n % 4 == 0, n)) for n in range(400)]
    return documents(spark, rows, num_partitions), labels(
        spark, [(n, int(n % 4 == 0)) for n in range(400)]
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_toxicity(
        *make_labelled_corpus(spark, lambda is_toxic, _: ["snarkle"] * is_toxic)
    )


@pytest.fixture(scope="module")
def quality(spark):
    rows = [
        (n, [word + "#%!" * (n % 4 == 0) for word in random_words(30, n)])
        for n in range(400)
    ]
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in range(400)])
    return fit_quality(
        documents(spark, rows), labels_df, QualitySettings(buckets=1 << 14)
    )


@pytest.mark.parametrize(
    "query, column, folds, fold, threshold, least_f1",
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7, 0.9),
        (queries.quality_scores, "quality", 5, 0, 0.3, 0.99),
    ],
)
def test_held_out_predictions_meet_minimum_f1(
    spark, query, column, folds, fold, threshold, least_f1
):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = collect_rows(query(spark, sf_dir))
    true_labels = dict(
        collect_rows(queries.table(spark, sf_dir, "labels").select("doc_id", column))
    )
    assert len(scored) == queries.table(spark, sf_dir, "documents").count()
    for doc_id, held_out, score, predicted in scored:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    y_true, y_pred = np.array(
        [
            (true_labels[row[0]], row[3])
            for row in scored
            if row[1] and row[0] in true_labels
        ]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= least_f1


@pytest.mark.parametrize("labelling", [queries.TOXICITY, queries.QUALITY])
def test_training_labels_exclude_held_out_fold(spark, corpus_dir, labelling):
    ids = [
        doc_id
        for doc_id, _ in collect_rows(labelling.training_labels(spark, corpus_dir))
    ]
    assert ids and all(
        zlib.crc32(str(n).encode()) % labelling.folds != labelling.held_out_fold
        for n in ids
    )


def test_detects_toxic_term_at_end_of_long_text_ignoring_case_and_punctuation(toxicity):
    long_text = " ".join(random_words(50_000, 999))
    clean_score, toxic_score = toxicity.probabilities(
        pa.array([long_text, long_text + " “SNARKLE”!"])
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_toxicity_weights_are_sparse(toxicity):
    assert 0 < len(toxicity.features) < 50


@pytest.mark.parametrize("skipped", [0, 1, 2])
def test_learns_word_order_from_skip_grams(spark, skipped):
    def make_suffix(is_toxic, n):
        return ["you", *random_words(skipped, -n), "newt"][:: 1 if is_toxic else -1]

    model = fit_toxicity(*make_labelled_corpus(spark, make_suffix))
    toxic_score, clean_score = model.probabilities(
        pa.array([" ".join(make_suffix(label, 1_000)) for label in (True, False)])
    )
    assert toxic_score > 0.7 > clean_score


def test_detects_low_quality_text_with_unseen_words(spark, quality):
    docs = documents(
        spark,
        [
            (0, [f"w9{word[1:]}#%!" for word in random_words(30, 7)]),
            (1, random_words(30, 777)),
        ],
    )
    scores = dict(collect_rows(docs.select("doc_id", quality.score("text"))))
    assert scores[0] < 0.3 < scores[1]


@pytest.mark.parametrize(
    "name, kind", [("toxicity", ToxicityModel), ("quality", QualityModel)]
)
def test_edge_case_scores_are_stable_across_batch_sizes_and_reload(
    spark, request, setting, tmp_path, name, kind
):
    model = request.getfixturevalue(name)
    docs = make_edge_case_documents(spark)
    expected = collect_rows(docs.coalesce(1).select("doc_id", model.score("text")))
    assert len(expected) == docs.count() and all(
        0 <= score <= 1 for _, score in expected
    )
    assert dict(expected)[0] == dict(expected)[1] == dict(expected)[2]
    model.save(spark, str(tmp_path / "model"))
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    assert_same_rows(
        docs.select("doc_id", kind.load(spark, str(tmp_path / "model")).score("text")),
        expected,
    )


def test_filters_preserve_columns_and_avoid_shuffle(spark, toxicity, quality):
    rows = [
        (0, " ".join(random_words(30, 1)), 7),
        (1, " ".join(random_words(30, 2)) + " snarkle", 8),
        (2, None, 9),
    ]
    docs = dataframe_from_rows(spark, rows, "doc_id long, text string, score int")
    filtered = filter_toxic_documents(
        drop_low_quality(docs, quality, 0.3), toxicity, 0.7
    )
    assert collect_rows(filtered) == rows[:1]
    assert "Exchange" not in filtered._jdf.queryExecution().executedPlan().toString()
    assert (
        filter_toxic_documents(
            drop_low_quality(docs.limit(0), quality, 0.3), toxicity, 0.7
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "fit, settings",
    [(fit_toxicity, ToxicitySettings()), (fit_quality, QualitySettings(buckets=999))],
)
def test_fit_handles_edge_cases_and_is_independent_of_partitioning(
    spark, fit, settings
):
    settings, probe = replace(settings, min_steps=200), documents(
        spark, [(0, "w1 w2 snarkle")]
    )

    def fit_and_score(docs, labels_df):
        return probe.select(fit(docs, labels_df, settings).score("text")).first()[0]

    assert fit_and_score(documents(spark, []), labels(spark, [])) == 0.5
    assert (
        0 <= fit_and_score(documents(spark, [(0, None)]), labels(spark, [(0, 1)])) <= 1
    )
    edge_case_labels = labels(
        spark, [(None, 1), (500, None), *((n, n % 2) for n in range(20))]
    )
    assert 0 <= fit_and_score(make_edge_case_documents(spark), edge_case_labels) <= 1
    baseline, repartitioned = (
        fit_and_score(
            *make_labelled_corpus(
                spark, lambda label, _: ["snarkle"] * label, num_partitions
            )
        )
        for num_partitions in (1, 7)
    )
    assert baseline == repartitioned


def test_sampling_respects_limits_without_duplicates_or_truncation(spark):
    docs = documents(spark, [(n, "x" * 100) for n in range(50)] * 2).withColumn(
        "label", F.lit("unrelated")
    )
    labels_df = labels(spark, [(n, n % 3) for n in range(50)] * 2)
    assert (
        sample_labelled_documents(docs, labels_df, SampleLimits(1_000, 10**6)).count()
        == 34
    )
    assert (
        sample_labelled_documents(docs, labels_df, SampleLimits(10, 10**6)).count()
        == 10
    )
    assert [
        len(text)
        for _, text, _ in collect_rows(
            sample_labelled_documents(docs, labels_df, SampleLimits(10, 450))
        )
    ] == [100] * 4
