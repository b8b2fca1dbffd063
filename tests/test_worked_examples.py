"""Small test cases with hand-computed expected results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.functions.labels import label_polarity, label_threshold
from tonebridge.functions.scores import cross_entropy
from tonebridge.operators import encoding, metrics
from tonebridge.operators.vocabulary import add_special_tokens
from tonebridge.plans.literals import dataframe_from_rows
from tonebridge.sources.tables import VECTOR_SCHEMA


def test_polarity_and_threshold_labels(spark):
    ratings_df = dataframe_from_rows(
        spark, zip([1.0, 3.0, 5.0, None, math.nan]), "stars double"
    )
    labels = collect_rows(
        ratings_df.select(label_polarity("stars"), label_threshold("stars"))
    )
    assert labels == [(0, 0), (None, 1), (1, 1), (None, 1), (None, 1)]


def test_special_tokens_encoding_and_padding(spark):
    words = [
        (0, "</s>", [1.0, 1.0]),
        (1, "good", [1.0, 0.0]),
        (2, "bad", [0.0, 1.0]),
        (3, "great", [2.0, 0.0]),
    ]
    vocabulary_df, special_ids = add_special_tokens(
        dataframe_from_rows(spark, words, VECTOR_SCHEMA)
    )
    assert special_ids == {"<s>": 4, "</s>": 0, "<pad>": 5, "<unk>": 6}
    docs_df = dataframe_from_rows(
        spark, [(0, ["good", "Good"]), (0, [])], "batch_id int, tokens array<string>"
    )
    encoded_df = encoding.encode_tokens(docs_df, vocabulary_df, special_ids)
    assert sorted(collect_rows(encoded_df.select("ids"))) == [
        ([4, 0],),
        ([4, 1, 6, 0],),
    ]
    padded_df = encoding.pad_to_batch_max(encoded_df, special_ids["<pad>"])
    assert sorted(collect_rows(padded_df.select("ids", "true_length"))) == [
        ([4, 0, 5, 5], 2),
        ([4, 1, 6, 0], 4),
    ]


def test_accuracy_and_classification_report(spark):
    rows = zip(
        [1, 1, 1, 0, 0], (math.log(p / (1 - p)) for p in (0.9, 0.6, 0.5, 0.7, 0.1))
    )
    scored_df = dataframe_from_rows(spark, rows, "label int, logit double")
    strict, inclusive = (
        metrics.confusion_matrix(metrics.with_decisions(scored_df, rule))
        for rule in (False, True)
    )
    assert [
        metrics.with_accuracy(matrix).first().accuracy for matrix in (strict, inclusive)
    ] == [0.6, 0.8]
    stats = {
        "0": (1 / 2, 2),
        "1": (2 / 3, 3),
        "macro": (7 / 12, 5),
        "weighted": (0.6, 5),
        "accuracy": (0.6, 5),
    }
    expected = [
        (name, score, score, score, support) for name, (score, support) in stats.items()
    ]
    assert_same_rows(metrics.classification_report(strict), expected)


def test_cross_entropy_is_finite_for_extreme_logit(spark):
    df = dataframe_from_rows(
        spark, [(0.0, 1), (2.0, 1), (2.0, 0), (-1000.0, 1)], "logit double, label int"
    )
    losses = [
        loss
        for (loss,) in collect_rows(df.select(cross_entropy("logit", F.col("label"))))
    ]
    assert losses == pytest.approx([0.693147, 0.126928, 2.126928, 1000], abs=1e-6)
