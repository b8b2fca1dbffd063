"""Tests for saving, loading and validating models."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.functions.text import tokenize_words
from tonebridge.models.affine import AffineMap
from tonebridge.models.classifier import InvalidModelError
from tonebridge.operators.scoring import (
    PRECISION_SETTING,
    EnglishScorer,
    TransferScorer,
)
from tonebridge.sources import model_store
from tonebridge.sources.files import read_json, write_json


@pytest.fixture
def saved(awkward, tmp_path):
    model_store.save_classifier(
        awkward.weights.stacked(awkward["zh_vectors"]), str(tmp_path)
    )
    return str(tmp_path)


def test_affine_map_round_trip_is_bit_exact(spark, tmp_path):
    mapping = AffineMap(
        np.random.default_rng(0).normal(size=(3, 5)), np.array([1 / 3, -0.0, 1e-300])
    )
    model_store.save_map(spark, mapping, str(tmp_path))
    loaded = model_store.load_map(spark, str(tmp_path))
    assert (loaded.weights.tobytes(), loaded.bias.tobytes()) == (
        mapping.weights.tobytes(),
        mapping.bias.tobytes(),
    )


def test_model_can_be_saved_to_its_source_path(spark, saved):
    model = model_store.load_classifier(spark, saved)
    vectors = collect_rows(model.vectors)
    model_store.save_classifier(replace(model, length=7), saved)
    reloaded = model_store.load_classifier(spark, saved)
    assert (reloaded.network, reloaded.length, reloaded.cap) == (
        model.network,
        7,
        60_000,
    )
    assert_same_rows(reloaded.vectors, vectors, tolerance=0)


def test_load_rejects_missing_model_or_wrong_model_type(spark, saved):
    with pytest.raises(InvalidModelError, match="no saved model"):
        model_store.load_map(spark, f"{saved}/nothing")
    with pytest.raises(InvalidModelError, match="is stacked, expected bilstm"):
        model_store.load_classifier(spark, saved, "bilstm")


def test_load_rejects_model_with_missing_tensor(spark, saved):
    tensors = model_store.load_classifier(spark, saved).tensors
    del tensors["top.u"]
    model_store.write_tensors(
        spark, tensors, f"{model_store.ModelVersions(spark, saved).folder()}/tensors"
    )
    with pytest.raises(InvalidModelError, match="top.u is missing"):
        model_store.load_classifier(spark, saved)


@pytest.mark.parametrize("shape", [[8, 3], [2, 8]])
def test_load_rejects_tensor_shape_mismatch(spark, saved, shape):
    manifest_path = f"{model_store.ModelVersions(spark, saved).folder()}/{model_store.MANIFEST_FILE}"
    manifest = read_json(spark, manifest_path)
    manifest["shapes"]["top.u"] = shape
    write_json(spark, manifest_path, manifest)
    with pytest.raises(InvalidModelError, match="top.u.*shape"):
        model_store.load_classifier(spark, saved)


def test_weight_table_is_validated_against_network_and_vectors(awkward):
    weights_df = awkward["model_weights"]
    vectors_df = awkward["en_vectors"]
    with pytest.raises(InvalidModelError, match="head.w is missing"):
        model_store.WeightTable(weights_df.filter("name != 'bilstm.head.w'")).bilstm(
            vectors_df
        )
    reversed_shape_df = weights_df.withColumn(
        "shape", F.expr("if(name = 'bilstm.bwd.w', reverse(shape), shape)")
    )
    with pytest.raises(InvalidModelError, match="bwd.w has shape"):
        model_store.WeightTable(reversed_shape_df).bilstm(vectors_df)
    with pytest.raises(
        InvalidModelError, match="vectors of length 6, but the word vectors have 2"
    ):
        awkward.weights.bilstm(vectors_df.withColumn("vector", F.slice("vector", 1, 2)))


def test_map_dimension_mismatch_fails_before_scoring(awkward):
    model = awkward.weights.bilstm(awkward["en_vectors"])
    with pytest.raises(
        ValueError, match="from 3 to 3 dimensions, but the vectors have 6 and 6"
    ):
        TransferScorer.through_map(
            model, AffineMap.identity(3), awkward["zh_vectors"], awkward["en_vectors"]
        )


def test_single_precision_scores_differ_within_tolerance(awkward, setting):
    def compute_scores():
        scorer = EnglishScorer(awkward.weights.bilstm(awkward["en_vectors"]))
        return collect_rows(
            scorer.score(awkward["en_reviews"], "review_text").select(
                "review_id", "probability"
            )
        )

    float64_scores = compute_scores()
    setting(PRECISION_SETTING, "single")
    assert (float32_scores := compute_scores()) != float64_scores
    assert_same_rows(float32_scores, float64_scores, tolerance=1e-5)


def test_transfer_scorer_as_trained_matches_english_scorer(awkward):
    model = awkward.weights.bilstm(awkward["en_vectors"].filter("word != '<unk>'"))
    transfer_df = TransferScorer(model, model.vectors, as_trained=True).score(
        awkward["en_reviews"], tokenize_words("review_text")
    )
    english_df = EnglishScorer(model).score(awkward["en_reviews"], "review_text")
    assert_same_rows(
        transfer_df.select("review_id", "logit"),
        collect_rows(english_df.select("review_id", "logit")),
    )
