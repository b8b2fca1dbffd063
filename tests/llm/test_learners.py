"""Check both learners against scalar implementations of the published update rules. The texts are synthetic."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import random_words
from tonebridge.llm import quality, toxicity
from tonebridge.llm.examples import shuffled_epoch_indices

LABELS = np.array([int(n % 3 == 0) for n in range(24)])
TEXTS = pa.array(
    [
        " ".join([word[-1] for word in random_words(6, n)] + ["snarkle"] * LABELS[n])
        for n in range(24)
    ]
)


def test_toxicity_fit_matches_ftrl_proximal():
    settings = toxicity.ToxicitySettings(
        alpha=0.5, l1=0.1, dropout=0.0, epochs=4, min_steps=1
    )
    features, examples = toxicity._index_features(TEXTS)
    x = toxicity._feature_values(features, examples, LABELS, settings).tolist()
    l1 = 4 * settings.l1
    l2 = 4 * settings.l2
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i):
        thresholded = 0 if abs(z[i]) <= l1 else z[i] - math.copysign(l1, z[i])
        return -thresholded / ((settings.beta + math.sqrt(n[i])) / settings.alpha + l2)

    def predict_proba(example):
        return 1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in example)))

    for index in shuffled_epoch_indices(
        24, 96, np.random.default_rng(settings.sample.seed)
    ):
        error = (predict_proba(examples[index]) - LABELS[index]) * (
            1 if LABELS[index] else settings.clean_weight
        )
        for i in examples[index]:
            gradient = error * x[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / settings.alpha * compute_weight(i)
            n[i] += gradient**2

    model = toxicity.ToxicityModel.from_arrow(toxicity._fit(TEXTS, LABELS, settings))
    assert model.features.tolist() == [
        feature for i, feature in enumerate(features) if compute_weight(i)
    ]
    assert model.probabilities(TEXTS) == pytest.approx(
        list(map(predict_proba, examples)), abs=1e-5
    )


def test_quality_fit_matches_sgd_on_averaged_embeddings():
    settings = quality.QualitySettings(buckets=64, dimensions=3, epochs=20, min_steps=1)
    bags = [np.repeat(*bag).tolist() for bag in quality._Features(TEXTS, 64).bags(24)]
    rng = np.random.default_rng(settings.sample.seed)
    embeddings = (rng.uniform(-1, 1, (64, 3)) / 3).tolist()
    output_weights = [[0.0] * 3, [0.0] * 3]

    def forward(bag):
        hidden = [
            sum(embeddings[bucket][d] for bucket in bag) / len(bag) for d in range(3)
        ]
        exp_logits = [math.exp(math.sumprod(row, hidden)) for row in output_weights]
        return hidden, [exp_logit / sum(exp_logits) for exp_logit in exp_logits]

    for step, index in enumerate(shuffled_epoch_indices(24, 480, rng)):
        hidden, probabilities = forward(bags[index])
        errors = [
            (1 - step / 480) * (p - (label == LABELS[index]))
            for label, p in enumerate(probabilities)
        ]
        for d in range(3):
            for bucket in bags[index]:
                embeddings[bucket][d] -= math.sumprod(
                    errors, [row[d] for row in output_weights]
                ) / len(bags[index])
            for row, error in zip(output_weights, errors):
                row[d] -= error * hidden[d]

    model = quality.QualityModel.from_arrow(quality._fit(TEXTS, LABELS, settings))
    scores = quality._predict_probabilities(
        TEXTS, model.embeddings @ (model.output[1] - model.output[0])
    )
    assert (
        scores == pytest.approx([forward(bag)[1][1] for bag in bags], abs=1e-3)
        and np.ptp(scores) > 0.5
    )
