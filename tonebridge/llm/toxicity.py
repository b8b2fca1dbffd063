"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The optimizer is FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). It uses
per-coordinate learning rates, and L1 regularization keeps nearly all weights at exactly zero. The sparse model is
small enough to ship to every task, so scoring is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from tonebridge.llm.examples import (
    SampleLimits,
    fit_on_executor,
    sample_labelled_documents,
    shuffled_epoch_indices,
)
from tonebridge.llm.words import (
    MULTIPLIER,
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    map_text_slices,
    iter_text_slices,
    splitmix64,
    release_memory,
    remaining_lengths,
)
from tonebridge.plans.arrays import ArrowColumn, sorted_distinct

NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\p{L}\p{N}\p{M}]"
# Distance between the two words of a feature: unigrams, bigrams, and skip-grams that skip one or two words.
DISTANCES = (0, 1, 2, 3)
# Each distance has its own hash range, so the many rare word pairs cannot collide with an informative unigram.
RANGE_BITS = 22
BIAS_INDEX = len(DISTANCES) << RANGE_BITS


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters: ``alpha`` and ``beta`` control the learning rates; ``l1`` and ``l2`` are per-epoch penalties.

    When a feature is present, its value is the absolute log ratio of its frequencies in the two classes (Wang and
    Manning, "Baselines and Bigrams", 2012), smoothed by ``smoothing`` documents and, for word pairs, multiplied
    by ``pair_scale``. Each step applies feature dropout, so that rare insults get a weight even if they only
    co-occur with common ones. The rate decays from ``dropout`` to zero, so training ends on complete texts.
    Clean texts are by far the majority class, so they are down-weighted by ``clean_weight`` in the loss.
    """

    sample: SampleLimits = SampleLimits(rows=20_000, text_bytes=64 << 20)
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    smoothing: float = 5.0
    pair_scale: float = 0.25
    dropout: float = 0.5
    clean_weight: float = 0.25
    epochs: int = 3
    min_steps: int = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of nonzero weights, sorted by feature id. An empty model scores every text as 0.5."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> ToxicityModel:
        table = table.sort_by("feature")
        return cls(table["feature"].to_numpy(), table["weight"].to_numpy())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        return cls.from_arrow(spark.read.parquet(path).toArrow())

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(
            pa.table({"feature": self.features, "weight": self.weights})
        ).write.parquet(path)

    def probabilities(self, texts: ArrowColumn) -> np.ndarray:
        """Return the probability that each text is toxic."""
        feature_mask = np.zeros(BIAS_INDEX + 1, bool)
        feature_mask[self.features] = True
        row_idx, features = _distinct_features(texts, feature_mask)
        return _sigmoid(
            np.bincount(
                row_idx,
                self.weights[np.searchsorted(self.features, features)],
                len(texts),
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, without truncation. Null or empty texts use only the bias.

        Each text is loaded in full, which takes tens of times its size in memory.
        """
        return map_text_slices(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model on ``documents`` (``doc_id, text``) and ``labels`` (``doc_id, label``; 1 is toxic).

    ``settings.sample`` limits the training rows; see ``sample_labelled_documents`` for how nulls and duplicates
    are handled. Training is deterministic: the same rows give the same model on any cluster.
    """
    sample = sample_labelled_documents(documents, labels, settings.sample)
    weights_table = fit_on_executor(
        sample,
        lambda texts, targets: _fit(texts, targets, settings),
        "feature int, weight float",
    )
    return ToxicityModel.from_arrow(weights_table)


def filter_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, with all columns. Rows are scored independently."""
    return documents.filter(model.score("text") < threshold)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _distinct_features(
    texts: ArrowColumn, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature) pairs in ascending order, filtered by ``feature_mask`` if given."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_PUNCTUATION, " "
    )
    words = TokenizedTexts.of(normalized, NOT_ALPHANUMERIC)
    hashes = words.hashes()
    row_idx = words.owners()
    remaining = remaining_lengths(words.counts)
    feature_groups = [(np.arange(len(texts)), np.full(len(texts), BIAS_INDEX))]
    for range_id, distance in enumerate(DISTANCES):
        starts = np.flatnonzero(remaining > distance)
        gram_hashes = (
            splitmix64(hashes[starts] * MULTIPLIER + hashes[starts + distance])
            if distance
            else hashes
        )
        feature_groups.append(
            (
                row_idx[starts],
                range_id << RANGE_BITS
                | (gram_hashes >> np.uint64(64 - RANGE_BITS)).view(np.int64),
            )
        )
    if feature_mask is not None:
        feature_groups = [
            (rows[keep], features[keep])
            for rows, features in feature_groups
            for keep in [feature_mask[features]]
        ]
    pairs = sorted_distinct(
        np.concatenate([rows << 32 | features for rows, features in feature_groups])
    )
    return pairs >> 32, pairs.astype(np.int32)


def _index_features(texts: ArrowColumn) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the vocabulary (the bias plus features found in multiple texts) and each text as indices into it."""
    examples = []
    for batch in iter_text_slices(texts):
        row_idx, features = _distinct_features(batch)
        examples += np.split(
            features, np.searchsorted(row_idx, np.arange(1, len(batch)))
        )
    release_memory()
    doc_freq = np.zeros(BIAS_INDEX + 1, np.int32)
    doc_freq[BIAS_INDEX] = 1
    for example in examples:
        doc_freq[example] += 1
    in_vocab = doc_freq > 1
    # The document frequencies are no longer needed, so reuse their array for the vocabulary index.
    features = np.flatnonzero(in_vocab).astype(np.int32)
    vocab_idx = doc_freq
    vocab_idx[features] = np.arange(len(features), dtype=np.int32)
    for i, example in enumerate(examples):
        examples[i] = vocab_idx[example[in_vocab[example]]]
    return features, examples


def _feature_values(
    features: np.ndarray,
    examples: list[np.ndarray],
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> np.ndarray:
    counts = np.zeros((2, len(features)), np.float32)
    for example, label in zip(examples, labels):
        counts[label, example] += 1
    counts *= len(labels) / np.bincount(labels, minlength=2).clip(1)[:, None]
    # There are millions of features, so the arithmetic is done in place.
    counts += settings.smoothing
    values = counts[1] / counts[0]
    np.abs(np.log(values, out=values), out=values)
    values[np.count_nonzero(features < 1 << RANGE_BITS) :] *= settings.pair_scale
    values[-1] = 1
    return values


def _fit(
    texts: ArrowColumn, labels: np.ndarray, settings: ToxicitySettings
) -> pa.Table:
    features, examples = _index_features(texts)
    release_memory()
    values = _feature_values(features, examples, labels, settings)
    rng = np.random.default_rng(settings.sample.seed)
    order = shuffled_epoch_indices(
        len(labels), max(settings.epochs * len(labels), settings.min_steps), rng
    )
    # Revisiting an example adds no new evidence, so scale the penalties by the number of epochs.
    l1, l2 = (
        penalty * len(order) / len(labels) for penalty in (settings.l1, settings.l2)
    )
    # Per-coordinate FTRL state: the adjusted gradient sum (z) and the root of the sum of squared gradients (sqrt(n)).
    grad_sums, grad_norms = np.zeros((2, len(features)), np.float32)

    def compute_weights(coordinates: np.ndarray) -> np.ndarray:
        z = grad_sums[coordinates]
        return (z.clip(-l1, l1) - z) / (
            (settings.beta + grad_norms[coordinates]) / settings.alpha + l2
        )

    for example_idx, dropout_rate in zip(
        order, np.linspace(settings.dropout, 0, len(order))
    ):
        keep_mask = rng.random(len(examples[example_idx]), np.float32) >= dropout_rate
        keep_mask[-1] = True
        active_idx = examples[example_idx][keep_mask].astype(np.intp)
        weights = compute_weights(active_idx)
        inputs = values[active_idx]
        old_norms = grad_norms[active_idx]
        probability = float(_sigmoid(weights @ inputs))
        gradient = (
            probability - 1
            if labels[example_idx]
            else settings.clean_weight * probability
        ) * inputs
        grad_norms[active_idx] = new_norms = np.sqrt(old_norms**2 + gradient**2)
        grad_sums[active_idx] += (
            gradient - (new_norms - old_norms) / settings.alpha * weights
        )

    selected_idx = np.flatnonzero((grad_sums > l1) | (grad_sums < -l1))
    weights = compute_weights(selected_idx) * values[selected_idx]
    return pa.table(
        {
            "feature": features[selected_idx][weights != 0],
            "weight": weights[weights != 0],
        }
    )
