"""Quality scores from supervised subword embeddings.

A document is the mean of learned vectors for its hashed words, word bigrams and character n-grams; a softmax
layer turns that mean into class probabilities (Joulin et al., "Bag of Tricks for Efficient Text Classification",
2017). The model has a fixed size, so scoring is one pass over the corpus with no shuffle.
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
    TokenizedTexts,
    map_text_slices,
    iter_text_slices,
    remaining_lengths,
    ngram_hashes,
)
from tonebridge.plans.arrays import ArrowColumn, from_matrix, concat_ranges, to_matrix

CLASSES = 2
CHARACTER_GRAMS = (3, 4)
SPACE = ord(" ")


@dataclass(frozen=True)
class QualitySettings:
    """Settings for training ``buckets`` x ``dimensions`` embeddings. The learning rate decays linearly to zero."""

    sample: SampleLimits = SampleLimits(rows=10_000, text_bytes=32 << 20)
    buckets: int = 1 << 18
    dimensions: int = 8
    learning_rate: float = 1.0
    epochs: int = 4
    min_steps: int = 10_000


@dataclass(frozen=True)
class QualityModel:
    """Classifier weights: one ``output`` vector per class and one ``embeddings`` vector per hash bucket."""

    output: np.ndarray
    embeddings: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> QualityModel:
        """Build a model from indexed vectors, class vectors first. An empty table gives a model that predicts 0.5."""
        vectors = (
            to_matrix(table.sort_by("number")["vector"])
            if len(table)
            else np.zeros((CLASSES + 1, 1), np.float32)
        )
        return cls(vectors[:CLASSES], vectors[CLASSES:])

    def to_arrow(self) -> pa.Table:
        vectors = np.concatenate([self.output, self.embeddings])
        return pa.table(
            {"number": np.arange(len(vectors)), "vector": from_matrix(vectors)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        return cls.from_arrow(spark.read.parquet(path).toArrow())

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.to_arrow()).write.parquet(path)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null texts and texts without words score 0.

        Each text is loaded in full regardless of length, using tens of times its size in memory.
        """
        # The output layer is linear, so it can be applied to each bucket before the mean is taken.
        bucket_margins = self.embeddings @ (self.output[1] - self.output[0])
        return map_text_slices(
            text,
            lambda texts: pa.array(_predict_probabilities(texts, bucket_margins)),
            "double",
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a model on ``documents`` (``doc_id, text``) and ``labels`` (``doc_id, label``; 1 is high quality).

    ``settings.sample`` limits the rows used; see ``sample_labelled_documents`` for null and duplicate handling.
    The same rows produce the same model on any cluster.
    """
    sample = sample_labelled_documents(documents, labels, settings.sample)
    schema = "number long, vector array<float>"
    return QualityModel.from_arrow(
        fit_on_executor(
            sample, lambda texts, targets: _fit(texts, targets, settings), schema
        )
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``, with all columns. Rows are scored independently."""
    return documents.filter(model.score("text") >= threshold)


class _Features:
    """Hashed features for a batch of texts. Character n-grams are computed once per distinct word."""

    def __init__(self, texts: ArrowColumn, buckets: int) -> None:
        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return (
                (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            ).view(np.int64)

        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        self.owners = words.owners()
        bigram_starts = np.flatnonzero(remaining_lengths(words.counts) > 1)
        # All repeated-word bigrams share one hash, so the model learns repetition independently of the word.
        bigrams = np.where(
            hashes[bigram_starts] == hashes[bigram_starts + 1],
            np.uint64(0),
            ngram_hashes(hashes, 2)[bigram_starts],
        )
        self.gram_owners = np.concatenate([self.owners, self.owners[bigram_starts]])
        self.grams = to_buckets(np.concatenate([hashes, bigrams]))

        encoded = pc.dictionary_encode(pa.array(hashes))
        self.entries = encoded.indices.to_numpy().astype(np.intp)
        word_indices = np.empty(len(encoded.dictionary), np.intp)
        word_indices[self.entries] = np.arange(len(hashes))
        self.subword_entries, subwords = _character_grams(
            words.data, words.starts[word_indices], words.ends[word_indices]
        )
        self.subwords = to_buckets(subwords)
        self.subword_counts = np.bincount(
            self.subword_entries, minlength=len(word_indices)
        )

    def means(self, values: np.ndarray, num_texts: int) -> np.ndarray:
        """Return the mean of ``values`` over each text's features, or ``-inf`` for a text with no features."""
        word_totals = np.bincount(
            self.subword_entries, values[self.subwords], len(self.subword_counts)
        )
        totals = np.bincount(self.gram_owners, values[self.grams], num_texts)
        totals += np.bincount(self.owners, word_totals[self.entries], num_texts)
        counts = np.bincount(self.owners, self.subword_counts[self.entries], num_texts)
        counts += np.bincount(self.gram_owners, minlength=num_texts)
        return np.where(counts > 0, totals / counts.clip(1), -np.inf)

    def bags(self, num_texts: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct buckets and the feature count in each."""
        lengths = self.subword_counts[self.entries]
        offsets = np.cumsum(self.subword_counts) - self.subword_counts
        text_indices = np.concatenate(
            [self.gram_owners, np.repeat(self.owners, lengths)]
        )
        buckets = np.concatenate(
            [self.grams, self.subwords[concat_ranges(offsets[self.entries], lengths)]]
        )
        pairs, counts = np.unique(text_indices << 32 | buckets, return_counts=True)
        boundaries = np.searchsorted(pairs >> 32, np.arange(1, num_texts))
        downcast_counts = (
            chunk.astype(np.min_scalar_type(chunk.max(initial=0)))
            for chunk in np.split(counts, boundaries)
        )
        return list(zip(np.split(pairs.astype(np.int32), boundaries), downcast_counts))


def _character_grams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every character n-gram, in word order. Words are space-padded on both ends."""
    lengths = ends - starts
    padded = np.full(lengths.sum() + len(lengths) + 1, SPACE, np.uint8)
    padded[concat_ranges(np.cumsum(lengths + 1) - lengths, lengths)] = data[
        concat_ranges(starts, lengths)
    ]
    characters = np.frombuffer(
        padded.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    widths = np.diff(np.flatnonzero(characters == SPACE))
    within_word = remaining_lengths(widths)[:, None] + 1 >= CHARACTER_GRAMS
    hashes = np.stack(
        [ngram_hashes(characters, size)[:-1] for size in CHARACTER_GRAMS], axis=1
    )
    counts = (widths[:, None] + 2 - CHARACTER_GRAMS).clip(0).sum(axis=1)
    return np.repeat(np.arange(len(widths)), counts), hashes[within_word]


def _predict_probabilities(
    texts: ArrowColumn, bucket_margins: np.ndarray
) -> np.ndarray:
    margins = _Features(texts, len(bucket_margins)).means(bucket_margins, len(texts))
    return np.exp(-np.logaddexp(0, -margins))


def _fit(texts: ArrowColumn, labels: np.ndarray, settings: QualitySettings) -> pa.Table:
    bags = [
        bag
        for chunk in iter_text_slices(texts)
        for bag in _Features(chunk, settings.buckets).bags(len(chunk))
    ]
    rng = np.random.default_rng(settings.sample.seed)
    shape = (settings.buckets, settings.dimensions)
    embeddings = (rng.uniform(-1, 1, shape) / settings.dimensions).astype(np.float32)
    output = np.zeros((CLASSES, settings.dimensions), np.float32)

    order = shuffled_epoch_indices(
        len(bags), max(settings.epochs * len(bags), settings.min_steps), rng
    )
    for step, index in enumerate(order):
        buckets, counts = bags[index]
        vectors = embeddings.take(buckets, axis=0)
        weights = (counts / counts.sum()).astype(np.float32)
        mean = weights @ vectors
        logits = output @ mean
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[index]] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        embeddings[buckets] = vectors - np.outer(weights, error @ output)
        output -= np.outer(error, mean)
    return QualityModel(output, embeddings).to_arrow()
