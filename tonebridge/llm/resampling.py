"""Select documents that resemble a target corpus using importance resampling.

Both corpora are modelled as bags of hashed n-grams. A document's weight is the mean target-to-corpus log-likelihood
ratio of its n-grams (Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance Resampling",
2023). The model is broadcast to tasks as one small lookup array. Adding Gumbel noise turns sampling without
replacement into a top-k query. The cutoff is found with a selection algorithm, so only the sampled rows are sorted.

The texts are scanned twice, to count features and to compute weights, and are never shuffled. Counts are additive, so
a saved model can be updated with new documents or a new target without rescanning the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.llm.run_checksums import RunChecksums
from tonebridge.llm.selection import key_literal, kth_smallest
from tonebridge.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    map_text_slices,
    iter_text_slices,
    release_memory,
    remaining_lengths,
)
from tonebridge.plans.ordering import with_position
from tonebridge.plans.sizing import broadcast_if_small
from tonebridge.plans.workspace import materialize
from tonebridge.sources.commits import CommitLog

# Log values are stored as fixed-point integers (thousandths) so that sums are order-independent.
SCALE = 1_000


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for hashing space-joined n-grams of 1 to ``max_words`` words into ``buckets`` buckets with CRC-32.

    A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (n-gram length, bucket ids, n-gram count per text) in bounded chunks. Runs on executors."""
        checksums = RunChecksums()
        for words, n_overlap in TokenizedTexts.in_stretches(
            texts, NOT_ALPHANUMERIC, fold_case=True, overlap=self.max_words - 1
        ):
            remaining_words = remaining_lengths(words.counts)
            for ngram_length, ngram_crcs in zip(
                range(1, self.max_words + 1), checksums.of(words)
            ):
                ngram_ends = (
                    np.flatnonzero(remaining_words >= ngram_length) + ngram_length - 1
                )
                new_ends = ngram_ends[ngram_ends.searchsorted(n_overlap) :]
                ngrams_per_text = np.diff(
                    new_ends.searchsorted(np.cumsum(words.counts)), prepend=0
                )
                yield ngram_length, ngram_crcs[new_ends] % np.uint32(
                    self.buckets
                ), ngrams_per_text


@dataclass(frozen=True)
class SamplingSettings:
    """Settings for sampling ``percent``% of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must be from 0 to 100")


def bucket_counts(documents: DataFrame, features: FeatureSettings) -> np.ndarray:
    """Count the features of the ``text`` column per hash bucket. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for texts in (
            texts for batch in batches for texts in iter_text_slices(batch["text"])
        ):
            for _, buckets, _ in features.of(texts):
                totals += np.bincount(buckets, minlength=features.buckets)
        release_memory()
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    sums = (
        documents.select("text")
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[sums[0].to_numpy()] = sums[1].to_numpy()
    return counts


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """The ``bucket_counts`` of a corpus and its target. All likelihoods use add-one (Laplace) smoothing."""

    features: FeatureSettings
    corpus: np.ndarray
    target: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        target: DataFrame,
        features: FeatureSettings = FeatureSettings(),
    ) -> ImportanceModel:
        return cls(
            features,
            bucket_counts(documents, features),
            bucket_counts(target, features),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ImportanceModel:
        """Load the latest fully committed model from ``path``."""
        if not (saved := CommitLog(spark, path).latest()):
            raise FileNotFoundError(f"there is no importance model at {path}")
        return cls(
            FeatureSettings(**saved["features"]),
            np.array(saved["corpus"]),
            np.array(saved["target"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        commit_log = CommitLog(spark, path)
        counts = {"corpus": self.corpus.tolist(), "target": self.target.tolist()}
        commit_log.commit(
            commit_log.count(), {"features": asdict(self.features)} | counts
        )

    def with_documents(self, new_documents: DataFrame) -> ImportanceModel:
        """Return a model that includes ``new_documents``. Identical to a full refit, but reads only the new rows."""
        return replace(
            self, corpus=self.corpus + bucket_counts(new_documents, self.features)
        )

    def with_target(self, target: DataFrame) -> ImportanceModel:
        """Return a model with the same corpus counts and a new target."""
        return replace(self, target=bucket_counts(target, self.features))

    def gains(self) -> np.ndarray:
        """Return each bucket's target-to-corpus log-likelihood ratio in fixed point."""
        corpus_counts = self.corpus + 1
        target_counts = self.target + 1
        ratios = (
            target_counts
            * float(corpus_counts.sum())
            / (corpus_counts * float(target_counts.sum()))
        )
        return np.array(
            [math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64
        )

    def kl_reduction(self, sample: DataFrame) -> float:
        """Return the reduction in KL divergence, ``KL(target || corpus) - KL(target || sample)``, in nats.

        Use it to evaluate a sample before training on it. A uniform random sample scores about 0.
        """
        smoothed = (
            counts + 1
            for counts in (
                self.target,
                bucket_counts(sample, self.features),
                self.corpus,
            )
        )
        target_probs, sample_probs, corpus_probs = (
            counts / counts.sum() for counts in smoothed
        )
        return float(target_probs @ np.log(sample_probs / corpus_probs))


def importance_weights(documents: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return ``doc_id, n_words, n_features, weight`` for each row.

    ``weight`` is the mean log-likelihood ratio of the row's features, rounded down, or 0 if it has no features.
    """
    log_ratios = documents.sparkSession.sparkContext.broadcast(model.gains())
    features = model.features

    def compute_weights(texts: pa.Array) -> pa.Array:
        log_ratio_sums = np.zeros(len(texts), np.int64)
        counts = np.zeros((features.max_words, len(texts)), np.int64)
        for ngram_length, buckets, ngrams_per_text in features.of(texts):
            log_ratio_sums += np.diff(
                np.cumsum(np.append(0, log_ratios.value[buckets]))[
                    np.cumsum(ngrams_per_text)
                ],
                prepend=0,
            )
            counts[ngram_length - 1] += ngrams_per_text
        columns = counts[0], sum(counts), log_ratio_sums // sum(counts).clip(1)
        return pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])

    weight_struct = map_text_slices(
        "text", compute_weights, "struct<n_words: long, n_features: long, weight: long>"
    )
    return documents.select(
        F.col("doc_id").cast("long"), weight_struct.alias("weighed")
    ).select("doc_id", "weighed.*")


def importance_ranks(
    documents: DataFrame,
    target: DataFrame,
    sampling: SamplingSettings = SamplingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return ``doc_id, n_features, weight, score, rank`` for every row of ``documents`` (``doc_id, text``).

    ``score`` is the weight plus noise that depends only on the seed and the id. Sampled rows are ranked from 1 by
    descending score, with ties broken by ascending id, nulls last. All other rows have a null rank.

    Null text in either table is treated as empty, and very long text is processed in chunks. Rows with a null id are
    included. Duplicate rows are counted and ranked separately, so the cutoff may fall between them. An empty target
    has a uniform distribution over the buckets, and empty ``documents`` yields no rows. Other columns are ignored.
    """
    return rank_weights(
        importance_weights(documents, ImportanceModel.fit(documents, target, features)),
        sampling,
    )


def rank_weights(
    weights: DataFrame, sampling: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Compute ``importance_ranks`` from ``importance_weights``. Resampling from stored weights reads no text."""
    scored = weights.withColumn("score", F.col("weight") + _gumbel_noise(sampling.seed))
    sort_exprs = {
        "_shortfall": -F.col("score"),
        "_id": F.coalesce("doc_id", F.lit((1 << 63) - 1)),
        "_row": F.monotonically_increasing_id()
        + F.shiftleft(F.isnull("doc_id").cast("long"), 62),
    }
    scored = materialize(scored.withColumns(sort_exprs))
    sort_key = list(sort_exprs)
    is_eligible = F.col("n_words") >= sampling.min_words
    is_sampled = F.lit(False)
    if sample_size := sampling.percent * scored.filter(is_eligible).count() // 100:
        is_sampled = is_eligible & (
            F.struct(*sort_key)
            <= key_literal(
                sort_key,
                kth_smallest(scored.filter(is_eligible).select(sort_key), sample_size),
            )
        )
    sampled = with_position(scored.filter(is_sampled), sort_key, "rank").withColumn(
        "rank", F.col("rank") + 1
    )
    all_rows = sampled.unionByName(scored.filter(~is_sampled), allowMissingColumns=True)
    return all_rows.select("doc_id", "n_features", "weight", "score", "rank")


def resample(
    documents: DataFrame,
    target: DataFrame,
    sampling: SamplingSettings = SamplingSettings(),
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Filter ``documents`` to the ids sampled by ``importance_ranks``, keeping all columns."""
    ranks = importance_ranks(documents, target, sampling, features)
    sampled_ids = materialize(
        ranks.filter(F.isnotnull("rank")).select("doc_id").distinct()
    )
    return documents.join(broadcast_if_small(sampled_ids), "doc_id", "left_semi").to(
        documents.schema
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.ln(-F.ln(uniform)))
