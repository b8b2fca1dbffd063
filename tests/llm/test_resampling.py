from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import extract_terms
from tests.llm.corpora import documents, make_edge_case_documents, random_words
from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.llm import queries, selection
from tonebridge.llm.resampling import (
    SamplingSettings,
    FeatureSettings,
    ImportanceModel,
    importance_ranks,
    importance_weights,
    rank_weights,
    resample,
)
from tonebridge.llm.run_checksums import RunChecksums
from tonebridge.llm.words import TokenizedTexts
from tonebridge.plans.literals import dataframe_from_rows


def reference_ranks(
    rows, target_texts, sampling=SamplingSettings(), features=FeatureSettings()
):
    def hash_ngrams(text):
        words = extract_terms(text)
        ngrams = (
            words[start : start + n]
            for n in range(1, features.max_words + 1)
            for start in range(len(words) - n + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams
        ]

    doc_buckets = [hash_ngrams(text) for _, text in rows]
    raw_counts, target_counts = (
        Counter(b for buckets in corpus for b in buckets)
        for corpus in (doc_buckets, map(hash_ngrams, target_texts))
    )
    n_raw = raw_counts.total() + features.buckets
    n_target = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            )
        )
        for b in raw_counts
    }
    eligible, ineligible = [], []
    for (doc_id, text), buckets in zip(rows, doc_buckets):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"{sampling.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        (
            eligible if len(extract_terms(text)) >= sampling.min_words else ineligible
        ).append((doc_id, len(buckets), weight, score))
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    sample_size = sampling.percent * len(eligible) // 100
    return [
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible + ineligible, 1)
    ]


def test_resampled_documents_query_matches_reference(spark, corpus_dir, sql):
    target_texts = [text for text, in sql("SELECT text FROM benchmark")]
    result_df = queries.resampled_documents(spark, corpus_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_same_rows(
        result_df,
        reference_ranks(sql("SELECT doc_id, text FROM documents"), target_texts),
    )
    assert_same_rows(result_df, sql(queries.RESAMPLED_DOCUMENTS_SQL))


@pytest.mark.parametrize(
    "target, draw, features",
    [
        (
            ["again AGAIN one", None, ""],
            SamplingSettings(60, 0, 1),
            FeatureSettings(3, 97),
        ),
        ([], SamplingSettings(100), FeatureSettings(1, 5_000)),
    ],
)
def test_handles_edge_cases_conflicting_columns_and_empty_target(
    spark, target, draw, features
):
    edge_case_df = make_edge_case_documents(spark)
    conflicting_df = edge_case_df.withColumns(
        {
            name: F.lit("unrelated")
            for name in ("score", "rank", "weight", "weighed", "_row")
        }
    )
    result_df = importance_ranks(
        conflicting_df, documents(spark, enumerate(target)), draw, features
    )
    assert_same_rows(
        result_df, reference_ranks(collect_rows(edge_case_df), target, draw, features)
    )


@pytest.mark.parametrize("copies", [0, 3, 1_001])
def test_sample_size_is_exact_when_all_rows_tie(spark, copies):
    rows = [(5, " ".join(random_words(20, 0)))] * copies
    assert_same_rows(
        importance_ranks(documents(spark, rows), documents(spark, [])),
        reference_ranks(rows, []),
    )


def test_resample_favors_rows_similar_to_target_and_preserves_all_columns(spark):
    rows = [
        (
            n,
            [
                f"{'near' if n < 50 else 'far'}{word[-1]}"
                for word in random_words(40, n)
            ],
        )
        for n in range(200)
    ]
    corpus_df = documents(spark, rows).select(F.lit(1).alias("a.b"), "text", "doc_id")
    sampled_df = resample(corpus_df, documents(spark, rows[:50] * 20))
    assert (
        sampled_df.columns == corpus_df.columns
        and sampled_df.count() == 50
        and sampled_df.filter("doc_id < 50").count() >= 45
    )


@pytest.mark.parametrize("k", [1, 38, 120])
def test_kth_smallest_converges_to_exact_key(spark, monkeypatch, k):
    monkeypatch.setattr(selection, "LAST_KEYS", 0)
    keys = [(n % 3 - 1, n**9 * (-1) ** n) for n in range(120)]
    assert (
        selection.kth_smallest(dataframe_from_rows(spark, keys, "a long, b long"), k)
        == sorted(keys)[k - 1]
    )


@pytest.mark.parametrize("seed", range(20))
def test_pivot_discards_at_least_a_quarter_of_keys_for_any_partitioning(seed):
    rng = random.Random(seed)
    keys = sorted(range(1_000), key=lambda key: key + rng.gauss(0, seed**2))
    boundaries = sorted(
        {0, 1_000, *(int(1_000 * rng.random() ** 6) for _ in range(12))}
    )
    partitions = [
        sorted(keys[start:end]) for start, end in zip(boundaries, boundaries[1:])
    ]
    (pivot,) = selection.weighted_median(
        [
            ((partition[len(partition) // 2],), len(partition))
            for partition in partitions
        ]
    )
    assert min(pivot + 1, 1_000 - pivot) >= 250


def test_ngram_checksums_match_zlib_across_word_lengths():
    rng = random.Random(0)
    words = [
        rng.randbytes(length).replace(b" ", b"\0")
        for length in rng.sample([*range(1, 70)] * 5, 345)
    ]
    actual = RunChecksums().of(TokenizedTexts.of(pa.array([b"  ".join(words)]), b" "))
    for length, checksums in zip(range(1, 5), actual):
        expected = [
            zlib.crc32(b" ".join(words[end - length : end]))
            for end in range(length, len(words) + 1)
        ]
        assert checksums[length - 1 :].tolist() == expected


def test_saved_model_can_be_updated_with_new_documents_and_target(spark, tmp_path):
    rows = [
        (
            n,
            " ".join(
                f"{'near' if n % 4 else 'far'}{word[-1]}"
                for word in random_words(40, n)
            ),
        )
        for n in range(80)
    ]
    corpus_df = documents(spark, rows)
    target_df = documents(spark, rows[::4])
    features = FeatureSettings(2, 500)
    with pytest.raises(FileNotFoundError):
        ImportanceModel.load(spark, str(tmp_path))
    ImportanceModel.fit(
        documents(spark, rows[:30]), documents(spark, []), features
    ).save(spark, str(tmp_path))
    model = (
        ImportanceModel.load(spark, str(tmp_path))
        .with_documents(documents(spark, rows[30:]))
        .with_target(target_df)
    )
    expected = reference_ranks(rows, [text for _, text in rows[::4]], features=features)
    assert_same_rows(rank_weights(importance_weights(corpus_df, model)), expected)
    assert model.kl_reduction(target_df) > model.kl_reduction(corpus_df) == 0
