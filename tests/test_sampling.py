"""Tests that samples and splits are exactly sized, uniform and independent of partitioning."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.expected import Expected
from tonebridge.operators import sampling
from tonebridge.queries import corpora


def ids(df):
    return sorted(row.id for row in df.select("id").collect())


def held_out(df):
    return ids(df.filter(F.col("split") == "test"))


def make_labelled_df(spark, n_positive, n_negative):
    return spark.range(n_positive + n_negative).withColumn(
        "label", (F.col("id") < n_positive).cast("int")
    )


@pytest.mark.parametrize(
    ("n", "share", "expected"),
    [(0, 0.3, 0), (1, 0.1, 1), (30, 0.1, 3), (9, 0.0, 0), (9, 1.0, 9)],
)
def test_split_rounds_test_size_up(spark, n, share, expected):
    split_df = sampling.split_random(spark.range(n), ["id"], share, seed=1)
    assert split_df.count() == n and len(held_out(split_df)) == expected


@pytest.mark.parametrize("most_ranked", [100_000, 2])
def test_sample_takes_first_rows_in_hash_order_regardless_of_partitioning(
    spark, monkeypatch, most_ranked
):
    monkeypatch.setattr(sampling, "MAX_RANKED_ROWS", most_ranked)
    df = spark.range(2**40, 2**40 + 20_000)
    expected = ids(df.orderBy(sampling.random_sort_key(["id"], 7)).limit(6_000))
    assert (
        held_out(sampling.split_random(df.repartition(5), ["id"], 0.3, seed=7))
        == expected
    )
    assert ids(sampling.sample_n(df.coalesce(1), ["id"], 6_000, seed=7)) == expected
    assert abs(sum(n < 2**40 + 10_000 for n in expected) - 3_000) < 3 * math.sqrt(6_000)


def test_different_seeds_produce_different_samples(spark):
    first, second = (
        set(ids(sampling.sample_n(spark.range(1_000), ["id"], 100, seed)))
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 100 and len(first & second) < 30


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [((7, 3), {1: 2, 0: 1}), ((5, 5), {1: 1, 0: 2}), ((4, 0), {1: 2})],
)
def test_stratified_quotas_use_largest_remainder_with_ties_to_lower_label(
    spark, sizes, expected
):
    split_df = sampling.split_random(
        make_labelled_df(spark, *sizes), ["id"], 0.3, seed=17, stratify="label"
    )
    assert (
        Counter(row.label for row in split_df.collect() if row.split == "test")
        == expected
    )


@pytest.mark.parametrize(
    ("sizes", "most", "each"), [((50, 8), 20, 8), ((50, 30), 20, 20), ((50, 0), 20, 0)]
)
def test_balancing_is_capped_by_minority_class(spark, sizes, most, each):
    class_counts = Counter(
        row.label
        for row in sampling.balance_classes(
            make_labelled_df(spark, *sizes), ["id"], most, 17
        ).collect()
    )
    assert (class_counts[0], class_counts[1]) == (each, each)


def test_stratify_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="more than 64 classes"):
        sampling.split_random(spark.range(100), ["id"], 0.3, seed=1, stratify="id")


def test_three_way_split_samples_validation_set_from_non_test_rows(spark):
    split_df = sampling.split_three_ways(spark.range(101), ["id"], 0.1, 0.1, seed=12)
    assert Counter(row.split for row in split_df.collect()) == {
        "test": 11,
        "valid": 9,
        "train": 81,
    }


def test_chinese_corpus_sampling_splitting_and_balancing(spark, data_dir):
    reviews = {r.review_id: r for r in Expected(data_dir).zh_reviews}
    sampled = {
        review_id: content
        for review_id, content, _ in collect_rows(corpora.sample_n(spark, data_dir))
    }
    assert len(sampled) == min(100, len(reviews)) and all(
        reviews[n].content == sampled[n] for n in sampled
    )

    split_rows = collect_rows(corpora.split_random(spark, data_dir))
    assert sorted(n for n, _ in split_rows) == sorted(reviews)
    assert sum(split == "test" for _, split in split_rows) == -(-len(reviews) // 10)

    counts_by_file = Counter(r.source_file for r in reviews.values() if r.row_index)
    balanced_counts = Counter(
        label for *_, label in collect_rows(corpora.balance_classes(spark, data_dir))
    )
    assert balanced_counts == dict.fromkeys((0, 1), min(counts_by_file.values()))


def test_english_corpus_stratified_splitting_and_balancing(spark, data_dir):
    eligible = {
        (n, label, text)
        for n, text, label in collect_rows(corpora.prepare_reviews(spark, data_dir))
    }
    class_counts = Counter(label for _, label, _ in eligible)
    n_test = -(-3 * len(eligible) // 10)

    split_rows = collect_rows(corpora.split_stratified(spark, data_dir))
    test_counts = Counter(label for _, label, split in split_rows if split == "test")
    assert sorted(row[:2] for row in split_rows) == sorted(row[:2] for row in eligible)
    assert test_counts.total() == n_test and all(
        abs(test_counts[y] - n_test * class_counts[y] / len(eligible)) <= 0.5
        for y in class_counts
    )

    balanced_rows = collect_rows(corpora.prepare_balanced_reviews(spark, data_dir))
    assert set(balanced_rows) <= eligible and len(set(balanced_rows)) == len(
        balanced_rows
    )
    assert Counter(label for _, label, _ in balanced_rows) == dict.fromkeys(
        (0, 1), min(class_counts.values())
    )
