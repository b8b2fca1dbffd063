from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    mutate_words,
    make_edge_case_documents,
    random_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.llm import near_duplicates, queries
from tonebridge.llm.components import connected_components
from tonebridge.llm.minhash import Similarity
from tonebridge.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tonebridge.plans.literals import dataframe_from_rows


def assert_matches_brute_force(df):
    expected = brute_force.expected_near_duplicate_rows(
        collect_rows(df.select("doc_id", "text"))
    )
    assert_same_rows(near_duplicate_groups(df), expected)
    return expected


def test_near_duplicate_documents_query_matches_brute_force(spark, corpus_dir, sql):
    expected = brute_force.expected_near_duplicate_rows(
        sql("SELECT doc_id, text FROM documents")
    )
    assert_same_rows(queries.near_duplicate_documents(spark, corpus_dir), expected)


def test_handles_edge_cases_and_empty_input(spark):
    assert_matches_brute_force(
        make_edge_case_documents(spark).withColumns(
            {"group": F.lit(1), "kept": F.lit(2), "digest": F.lit(3)}
        )
    )
    assert_matches_brute_force(documents(spark, []))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    at_threshold = random_words(104, 1)
    below_threshold = random_words(105, 2)
    chain = random_words(400, 3)
    rows = [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:79],
        *(chain[start : start + 100] for start in range(290, -1, -10)),
    ]
    groups = {
        row[0]: row[2]
        for row in assert_matches_brute_force(documents(spark, enumerate(rows)))
    }
    assert [groups[n] for n in range(len(rows))] == [0, 0, 2, 3] + [4] * 30


def test_finds_all_matches_in_oversized_buckets(
    spark, monkeypatch, setting, either_lookup
):
    monkeypatch.setattr(near_duplicates, "HOME_TEXTS", 4)
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 16)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    base = random_words(150, 1)
    template = random_words(100, 2)
    templated_texts = [template + random_words(22, 100 + n) for n in range(120)]
    texts = [
        *(mutate_words(base, 1 + n % 7, n) for n in range(200)),
        *[base] * 200,
        *templated_texts,
    ]
    texts += [mutate_words(words, 2, n) for n, words in enumerate(templated_texts[:40])]
    random.Random(0).shuffle(texts)
    assert (
        100
        < sum(
            row[3]
            for row in assert_matches_brute_force(documents(spark, enumerate(texts)))
        )
        < 300
    )


@pytest.fixture
def tiled_members(monkeypatch):
    """Capture the bucket members that reach the tiled comparison stage."""
    original_with_seekers = near_duplicates._with_seekers
    members = []

    def spy(*args):
        result_df = original_with_seekers(*args)
        members.extend(result_df.collect())
        return result_df

    monkeypatch.setattr(near_duplicates, "_with_seekers", spy)
    monkeypatch.setattr(near_duplicates, "HOME_TEXTS", 8)
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 32)
    return members


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, tiled_members):
    pages = [
        (n, random_words(100, 0) + random_words(17 + n % 20, 1 + n)) for n in range(600)
    ]
    assert all(
        row[3] for row in collect_rows(near_duplicate_groups(documents(spark, pages)))
    )
    assert all(member.n_members <= 8 for member in tiled_members)


def test_only_bare_template_probes_large_buckets_and_matches_pages_at_threshold(
    spark, tiled_members
):
    pages = [
        (n, random_words(100, 0) + random_words(n and 28 + n % 8, 1 + n))
        for n in range(401)
    ]
    duplicate_ids = [
        row[0]
        for row in assert_matches_brute_force(documents(spark, pages))
        if not row[3]
    ]
    assert sorted(duplicate_ids) == [n for n in range(1, 401) if n % 8 <= 4]
    assert {
        member.doc_id
        for member in tiled_members
        if member.seeker and member.n_members > 50
    } == {0}


def test_keeps_one_row_per_group_and_preserves_all_columns(spark):
    first = " ".join(random_words(50, 1))
    second = " ".join(random_words(50, 2))
    rows = [
        (first, "a", 3),
        (first + " more", "b", 2),
        *[(second, "c", 5)] * 2,
        (None, "d", 6),
        (first, "e", None),
    ]
    deduplicated_df = drop_near_duplicates(
        dataframe_from_rows(spark, rows, "text string, kept string, doc_id long")
    )
    assert_same_rows(deduplicated_df, [rows[1], *rows[3:]])


@pytest.mark.parametrize("direction", [1, -1])
def test_tie_break_for_duplicate_ids_is_independent_of_row_order(spark, direction):
    rows = [(1, None, "z"), (1, "two", "a"), (1, "two", "b"), (1, "one", "c")]
    df = dataframe_from_rows(
        spark, rows[::direction], "doc_id long, text string, whole string"
    )
    deduplicated_df = drop_near_duplicates(
        df.withColumn("tags", F.create_map("whole", "text"))
    )
    assert collect_rows(deduplicated_df.drop("tags")) == [(1, "two", "b")]


def test_sequential_test_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    similarity = Similarity()
    texts = [
        " ".join(random_words(104, n)[:length])
        for n in range(2_000)
        for length in (104, 79, 39)
    ]
    signatures = similarity.sign(pa.array(texts))[1]
    base_indices = np.arange(0, len(texts), 3)
    agreement = (
        signatures[base_indices].view(np.uint16)
        == signatures[base_indices + 1].view(np.uint16)
    ).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.005)
    assert agreement.var() == pytest.approx(
        0.75 * 0.25 / (4 * similarity.bands), rel=0.15
    )
    assert (signatures[base_indices] == signatures[base_indices + 1]).any(axis=1).all()
    assert len(similarity.plausible(signatures, base_indices, base_indices + 1)) == len(
        base_indices
    )
    assert len(similarity.plausible(signatures, base_indices, base_indices + 2)) == 0
    assert (
        Similarity(miss_probability=0.01).fewest_matches[0]
        > similarity.fewest_matches[0]
    )


@pytest.mark.parametrize("links_per_task", [0, 20, 10_000])
def test_connected_components_on_path_star_and_random_edges(spark, links_per_task):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((1_500, 1_000 + n) for n in range(400))]
    edges += [tuple(rng.sample(range(2_000, 2_300), 2)) for _ in range(150)]
    expected = brute_force.find_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = dataframe_from_rows(
        spark, [*edges, *edges[:9], (7_000, 7_000), (None, 1)], "a long, b long"
    )
    assert_same_rows(connected_components(edges_df, links_per_task), expected.items())
