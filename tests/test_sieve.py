"""Tests for the cosine prefilter that cheaply prunes candidates in exact nearest-neighbour search."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support.compare import assert_same_rows
from tests.test_alignment import make_cosine_index, make_word_table
from tonebridge.operators import neighbours
from tonebridge.operators.sieve import CosinePrefilter


def make_anisotropic_vectors(count, seed):
    """Return random 40-dimensional unit vectors with much higher variance along some axes than others."""
    vectors = np.random.default_rng(seed).normal(size=(count, 40)) * 0.92 ** np.arange(
        40
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "least, most_reached", [(-1.0, 1), (0.3, 1), (0.9, 0.01), (1.0, 0.01)]
)
def test_prefilter_with_arbitrary_axes_emits_each_similar_pair_once(
    least, most_reached
):
    queries = make_anisotropic_vectors(700, 1)
    targets = make_anisotropic_vectors(900, 2)
    targets[:10] = queries[-10:]
    prefilter = CosinePrefilter(
        np.linalg.qr(make_anisotropic_vectors(20, 3).T)[0], least
    )
    pair_counts = np.zeros((700, 900), int)
    projections = (
        prefilter.outline(vectors, vectors.astype(np.float32))
        for vectors in (queries, targets)
    )
    for rows, columns in prefilter.narrow(
        [(np.arange(700), np.arange(900))], *projections, 1e-5
    ):
        pair_counts[np.ix_(rows, columns)] += 1
    assert pair_counts[queries @ targets.T >= least - neighbours.TIE].all()
    assert pair_counts.max() == 1 and pair_counts.mean() <= most_reached


def test_prefilter_is_chosen_only_when_queries_have_similar_targets():
    queries = make_anisotropic_vectors(300, 1)
    targets = make_anisotropic_vectors(300, 2)
    assert (
        CosinePrefilter.choose(queries, targets, np.full(300, 0.95)).axes.shape[1] < 20
    )
    assert CosinePrefilter.choose(queries, targets, np.full(300, 0.2)) is None


@pytest.mark.parametrize("k", [1, 2])
def test_prefiltered_search_is_exact_and_uses_full_scan_only_for_queries_without_similar_targets(
    spark, monkeypatch, nothing_fits_broadcast, k
):
    original_search = neighbours.in_broadcast_blocks
    query_counts = []

    def search_spy(queries_df, *args, **kwargs):
        query_counts.append(queries_df.count())
        return original_search(queries_df, *args, **kwargs)

    monkeypatch.setattr(neighbours, "in_broadcast_blocks", search_spy)
    monkeypatch.setattr(neighbours, "SIFTED_QUERIES", 1)
    queries = np.vstack([make_anisotropic_vectors(299, 1), np.zeros(40)])
    similar_targets = queries[:270] + 0.1 * make_anisotropic_vectors(270, 2)
    targets = np.vstack(
        [
            make_anisotropic_vectors(200, 3),
            similar_targets,
            2 * similar_targets[:260],
            np.zeros(40),
        ]
    )
    index = make_cosine_index(targets)
    expected = [
        (f"w{n}", rank, *hit)
        for n, q in enumerate(queries)
        for rank, hit in enumerate(index.nearest(q, k), 1)
    ]
    neighbours_df = neighbours.nearest_words(
        make_word_table(spark, queries), make_word_table(spark, targets), k
    )
    assert_same_rows(neighbours_df.drop("tgt_id"), expected)
    assert query_counts[0] == 299 and 29 <= query_counts[1] < 60


def test_prefiltered_search_returns_nulls_for_empty_targets(
    spark, monkeypatch, nothing_fits_broadcast
):
    monkeypatch.setattr(neighbours, "SIFTED_QUERIES", 1)
    neighbours_df = neighbours.nearest_word(
        make_word_table(spark, make_anisotropic_vectors(2, 1)),
        make_word_table(spark, []),
    )
    assert_same_rows(
        neighbours_df, [("w0", None, None, None), ("w1", None, None, None)]
    )
