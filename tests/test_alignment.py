"""Tests for affine map fitting and nearest-neighbour search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.models.affine import fit_affine
from tonebridge.operators import cones, neighbours
from tonebridge.operators.alignment import refine_alignment
from tonebridge.operators.cones import ConeIndex
from tonebridge.plans.arrays import from_matrix
from tonebridge.plans.blocks import BLOCK_SETTING
from tonebridge.plans.literals import dataframe_from_rows


def make_pair_table(spark, sources, targets):
    return dataframe_from_rows(
        spark,
        zip(sources, targets),
        "src_vector array<double>, tgt_vector array<double>",
    )


def make_word_table(spark, vectors):
    rows = [(n, f"w{n}", vector) for n, vector in enumerate(vectors)]
    return dataframe_from_rows(
        spark, rows[::-1], "word_id bigint, word string, vector array<double>"
    )


def make_cosine_index(vectors):
    return plain.CosineIndex({f"w{n}": vector for n, vector in enumerate(vectors)})


@pytest.mark.parametrize("partitions", [1, 40])
def test_fit_affine_recovers_known_map_from_ill_conditioned_input(spark, partitions):
    rng = np.random.default_rng(0)
    sources = rng.normal(size=(200, 5)) * [1, 1, 1, 1, 1e-6] @ rng.normal(size=(5, 5))
    weights = rng.normal(size=(3, 5))
    bias = rng.normal(size=3)
    fitted = fit_affine(
        make_pair_table(spark, sources, sources @ weights.T + bias).repartition(
            partitions
        ),
        5,
        3,
    )
    assert np.allclose(fitted.weights, weights, atol=1e-7) and np.allclose(
        fitted.bias, bias, atol=1e-7
    )


def test_fit_affine_returns_minimum_norm_when_underdetermined_and_zeros_when_empty(
    spark,
):
    sources = [[1.0, 2, 3], [1.0, 2, 3], [0.0, 1, 0]]
    targets = [[1.0], [3.0], [5.0]]
    weights, bias = plain.least_squares(sources, targets)
    fitted = fit_affine(make_pair_table(spark, sources, targets), 3, 1)
    assert np.allclose(fitted.weights, weights) and np.allclose(fitted.bias, bias)
    assert not fit_affine(make_pair_table(spark, [], []), 3, 1).weights.any()


def test_ridge_shrinks_weights_but_not_bias(spark):
    fitted = fit_affine(
        make_pair_table(spark, [[-1.0], [1.0]], [[8.0], [12.0]]), 1, 1, ridge=2.0
    )
    assert (fitted.weights.item(), fitted.bias.item()) == pytest.approx((1, 10))


def test_fit_affine_rejects_mismatched_vector_lengths(spark):
    with pytest.raises(Exception, match="expected vectors of length 2"):
        fit_affine(make_pair_table(spark, [[1.0, 2.0], [1.0]], [[1.0], [1.0]]), 2, 1)


@pytest.mark.parametrize("k", [1, 4, 500])
def test_exact_search_across_blocks_matches_brute_force(
    spark, monkeypatch, setting, either_lookup, k
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    setting(BLOCK_SETTING, "3000")
    monkeypatch.setattr(cones, "GATHERING_COST", 0)
    rng = np.random.default_rng(1)
    queries = rng.integers(-2, 3, (70, 3)) * 1.0
    targets = rng.integers(-2, 3, (150, 3)) * 1.0
    queries[0], targets[::3] = 0, np.outer(np.arange(50), queries[1])
    index = make_cosine_index(targets)
    expected = [
        (f"w{n}", rank, *hit)
        for n, q in enumerate(queries)
        for rank, hit in enumerate(index.nearest(q, k), 1)
    ]
    result_df = neighbours.nearest_words(
        make_word_table(spark, queries), make_word_table(spark, targets), k
    )
    assert_same_rows(result_df.drop("tgt_id"), expected)


def make_arrow_word_table(vectors):
    ids = pa.array(np.arange(len(vectors)))
    return pa.table(
        {"word_id": ids, "word": ids.cast(pa.string()), "vector": from_matrix(vectors)}
    )


def test_task_emits_about_k_candidates_per_query_across_many_batches():
    queries, targets = np.split(np.random.default_rng(4).normal(size=(8_050, 16)), [50])
    batches = make_arrow_word_table(targets).to_batches(200)
    candidates = pa.concat_tables(
        neighbours._search_blocks(
            make_arrow_word_table(queries), batches, 10, None, False
        )
    )
    top_k = np.argsort(
        make_cosine_index(queries).units @ make_cosine_index(targets).units.T
    )[:, -10:]
    pairs = set(
        zip(candidates["src_word"].to_pylist(), candidates["tgt_id"].to_pylist())
    )
    assert (
        pairs >= {(str(q), t) for q in range(50) for t in top_k[q]}
        and len(candidates) <= 50 * 11
    )


def make_clustered_vectors(count, seed):
    """Return unit vectors clustered around 20 directions, with occasional outliers, and their cluster labels."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(20, 24))
    labels = rng.integers(0, 20, count)
    vectors = centroids[labels] + rng.normal(size=(count, 24)) * np.where(
        rng.random((count, 1)) < 0.02, 9, 0.2
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), labels


@pytest.mark.parametrize("k", [1, 5])
def test_cone_index_prunes_most_targets_but_keeps_top_k(k):
    (queries, labels), (targets, _) = make_clustered_vectors(
        2_000, 1
    ), make_clustered_vectors(3_000, 2)
    cosines = queries @ targets.T
    visit_counts = np.zeros((2_000, 3_000), int)

    def get_lower_bounds(rows, columns):
        return np.sort(cosines[np.ix_(rows, columns)], axis=1)[:, -k]

    for rows, columns in ConeIndex(queries, labels).in_reach(
        targets.astype(np.float32), get_lower_bounds, k, 1e-5
    ):
        visit_counts[np.ix_(rows, columns)] += 1
    assert np.take_along_axis(
        visit_counts, np.argsort(cosines, axis=1)[:, -k:], axis=1
    ).all()
    assert visit_counts.max() == 1 and visit_counts.mean() < 0.15


def test_cone_index_retries_ineffective_pruning_with_exponential_backoff():
    (queries, labels), (targets, _) = make_clustered_vectors(
        2_000, 1
    ), make_clustered_vectors(300, 2)
    cone_index = ConeIndex(queries, labels)
    pruning_attempts = set()
    pair_counts = []

    def get_lower_bounds(rows, _columns):
        pruning_attempts.add(len(pair_counts))
        return np.full(len(rows), -1.0 if len(pair_counts) < 10 else 0.9)

    for _ in range(19):
        candidates = cone_index.in_reach(
            targets.astype(np.float32), get_lower_bounds, 1, 1e-5
        )
        pair_counts.append(
            sum(len(rows) * len(columns) for rows, columns in candidates)
        )
    assert pruning_attempts == {0, 1, 2, 4, 8, 16, 17, 18}
    assert pair_counts[:16] == [600_000] * 16 and max(pair_counts[16:]) < 100_000


def test_pruned_search_of_clustered_vectors_matches_brute_force(
    spark, setting, nothing_fits_broadcast
):
    setting(BLOCK_SETTING, "1000000")
    (queries, _), (targets, _) = make_clustered_vectors(
        8_000, 1
    ), make_clustered_vectors(4_000, 2)
    cosines = queries @ targets.T
    top_k = np.argsort(-cosines, axis=1)[:, :2].tolist()
    expected = [
        (f"w{q}", rank, t, cosines[q, t])
        for q in range(8_000)
        for rank, t in enumerate(top_k[q], 1)
    ]
    result_df = neighbours.nearest_words(
        make_word_table(spark, queries), make_word_table(spark, targets), 2
    )
    assert_same_rows(result_df.drop("tgt_word"), expected)


def test_cone_index_prunes_most_queries_but_keeps_those_meeting_target_lower_bounds():
    (queries, labels), (targets, _) = make_clustered_vectors(
        2_000, 1
    ), make_clustered_vectors(3_000, 2)
    cosines = queries @ targets.T
    visit_counts = np.zeros((2_000, 3_000), int)
    lower_bounds = np.sort(cosines, axis=0)[-3]
    for rows, columns in ConeIndex(queries, labels).rivals(
        targets.astype(np.float32), lower_bounds, 1e-5
    ):
        visit_counts[np.ix_(rows, columns)] += 1
    assert (
        visit_counts[cosines >= lower_bounds].all()
        and visit_counts.max() == 1
        and visit_counts.mean() < 0.15
    )


def test_pruned_mutual_neighbours_of_clustered_vectors_match_brute_force(
    spark, setting, nothing_fits_broadcast
):
    setting(BLOCK_SETTING, "1000000")
    (queries, _), (targets, _) = make_clustered_vectors(
        8_000, 1
    ), make_clustered_vectors(4_000, 2)
    queries[7_000:], targets[3_500:] = queries[:1_000], targets[:500]
    cosines = (queries @ targets.T)[:7_000, :3_500]
    forward = cosines.argmax(axis=1)
    backward = cosines.argmax(axis=0)
    expected = [
        (f"w{q}", f"w{t}", cosines[q, t])
        for q, t in enumerate(forward)
        if backward[t] == q
    ]
    assert_same_rows(
        neighbours.mutual_neighbours(
            make_word_table(spark, queries), make_word_table(spark, targets)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "left, right", [([[0.0, 0.0]], [[1.0, 0.0]]), ([[1.0, 0.0]], [])]
)
def test_mutual_neighbours_is_empty_when_one_side_has_no_nonzero_vectors(
    spark, nothing_fits_broadcast, left, right
):
    assert neighbours.mutual_neighbours(
        make_word_table(spark, left), make_word_table(spark, right)
    ).isEmpty()


def test_mutual_neighbours_match_bidirectional_brute_force(
    spark, monkeypatch, setting, either_lookup
):
    setting(BLOCK_SETTING, "12000")
    monkeypatch.setattr(neighbours, "QUERIES_PER_PRODUCT", 16)
    monkeypatch.setattr(cones, "GATHERING_COST", 0)
    left, right = np.random.default_rng(3).integers(-2, 3, (2, 400, 4)) * 1.0
    left_index = make_cosine_index(left)
    right_index = make_cosine_index(right)
    forward_matches = [
        (f"w{n}", *hit)
        for n, vector in enumerate(left)
        for hit in right_index.nearest(vector)
    ]
    expected = [
        match
        for match in forward_matches
        if left_index.nearest(right[int(match[1][1:])])[0][0] == match[0]
    ]
    assert_same_rows(
        neighbours.mutual_neighbours(
            make_word_table(spark, left), make_word_table(spark, right)
        ),
        expected,
    )


@pytest.mark.parametrize("batch_rows", ["1", "1000"])
def test_ties_include_only_cosines_within_tolerance_of_maximum(
    spark, setting, either_lookup, batch_rows
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    targets = [
        [cosine, np.sqrt(1 - cosine**2)] for cosine in (0.5 - 1.3e-9, 0.5 - 0.6e-9, 0.5)
    ]
    assert (
        neighbours.nearest_word(
            make_word_table(spark, [[2.0, 0.0]]), make_word_table(spark, targets)
        )
        .first()
        .tgt_word
        == "w1"
    )


def test_refinement_recovers_missing_pairs_and_stops_on_convergence(spark, toy):
    refined = refine_alignment(
        toy.lexicon().orderBy("src_word").limit(20),
        toy["zh_vectors"],
        toy["en_vectors"],
    )
    assert refined.match_counts == [60, 60]
    assert_same_rows(
        refined.matches.select("src_word", "tgt_word"), collect_rows(toy.lexicon())
    )
    assert refined.matches.filter("in_seed").count() == 20
