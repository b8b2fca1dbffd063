from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.llm import queries
from tonebridge.llm.top_k import _BlockSearch, quantize, scan_sorted_lists, top_k
from tonebridge.plans.blocks import BLOCK_SETTING
from tonebridge.plans.literals import dataframe_from_rows


def assert_matches_brute_force(spark, query_rows, candidate_rows, k):
    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    def to_dataframe(rows):
        return dataframe_from_rows(
            spark, rows, "vec_id long, vector array<long>"
        ).withColumn("score", F.lit("unrelated"))

    expected = []
    for query_id, query in filter_valid(query_rows):
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(candidate_rows)
            if vec_id != query_id
        ]
        top_matches = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id) for score, vec_id in scores
        )[:k]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    assert_same_rows(
        top_k(
            to_dataframe(query_rows + query_rows[:1]),
            to_dataframe(candidate_rows).repartition(2),
            k,
        ),
        expected,
    )


def test_nearest_embeddings_query_matches_reference_sql(spark, corpus_dir, sql):
    assert_same_rows(
        queries.nearest_embeddings(spark, corpus_dir),
        sql(queries.NEAREST_EMBEDDINGS_SQL),
    )


@pytest.mark.parametrize(
    "size, width", [(1, 3), (1_000, 2), (1_000, 24), (2**25, 8), (2**40, 3)]
)
def test_multiple_query_and_candidate_blocks_with_ties_and_large_values(
    spark, setting, size, width
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    setting(BLOCK_SETTING, "1500")
    rows = list(
        enumerate(
            np.random.default_rng(0).integers(-size, size + 1, (600, width)).tolist()
        )
    )
    rows += [(1_000 + n, rows[0][1]) for n in range(300)]
    assert_matches_brute_force(spark, rows[::25], rows, 10)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 2]),
        (2, None),
        (3, [None, 1]),
        (None, [9, 9]),
        (4, []),
        (5, [0, 0]),
        (-6, [-3]),
        (7, [1, 1, 5]),
    ]
    assert_matches_brute_force(spark, rows, rows + rows[:1], 10)
    for query_rows, candidate_rows in ([], rows), (rows, []), (rows[:1], rows[:1]):
        assert_matches_brute_force(spark, query_rows, candidate_rows, 3)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = dataframe_from_rows(
        spark,
        [([0.5, -0.0001, math.nan, -math.inf, None],), (None,)],
        "vector array<float>",
    )
    assert collect_rows(vectors_df.select(quantize("vector", 1024))) == [
        ([512, -1, None, None, None],),
        (None,),
    ]


def test_bounds_contain_every_value_and_converge():
    vectors = np.random.default_rng(1).integers(-50, 50, (201, 5))
    seen_values, gaps = 0, []
    for new_values, bound_sum, gap in scan_sorted_lists(vectors):
        seen_values = seen_values + new_values
        assert (np.abs(2 * (vectors - seen_values) - bound_sum) <= gap).all()
        gaps.append(gap.sum())
    assert gaps == sorted(gaps, reverse=True) and gaps[0] > gaps[-1] == 0


def test_search_prunes_candidates_and_most_queries_terminate_early():
    vectors = np.random.default_rng(2).normal(0, 100, (4_000, 64)).round()
    search = _BlockSearch(vectors[:100], np.full(100, -1e9), 10)
    remaining_per_step = [
        search.rows
        for _ in search.run(
            list(scan_sorted_lists(vectors)), np.ones((100, 4_000), bool)
        )
    ]
    assert (
        len(remaining_per_step[0]) < 0.05 * 100 * 4_000
        and len(set(remaining_per_step[-2])) < 50
        and not len(remaining_per_step[-1])
    )
