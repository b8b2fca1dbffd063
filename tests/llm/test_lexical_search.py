from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import extract_terms
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    random_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.llm import ball_tree, lexical_search, queries
from tonebridge.llm.ball_tree import BallTreeNode, BestFirstSearch, SparseRows
from tonebridge.llm.lexical_search import Bm25, rank_documents
from tonebridge.plans.blocks import BLOCK_SETTING
from tonebridge.plans.sizing import BROADCAST_SETTING


def reference_ranking(items, rows, k, bm25):
    doc_tfs = [
        (doc_id, Counter(terms))
        for doc_id, text in rows
        if (terms := extract_terms(text))
    ]
    total_terms = sum(tf.total() for _, tf in doc_tfs)
    doc_freq = Counter(term for _, tf in doc_tfs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_tfs) + 2) / (2 * n + 1)))
        for term, n in doc_freq.items()
    }
    for item_id, text in items:
        query_tf, scores = Counter(extract_terms(text)), []
        for doc_id, tf in doc_tfs:
            length_norm = (
                100 - bm25.b + bm25.b * tf.total() * len(doc_tfs) // total_terms
            )
            score = sum(
                query_tf[t]
                * idf[t]
                * (10**9 * tf[t] // (1000 * tf[t] + bm25.k1 * length_norm))
                for t in query_tf & tf
            )
            scores += [(-score, doc_id)] if score and doc_id is not None else []
        yield from (
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        )


def assert_matches_reference(spark, items, corpus, k, bm25=Bm25(), ignored_items=()):
    conflicting_columns = {
        name: F.lit("unrelated") for name in ("score", "rank", "terms", "counted")
    }
    items_df = (
        documents(spark, [*items, *ignored_items])
        .toDF("item_id", "text")
        .withColumns(conflicting_columns)
    )
    actual = rank_documents(items_df, corpus.withColumns(conflicting_columns), k, bm25)
    assert_same_rows(actual, reference_ranking(items, collect_rows(corpus), k, bm25))


def to_sparse_rows(matrix):
    return SparseRows(
        np.count_nonzero(matrix, axis=1),
        np.nonzero(matrix)[1],
        matrix[matrix != 0],
        matrix.shape[1],
    )


def test_ranked_documents_match_duckdb(spark, corpus_dir, sql):
    result = queries.ranked_documents(spark, corpus_dir)
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result, sql(queries.RANKED_DOCUMENTS_SQL))


def test_handles_edge_case_and_long_texts_in_queries_and_corpus(spark):
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (-1, " ".join(random_words(70_000, 1))),
        (50, "nowhere"),
    ]
    assert_matches_reference(
        spark,
        items,
        make_edge_case_documents(spark),
        4,
        ignored_items=[(None, "one"), items[3], (50, "one")],
    )


@pytest.mark.parametrize(
    "items, rows",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, "?")], [(1, "a"), (2, None)])],
)
def test_handles_empty_queries_or_corpus(spark, items, rows):
    assert_matches_reference(spark, items, documents(spark, rows), 3)


def test_ranks_across_blocks_trees_and_query_batches_with_duplicates_and_common_term(
    spark, setting, monkeypatch, either_lookup
):
    calls = []
    original_of = lexical_search._TermCounts.of
    monkeypatch.setattr(
        lexical_search._TermCounts,
        "of",
        lambda *args: calls.append(args) or original_of(*args),
    )
    setting(BLOCK_SETTING, "900")
    monkeypatch.setattr(ball_tree, "LEAF_ROWS", 3)
    monkeypatch.setattr(lexical_search, "ENTRIES_PER_TREE", 400)
    monkeypatch.setattr(lexical_search, "ENTRIES_PER_SEARCH", 12)
    texts = [
        "the " + " ".join(word[-2:] for word in random_words(1 + n % 9, n))
        for n in range(600)
    ]
    rows = [(n * 7 % 900, texts[n] if n < 600 else texts[0]) for n in range(900)]
    assert_matches_reference(
        spark,
        [*enumerate(texts[::23]), (99, "the")],
        documents(spark, rows),
        5,
        Bm25(k1=9, b=75),
    )
    assert (len(calls) == 1) == (spark.conf.get(BROADCAST_SETTING, None) is None)


@pytest.mark.parametrize("size", [2, 10**6, 10**16])
def test_scores_never_exceed_node_upper_bound(size):
    rng = np.random.default_rng(size)
    for spread in (1, 2, size):
        doc_vectors = rng.integers(0, size, 20) + rng.integers(0, spread, (7, 20))
        query_vectors = np.vstack(
            [rng.integers(0, 9, (50, 20)), np.eye(20, dtype=np.int64)]
        )
        bounds = BallTreeNode(to_sparse_rows(doc_vectors), np.arange(7)).bounds(
            to_sparse_rows(query_vectors), np.linalg.norm(query_vectors, axis=1)
        )
        assert all(
            bound >= score
            for bound, score in zip(
                bounds.tolist(), (query_vectors @ doc_vectors.T).max(axis=1).tolist()
            )
        )


def test_prunes_off_topic_documents_without_scoring():
    rng = np.random.default_rng(0)
    topics = np.repeat(np.eye(16, dtype=np.int64), 6, axis=1)
    doc_vectors = rng.permutation(np.repeat(topics, 256, axis=0)) * rng.integers(
        90, 110, (4_096, 96)
    )
    query_vectors = topics * rng.integers(1, 3, topics.shape)
    search = BestFirstSearch(to_sparse_rows(query_vectors), 5)
    search.visit(BallTreeNode(to_sparse_rows(doc_vectors), np.arange(4_096)))
    assert (
        search.ids
        == np.argsort(-query_vectors @ doc_vectors.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert search.pairs_scored < 0.25 * len(query_vectors) * len(doc_vectors)


def test_prunes_long_documents_missing_query_terms():
    rng = np.random.default_rng(1)
    doc_vectors = rng.integers(1, 100, (4_000, 216)) * (rng.random((4_000, 216)) < 0.2)
    doc_vectors[:, :16], query_vectors = 0, np.eye(16, 216, dtype=np.int64)
    for term in range(16):
        doc_vectors[rng.choice(4_000, 5, replace=False), term] = 50
    search = BestFirstSearch(to_sparse_rows(query_vectors), 3)
    search.visit(BallTreeNode(to_sparse_rows(doc_vectors), np.arange(4_000)))
    assert (
        search.ids
        == np.argsort(-query_vectors @ doc_vectors.T, axis=1, kind="stable")[:, :3]
    ).all()
    assert search.pairs_scored < 0.15 * len(query_vectors) * len(doc_vectors)
