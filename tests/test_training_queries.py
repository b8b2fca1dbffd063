"""Tests of the built-in training queries with production settings, on tables large enough to check model quality."""

from __future__ import annotations

import math
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tests.support.catalog import QUERIES
from tests.support.compare import collect_rows
from tonebridge.queries.dataset import Dataset

TABLES = os.environ.get("TEST_TRAINING_TABLES", "sf0.01")


@pytest.fixture(scope="module")
def data(spark, table_folder):
    return Dataset(spark, table_folder(TABLES))


@pytest.fixture(scope="module")
def trained(request, spark, data):
    """Run the selected queries concurrently and return futures of their rows, keyed by query name."""
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "trained" in item.fixturenames
    }

    def run_query(name):
        return QUERIES[name](spark, data.folder).collect()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(names)}


def accuracy_over_majority_baseline(rows):
    n_correct = sum(row.label == row.prediction for row in rows)
    return (n_correct - max(Counter(row.label for row in rows).values())) / len(rows)


def collect_query_column(data, query, column):
    result = QUERIES[query](data.spark, data.folder)
    return dict(collect_rows(result.select(result.columns[0], column)))


def test_sample_of_100_estimates_crosslingual_accuracy(spark, data):
    scored_df = QUERIES["crosslingual_sentiment"](spark, data.folder).dropna()
    rows_by_id = {row.review_id: row for row in scored_df.collect()}
    sample = QUERIES["crosslingual_sample_f1"](spark, data.folder).collect()
    assert len({row.review_id for row in sample}) == len(sample) == 100
    sample_accuracy = np.mean([row.label == row.prediction for row in sample])
    for row in sample:
        assert row[1:3] == (
            rows_by_id[row.review_id].label,
            rows_by_id[row.review_id].prediction,
        )
        assert math.isclose(row.micro_f1, sample_accuracy)
    assert (
        abs(
            sample_accuracy
            - np.mean([row.label == row.prediction for row in rows_by_id.values()])
        )
        <= 0.2
    )
