"""Verify that results are unchanged when Python tasks fail after processing their input and are retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import GroupedData, PandasCogroupedOps

from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.quality_scores,
        queries.archived_pages,
        queries.nearest_embeddings,
        queries.packed_documents,
        queries.near_duplicate_documents,
        queries.repeated_passages,
        queries.resampled_documents,
        queries.ranked_documents,
    ],
)
def test_task_retries_do_not_change_results(spark, corpus_dir, monkeypatch, query):
    dataframe_cls = type(spark.range(0))
    expected = collect_rows(query(spark, corpus_dir))
    original_map = dataframe_cls.mapInArrow
    original_grouped_apply = GroupedData.applyInArrow
    original_cogrouped_apply = PandasCogroupedOps.applyInArrow

    def maybe_fail(result=None):
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 4 == 0
        ):
            raise RuntimeError("lost executor")
        return result

    def map_with_failure(df, func, schema):
        def flaky_func(batches):
            yield from func(batches)
            maybe_fail()

        return original_map(df, flaky_func, schema)

    def apply_with_failure(grouped, func, schema):
        if isinstance(grouped, GroupedData):
            return original_grouped_apply(
                grouped, lambda rows: maybe_fail(func(rows)), schema
            )
        return original_cogrouped_apply(
            grouped, lambda left, right: maybe_fail(func(left, right)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_failure)
    for grouped_cls in (GroupedData, PandasCogroupedOps):
        monkeypatch.setattr(grouped_cls, "applyInArrow", apply_with_failure)
    assert_same_rows(query(spark, corpus_dir), expected)
