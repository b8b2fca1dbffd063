"""Tests that task failures and retries do not change results, output files or reported counts."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark import TaskContext

from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.jobs.reviews import prepare_balanced_reviews
from tonebridge.operators.vocabulary import flatten_tokens
from tonebridge.sources.landing import write_files


def fail_first_attempt(df):
    """Return the same rows, with each task failing its first attempt after yielding its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_token_numbering_has_no_gaps_or_duplicates_after_retry(awkward):
    docs_df = awkward.chinese_chars()
    assert_same_rows(
        flatten_tokens(fail_first_attempt(docs_df), "review_id"),
        collect_rows(flatten_tokens(docs_df, "review_id")),
    )


def test_sampled_corpus_and_report_are_unchanged_after_retry(awkward, tmp_path):
    baseline = prepare_balanced_reviews(awkward["en_reviews"], f"{tmp_path}/calm")
    retried = prepare_balanced_reviews(
        fail_first_attempt(awkward["en_reviews"]), f"{tmp_path}/troubled"
    )
    assert retried.report == baseline.report
    assert_same_rows(retried.rows, collect_rows(baseline.rows))


def test_retry_leaves_no_duplicate_or_partial_files(awkward, tmp_path):
    files_df = awkward["landing_files"].select("file_name", "content")
    assert write_files(fail_first_attempt(files_df), str(tmp_path)) == files_df.count()
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == dict(
        collect_rows(files_df)
    )
