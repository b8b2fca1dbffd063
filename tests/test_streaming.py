"""Tests that streaming results are unaffected by batch boundaries, redeliveries and crashes."""

from __future__ import annotations

import gzip
import os
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows
from tonebridge.streaming import folder_watch, review_dumps, runtime


def run_until_crash(module, start_query):
    """Run a stream that fails after the sink writes the first batch but before Spark commits it to the checkpoint."""

    def start_failing_query(stream_df, process_batch, *args):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return runtime.start(stream_df, process_then_fail, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(module, "start", start_failing_query)
        start_query().awaitTermination()


def backdate(path):
    """Set a file's timestamps to a year ago to simulate an old file being moved in or restored from a backup."""
    os.utime(path, (time.time() - 365 * 86_400,) * 2)


@pytest.fixture
def deliver_roughly(spark, awkward, tmp_path, setting):
    """Provide a function that streams a table as two overlapping files, oldest last, with a restart and a crash."""
    setting("spark.sql.shuffle.partitions", "2")

    def ingest_table(table_name, module, job, *inputs):
        table = pq.read_table(awkward.path(table_name))
        source_dir = tmp_path / "source"
        output_dir = str(tmp_path / "output")

        def start_query():
            return job(
                runtime.stream_table(spark, str(source_dir), table_name),
                *inputs,
                output_dir,
                f"{tmp_path}/checkpoint",
            )

        source_dir.mkdir()
        pq.write_table(table.slice(20), source_dir / "first.parquet")
        start_query().awaitTermination()
        pq.write_table(table.slice(0, 30), source_dir / "second.parquet")
        backdate(source_dir / "second.parquet")
        run_until_crash(module, start_query)
        start_query().awaitTermination()
        return output_dir

    return ingest_table


def test_review_dumps_are_ingested_exactly_once(spark, tmp_path):
    source_dir = tmp_path / "dumps"
    output_dir = str(tmp_path / "output")
    # The last line is intentionally truncated.
    dump = gzip.compress(
        b'{"overall": 5, "reviewText": "good"}\n' * 2
        + b'{"overall": 3, "reviewText": "so-so"}\n{"ov'
    )

    def start_query(checkpoint="checkpoint", follow=False):
        return review_dumps.start_review_ingestion(
            spark, str(source_dir), output_dir, f"{tmp_path}/{checkpoint}", follow, 1
        )

    source_dir.mkdir()
    query = start_query(follow=True)
    assert review_dumps.read_ingested_reviews(spark, output_dir).isEmpty()
    (tmp_path / "a.json.gz").write_bytes(dump)
    (source_dir / "a.json.gz").hardlink_to(tmp_path / "a.json.gz")
    while review_dumps.read_ingested_reviews(spark, output_dir).isEmpty():
        assert not query.awaitTermination(0.5)
    query.stop()
    (source_dir / "b.json.gz").write_bytes(dump)
    backdate(source_dir / "b.json.gz")
    run_until_crash(folder_watch, start_query)
    start_query().awaitTermination()
    start_query("lost-checkpoint").awaitTermination()

    assert_same_rows(
        review_dumps.read_ingested_reviews(spark, output_dir),
        [("a.json.gz", "good", 1), ("b.json.gz", "good", 1)] * 2,
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine").drop(
        "batch_id", "file"
    )
    assert_same_rows(quarantine_df, [("a.json.gz", '{"ov'), ("b.json.gz", '{"ov')])
    assert spark.conf.get(runtime.STATE_STORE_CONF_KEY, None) is None


def test_append_batch_rejects_table_ahead_of_checkpoint(spark, tmp_path):
    for batch_id in range(2):
        runtime.append_batch(spark.range(1), str(tmp_path), batch_id)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        runtime.append_batch(spark.range(1), str(tmp_path), 0)
