"""Tests for streaming ingestion from the landing directory. Corrupt files and storage faults are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import Expected
from tests.test_file_scans import write_tree
from tonebridge import cli
from tonebridge.sources.commits import CommitLog
from tonebridge.streaming import folder_watch, landing
from tonebridge.streaming.folder_watch import read_ledger

DUMP = gzip.compress(b'{"overall": 5, "reviewText": "good"}\n{"cut\n')


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes files, runs the stream until caught up and returns the ledger keyed by path."""

    def ingest_files(files, checkpoint="checkpoint"):
        landing_dir = write_tree(tmp_path / "in", files)
        landing.start_landing_ingestion(
            spark, landing_dir, f"{tmp_path}/out", f"{tmp_path}/{checkpoint}"
        ).awaitTermination()
        ledger = read_ledger(spark, f"{tmp_path}/out").collect()
        return {
            row.path: row.reason or (row.n_records, row.n_bad, row.n_chars)
            for row in ledger
        }

    return ingest_files


def test_streaming_ingestion_matches_batch_readers_for_each_file_kind(
    spark, data_dir, tmp_path, deliver
):
    expected = Expected(data_dir)
    files = expected.table("landing_files")
    truncated = {
        f.file_name
        for f in files
        if f.file_id % 5 == 0 and f.file_name.endswith((".gz", ".bz2"))
    }
    paths = {
        f.file_name: f"{f.kind}/{'sub/' * (f.file_id % 3)}_10:30 {f.file_name}"
        for f in files
    }
    contents = [
        (paths[f.file_name], f.content[: -9 if f.file_name in truncated else None])
        for f in files
    ]
    deliver(dict(contents[::2]))
    ledger = deliver(dict(contents[1::2]))

    kind_by_name = {f.file_name: f.kind for f in files}
    expected_tables = {
        "reviews_jsonl": [row[:3] for row in expected.scan_jsonl() if not row[3]],
        "reviews_csv": expected.scan_csv(),
        "reviews_gbk": expected.scan_csv_gbk(),
        "wordsim_tsv": [
            row for row in expected.scan_tsv() if kind_by_name[row[0]] == "wordsim_tsv"
        ],
        "glossary_tsv": [
            (*row[:2], row[3])
            for row in expected.scan_tsv()
            if kind_by_name[row[0]] == "glossary_tsv"
        ],
        "vectors_text": expected.scan_vectors_text(),
        "vectors_binary": expected.scan_vectors_binary(),
    }
    expected_counts = Counter()
    for kind, rows in expected_tables.items():
        rows = [
            (paths[name], *values) for name, *values in rows if name not in truncated
        ]
        assert_same_rows(
            landing.read_records(spark, f"{tmp_path}/out", kind).drop(
                "split", "record_no"
            ),
            rows,
        )
        expected_counts.update(row[0] for row in rows)
    assert set(ledger) == set(paths.values()) and all(
        isinstance(ledger[paths[name]], str) for name in truncated
    )
    loaded = {path: entry for path, entry in ledger.items() if isinstance(entry, tuple)}
    assert (
        +Counter({path: entry[0] for path, entry in loaded.items()}) == expected_counts
    )
    quarantine_counts = Counter(
        path
        for path, _ in collect_rows(landing.read_quarantine(spark, f"{tmp_path}/out"))
    )
    assert (
        +Counter({path: entry[1] for path, entry in loaded.items()})
        == quarantine_counts
    )


def test_cli_processes_backlog_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        folder_watch, "BATCH_BYTES_PER_CORE", 40 / folder_watch.cores(spark)
    )
    landing_dir = write_tree(
        tmp_path / "in", {f"glossary_tsv/{n}": b"a\tb\n" for n in range(20)}
    )
    cli.main(
        f"stream-landing --landing {landing_dir} --output {tmp_path}/out --checkpoint {tmp_path}/checkpoint".split()
    )
    totals_df = read_ledger(spark, f"{tmp_path}/out").agg(
        F.sum("n_records"), F.count_distinct("batch")
    )
    assert collect_rows(totals_df) == [(20, 2)]


def test_commit_log_counts_commits_and_rejects_overwrites(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.latest() is None
    for commit_id in range(10):
        assert commit_log.count() == commit_id
        commit_log.commit(commit_id, {"n": commit_id})
    with pytest.raises(OSError, match="cannot rename"):
        commit_log.commit(9, {"n": "late"})
    assert commit_log.latest() == {"n": 9}
