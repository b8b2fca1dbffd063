"""Tests for the ledger of a long-running stream and its audit. The files and the storage fault are synthetic."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows
from tests.test_file_scans import write_tree
from tonebridge import cli
from tonebridge.plans.literals import dataframe_from_rows
from tonebridge.streaming import ledger
from tonebridge.streaming.landing import (
    read_quarantine,
    read_records,
    start_landing_ingestion,
)
from tonebridge.streaming.ledger import LEDGER_SCHEMA, Ledger


def entries(spark, *files):
    return dataframe_from_rows(
        spark, [(*file, None, 1, 0, 1, None) for file in files], LEDGER_SCHEMA
    ).drop("batch")


@pytest.mark.parametrize("count", [0, 1, 16, 35, 4_095, 1_000_000])
def test_aligned_ranges_are_minimal_and_cover_each_batch_once(count):
    batch_ranges = sorted(ledger._iter_aligned_batch_ranges(count))
    assert [
        n for start, width in batch_ranges for n in range(start, start + width)
    ] == list(range(count))
    assert len(batch_ranges) == sum(int(digit, 16) for digit in f"{count:x}")


def test_audit_reconciles_landing_directory_with_ledger(spark, tmp_path, capsys):
    landing_dir = write_tree(
        tmp_path / "in",
        dict.fromkeys(["same", "a/longer", "bad", "mended", "new", "_SUCCESS"], b"ab"),
    )

    def make_entry(name, status, size=2):
        return name, size, (tmp_path / "in" / name).stat().st_mtime_ns, status

    unchanged = make_entry("same", "loaded"), make_entry("bad", "rejected")
    modified = make_entry("a/longer", "loaded", size=1), make_entry(
        "mended", "rejected", size=1
    )
    deleted = ("archived", 2, 0, "loaded"), ("dropped", 2, 0, "rejected")
    Ledger(spark, f"{tmp_path}/out").commit(
        0, entries(spark, *unchanged, *modified, *deleted), landing_dir
    )

    cli.main(
        f"audit-landing --landing {landing_dir} --loaded {tmp_path}/out --output {tmp_path}/audit".split()
    )
    expected = {
        "same": "loaded",
        "a/longer": "changed",
        "bad": "rejected",
        "mended": "waiting",
        "new": "waiting",
        "_SUCCESS": "skipped",
        "archived": "gone",
        "dropped": "withdrawn",
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/audit/findings").select("path", "finding"),
        expected.items(),
    )
    expected_counts = dict.fromkeys(ledger.RECONCILIATION_STATUSES, 1) | {"waiting": 2}
    assert json.loads(capsys.readouterr().out) == {
        "complete": False,
        "files": expected_counts,
    }
