"""Tests for splitting a CSV file across tasks. All inputs, including malformed and corrupt ones, are synthetic."""

from __future__ import annotations

import bz2
import codecs
import csv
import gzip
import io
import random
from itertools import product
from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows
from tests.test_file_scans import write_tree
from tonebridge.jobs.ingest import ingest_reviews
from tonebridge.sources.intake import take_in

# Field values that could be mistaken for records, field boundaries or blank lines, plus plain text.
AMBIGUOUS_FIELDS = [
    "plain",
    "好\r\n",
    '\n7,"x",1\n',
    '",',
    ',"',
    '""\n',
    "\n8,y,0\n" * 400,
    "a,",
    "\r",
]


def written(rows, encoding="utf-8") -> bytes:
    csv.writer(buffer := io.StringIO()).writerows(rows)
    return buffer.getvalue().encode(encoding)


def test_ingests_large_files_with_mixed_formats_and_codecs(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "20k")
    rng = random.Random(2)
    texts = [rng.choice(AMBIGUOUS_FIELDS) + rng.randbytes(60).hex() for _ in range(700)]
    english_csv = written([("reviewText", "overall"), *((text, 1) for text in texts)])
    csv_files = {
        "plain": english_csv,
        "blocks": bz2.compress(english_csv, 1),
        "unmarked": gzip.compress(english_csv),
        "chinese": written(
            [("score", "content"), *((5, text) for text in texts)], "gbk"
        ),
    }
    jsonl_files = {"dump": b'{"overall": 5, "reviewText": ",\\""}\n' * 2_001}
    corpus_df = ingest_reviews(
        spark, [write_tree(tmp_path / "in", csv_files | jsonl_files)], f"{tmp_path}/out"
    ).rows
    assert_same_rows(
        corpus_df.select("file_name", "text"),
        [*product(csv_files, texts), *[("dump", ',"')] * 2_001],
    )
