"""Tests for file listing, splitting and load tracking. All corrupt files and storage faults are synthetic."""

from __future__ import annotations

import bz2
import gzip
import lzma
import random
import struct
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.support.compare import collect_rows
from tonebridge.sources import reviews
from tonebridge.sources.intake import take_in

# File kind -> (header for a 2,000-record file, record template whose main text field is the record number).
SAMPLES = {
    "reviews_jsonl": (b"", b'{"overall": 5, "reviewText": "%04d"}\n'),
    "reviews_csv": (b"overall,reviewText\n", b"1,%04d\n"),
    "reviews_gbk": (b",content,score\r\n", b"0,%04d,5\r\n"),
    "wordsim_tsv": (b"", b"a\tb\t%04d\td\t1\n"),
    "glossary_tsv": (b"", b"a\t%04d\n"),
    "vectors_text": (b"2000 1\n", b"%04d 1\n"),
    "vectors_binary": (b"2000 1\n", b"%04d " + struct.pack("<f", 1)),
}


def zstd_compress(content: bytes) -> bytes:
    return pa.compress(content, "zstd", asbytes=True)


def write_tree(root_dir: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_bytes(content)
    return str(root_dir)


def collect_by_path(df, root_dir) -> dict:
    return {row[0].partition(f"{root_dir}/")[2]: row[1:] for row in collect_rows(df)}


@pytest.fixture(scope="module")
def many_blocks():
    rng = random.Random(0)
    content = b"".join(
        rng.randbytes(rng.randrange(40)).hex().encode() + b"\n" for _ in range(14_000)
    )
    streams = (
        bz2.compress(content[:330_001], 1),
        bz2.compress(b""),
        bz2.compress(content[330_001:], 1),
    )
    return SimpleNamespace(content=content, packed=b"".join(streams))


@pytest.mark.parametrize("name", ["_a.csv", ".a.crc", "reviews 10:30.csv", "a[1].csv"])
def test_reads_explicit_path_with_hidden_or_special_file_name(spark, tmp_path, name):
    write_tree(
        tmp_path,
        {
            name: b"overall,reviewText\n1,a\n",
            "a1.csv": b"overall,reviewText\n1,other\n",
        },
    )
    reviews_df = reviews.read_labelled_csv(spark, f"{tmp_path}/{name}")
    assert collect_rows(reviews_df.select("file_name", "review_text")) == [(name, "a")]
