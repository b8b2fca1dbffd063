"""Tests for WARC archives using synthetic pages, some with deliberately malformed URLs and markup."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, random_words
from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.llm import queries
from tonebridge.llm.warc import (
    ArchiveSettings,
    build_archive_catalog,
    read_archive,
    write_archive,
)
from tonebridge.plans.literals import dataframe_from_rows

SMALL_ARCHIVE_SETTINGS = ArchiveSettings(max_file_bytes=6_000, min_shard_bytes=40_000)
ROWS = [
    *(
        (n, f"http://example.org/{n}", " ".join(random_words(100, n % 150)))
        for n in range(200)
    ),
    *(
        (1_000 + n, "http://example.org/ä b\r\nWARC-Type: x", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (2**62, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (-5, "", " ".join(random_words(20_000, 0))),
    (None, "http://example.org/unnumbered", "one"),
    *[(2_000, "http://example.org/twice", "twice")] * 2,
]


def pages(spark, rows=ROWS):
    return dataframe_from_rows(spark, rows, "page_id long, url string, html string")


def expected_catalogue(rows, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    catalog = []
    max_id_by_payload = {}
    for page_id, payload in sorted(row for row in payloads if row[0] is not None):
        max_id_by_payload[payload] = page_id
    for page_id, payload in payloads:
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if len(payload) >= min_revisit_bytes
            and max_id_by_payload[payload] != page_id
            else ("response", None)
        )
        catalog.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return catalog


def read_archive_files(archive_dir):
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc.gz")}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    write_archive(
        pages(spark).withColumns({"payload": F.lit(1), "shard": F.lit(2)}),
        str(archive_dir),
        SMALL_ARCHIVE_SETTINGS,
    )
    return archive_dir


def test_archived_pages_query_matches_expected_catalog(spark, corpus_dir, sql):
    assert_same_rows(
        queries.archived_pages(spark, corpus_dir),
        expected_catalogue(sql("SELECT * FROM pages")),
    )


def test_payloads_round_trip_and_revisits_refer_to_highest_page_id(spark, archive):
    records_df = read_archive(spark, str(archive))
    assert_same_rows(build_archive_catalog(records_df), expected_catalogue(ROWS))
    expected_payloads = {page_id: (html or "").encode() for page_id, _, html in ROWS}
    records_by_id = {record.record_id: record for record in records_df.collect()}
    assert len(records_by_id) == len(ROWS)
    for record in records_by_id.values():
        assert (
            records_by_id[record.refers_to_record or record.record_id].payload
            == expected_payloads[record.page_id]
        )
    assert {"about:blank", "http://example.org/ä%20b%0D%0AWARC-Type:%20x"} < {
        record.url for record in records_by_id.values()
    }


def test_files_are_sorted_rotated_by_size_and_listed_in_manifest(spark, archive):
    manifest = sorted(collect_rows(spark.read.parquet(str(archive / "manifest"))))
    files = read_archive_files(archive)
    page_ids = []
    assert [row[0] for row in manifest] == sorted(files)
    assert len(files) > len({name.split("-")[1] for name in files}) > 2
    for name, n_records, size, checksum, _, _ in manifest:
        assert (size, checksum) == (
            len(files[name]),
            hashlib.sha256(files[name]).hexdigest(),
        )
        assert size <= SMALL_ARCHIVE_SETTINGS.max_file_bytes or n_records == 1
        assert gzip.decompress(files[name]).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        page_ids += map(
            int, re.findall(rb"\r\nWARC-Page-ID: (-?\d+)", gzip.decompress(files[name]))
        )
    assert page_ids == sorted(row[0] for row in ROWS if row[0] is not None)
    assert not list((archive / "_temporary").iterdir())


def test_output_is_byte_identical_even_after_interrupted_write(
    spark, archive, tmp_path
):
    (tmp_path / min(read_archive_files(archive))).write_bytes(
        b"left by a writer that was stopped"
    )
    with pytest.raises(AnalysisException):
        read_archive(spark, str(tmp_path))
    write_archive(
        pages(spark, ROWS[::-1]).repartition(7), str(tmp_path), SMALL_ARCHIVE_SETTINGS
    )
    assert read_archive_files(tmp_path) == read_archive_files(archive)
    with pytest.raises(FileExistsError):
        write_archive(pages(spark), str(tmp_path))


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", None), (2, "b", ""), (3, "c", "long"), (4, "d", "long")]]
)
def test_skips_revisit_records_for_small_payloads_and_handles_empty_input(
    spark, tmp_path, rows
):
    write_archive(
        pages(spark, rows), str(tmp_path), ArchiveSettings(min_revisit_bytes=4)
    )
    assert_same_rows(
        build_archive_catalog(read_archive(spark, str(tmp_path))),
        expected_catalogue(rows, 4),
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda raw: raw.replace(b"second", b"sec0nd"),
        lambda raw: raw[: raw.rindex(b"WARC/1")],
    ],
)
def test_read_archive_detects_corruption(spark, tmp_path, damage):
    write_archive(pages(spark, [(1, "a", "first"), (2, "b", "second")]), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(gzip.compress(damage(gzip.decompress(path.read_bytes()))))
    with pytest.raises(PythonException, match="ValueError"):
        read_archive(spark, str(tmp_path)).collect()
