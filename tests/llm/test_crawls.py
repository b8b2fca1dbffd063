"""Tests for reading third-party WARC archives. All records, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import zlib

import pytest

from tests.llm.test_warc import ROWS, SMALL_ARCHIVE_SETTINGS, pages
from tests.support.compare import assert_same_rows
from tonebridge.llm.crawls import extract_pages, read_crawl
from tonebridge.llm.warc import write_archive


def record(kind: str, target_uri: str, block: bytes, *extra_headers: str) -> bytes:
    headers = [
        "WARC/1.0",
        f"warc-type: {kind}",
        f"WARC-Target-URI:\r\n <{target_uri}>",
        f"Content-Length: {len(block)}",
    ]
    return (
        "\r\n".join([*headers, *extra_headers, "", ""]).encode() + block + b"\r\n\r\n"
    )


def http(
    body: bytes, *extra_headers: str, kind: str = "text/html", status: int = 200
) -> bytes:
    return (
        "\r\n".join(
            [f"HTTP/1.1 {status} X", f"Content-Type: {kind}", *extra_headers, "", ""]
        ).encode()
        + body
    )


def chunked(body: bytes) -> bytes:
    return b"".join(
        b"%x;note\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in (body[:17], body[17:], b"")
    )


META_CHARSET_HTML = '<meta charset="GB2312">镕'
PLAIN_RESPONSE = http(b"plain")
PLAIN_DIGEST = hashlib.sha256(PLAIN_RESPONSE).hexdigest()
VALID_RECORDS = [
    record("warcinfo", "", b"software: none"),
    record("request", "a", b"GET / HTTP/1.1\r\n\r\n"),
    record("response", "dns", b"127.0.0.1", "Content-Type: text/dns"),
    record(
        "response",
        "a",
        PLAIN_RESPONSE,
        "WARC-Payload-Digest: x",
        f"WARC-Block-Digest: sha256:{PLAIN_DIGEST}",
    ),
    record(
        "response",
        "b",
        http(
            chunked(gzip.compress(b"z")),
            "Transfer-Encoding: chunked",
            "content-encoding: gzip",
        ),
    ),
    record(
        "response",
        "c",
        http(
            zlib.compress(META_CHARSET_HTML.encode("gbk")), "Content-Encoding: deflate"
        ),
    ),
    record("response", "d", http(b"\x80", kind="TEXT/HTML; charset=ISO-8859-1")),
    record("response", "e", http(b"\xff", kind="text/html; charset=nonsense")),
    record("response", "f", http(b"")),
    record("revisit", "g", b"", "WARC-Payload-Digest: x"),
    record("revisit", "elsewhere", b"", "WARC-Payload-Digest: y"),
    record("response", "image", http(b"\x89PNG", kind="image/png")),
    record("response", "gone", http(b"not found", status=404)),
    record("response", "garbled", http(b"not gzip", "Content-Encoding: gzip")),
    record(
        "response",
        "unfinished",
        http(b"f" * 40 + b"\r\nshort", "Transfer-Encoding: chunked"),
    ),
    record("response", "headless", b"<html>"),
]
EXPECTED_PAGES = list(
    zip("abcdefg", ["plain", "z", META_CHARSET_HTML, "€", "�", "", "plain"])
)


@pytest.mark.parametrize("rows", [ROWS, []])
def test_archive_round_trips_without_manifest(
    spark, tmp_path, nothing_fits_broadcast, rows
):
    write_archive(pages(spark, rows), str(tmp_path), SMALL_ARCHIVE_SETTINGS)
    actual = extract_pages(read_crawl(spark, str(tmp_path)))
    assert_same_rows(actual.select("html"), [(html or "",) for *_, html in rows])
