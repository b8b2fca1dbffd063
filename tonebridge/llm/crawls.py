"""Read WARC files from any crawler, without a manifest.

The files are ingested like all raw files: listing is distributed, each file is streamed by one task, and a ledger
tracks them all. A file with truncated records or digest mismatches yields no rows. A response that was archived
intact but is malformed as sent by the server is quarantined individually.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.llm.warc import READ_BATCH_BYTES
from tonebridge.llm.warc_records import BLANK_LINE
from tonebridge.plans.sizing import broadcast_if_small
from tonebridge.plans.workspace import materialize, prepare_for_skew_join
from tonebridge.sources.intake import IngestResult, take_in
from tonebridge.sources.listing import list_files
from tonebridge.sources.scans import Columns, FileFormat, number_records
from tonebridge.sources.splits import LONGEST_RECORD, TOO_LONG, BrokenFile, Split

TEXT_FIELDS = (
    "record_type",
    "url",
    "date",
    "status",
    "media_type",
    "payload_digest",
    "html",
    "bad_line",
)
HTML_TYPES = ("text/html", "application/xhtml+xml")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
MAX_HEADER_BYTES = 1 << 20
CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
CHARSET_PATTERN = r"(?i)charset\s*=\s*[\"']?([\w.:-]+)"
# Decode these charsets as their supersets, per the WHATWG Encoding Standard.
CHARSET_SUPERSETS = {
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso-8859-1": "cp1252",
    "us-ascii": "cp1252",
}

NOT_WARC_ERROR = "it holds something other than WARC records"
LENGTH_MISMATCH_ERROR = "a record does not have the length that its header says"
DIGEST_MISMATCH_ERROR = "a record does not match its digest"


def read_crawl(spark: SparkSession, paths: str | Sequence[str]) -> IngestResult:
    """Read HTTP responses and revisits from all plain or compressed WARC files under ``paths``, with their ledger.

    Records have ``record_type, url, date, status, media_type, payload_digest`` and ``html``; missing fields are null.
    ``html`` is the full decompressed and decoded body of an HTML response, and null otherwise. The charset comes from
    the HTTP header, falling back to a ``meta`` tag and then UTF-8; invalid bytes become U+FFFD. Requests, metadata and
    other record types are skipped. Duplicate records are kept, and an empty file yields no records.
    """
    schema = ", ".join(f"{name} string" for name in TEXT_FIELDS)
    casts = {
        "date": F.col("date").try_cast("timestamp"),
        "status": F.col("status").cast("int"),
    }
    return take_in(
        list_files(spark, paths),
        FileFormat(schema, _decode, lambda df: df.withColumns(casts), "html"),
    )


def extract_pages(crawl: IngestResult) -> DataFrame:
    """Return ``page_id, url, html`` for every HTML response with status 200, and for every revisit of one.

    Ids increase in file and record order. A revisit takes its HTML from a response with the same payload digest (the
    minimum if several differ), and is dropped if the crawl has no match. As long as the revisited digests are small
    enough to broadcast, no other HTML is shuffled.
    """
    records = number_records(crawl.records, "page_id").filter(
        F.coalesce("status", F.lit(200)) == 200
    )
    responses = records.filter(F.isnotnull("html"))
    revisits = records.filter(F.col("record_type") == "revisit").drop("html")
    revisited_digests = broadcast_if_small(
        materialize(revisits.select("payload_digest").distinct())
    )
    originals = responses.join(
        revisited_digests, "payload_digest", "left_semi"
    ).groupBy("payload_digest")
    resolved = revisits.join(
        prepare_for_skew_join(originals.agg(F.min("html").alias("html"))),
        "payload_digest",
    )
    return responses.unionByName(resolved).select("page_id", "url", "html")


def _decode(split: Split) -> Iterator[Columns]:
    def build_columns() -> Columns:
        return {
            name: pa.array([row.get(name) for row in batch], pa.string())
            for name in TEXT_FIELDS
        }

    batch, batch_bytes = [], 0
    for warc_headers, block in _iter_records(split.content()):
        is_http = (
            warc_headers.get("content-type", "application/http")
            .lower()
            .startswith("application/http")
        )
        if is_http and warc_headers.get("warc-type") in ("response", "revisit"):
            batch.append(_row(warc_headers, block))
            batch_bytes += 512 + len(batch[-1].get("html", ""))
        if batch_bytes >= READ_BATCH_BYTES:
            yield build_columns()
            batch, batch_bytes = [], 0
    yield build_columns()


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise BrokenFile(NOT_WARC_ERROR)
        header = bytearray()
        while (line := stream.readline(MAX_HEADER_BYTES - len(header))).strip():
            header += line
        warc_headers = _parse_header_fields(header)
        if not re.fullmatch(
            "[0-9]{1,18}", length := warc_headers.get("content-length", "")
        ):
            raise BrokenFile(LENGTH_MISMATCH_ERROR)
        if int(length) > LONGEST_RECORD:
            raise BrokenFile(TOO_LONG)
        block = stream.read(int(length))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise BrokenFile(LENGTH_MISMATCH_ERROR)
        if not _passes_digest_check(block, warc_headers.get("warc-block-digest", "")):
            raise BrokenFile(DIGEST_MISMATCH_ERROR)
        yield warc_headers, block


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\n"))
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _passes_digest_check(block: bytes, labelled_digest: str) -> bool:
    """Verify a block against its base32 or hex digest. A missing digest or unknown algorithm passes."""
    algorithm, _, expected = labelled_digest.lower().replace("-", "").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def _row(warc_headers: dict[str, str], block: bytes) -> dict[str, str | None]:
    head, body, *_ = *re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""
    headers = _parse_header_fields(head)
    status = re.match(rb"HTTP/\S+ +([0-9]{3})", head)
    row = {
        "record_type": warc_headers["warc-type"],
        "url": warc_headers.get("warc-target-uri", "").strip("<>") or None,
        "date": warc_headers.get("warc-date"),
        "status": status and status[1].decode(),
        "media_type": headers.get("content-type", "").partition(";")[0].strip().lower()
        or None,
        "payload_digest": warc_headers.get("warc-payload-digest"),
    }
    if row["record_type"] == "revisit":
        return row
    try:
        if not status:
            raise ValueError("there is no status line")
        return row | (
            {"html": _text(_decode_body(body, headers), headers)}
            if row["media_type"] in HTML_TYPES
            else {}
        )
    except (ValueError, zlib.error) as error:
        return {
            "bad_line": f"{warc_headers.get('warc-record-id')} {row['url']}: {error}"
        }


def _decode_body(body: bytes, headers: dict[str, str]) -> bytes:
    if body and "chunked" in headers.get("transfer-encoding", "").lower():
        body = b"".join(_iter_chunks(body))
    if not body or (encoding := headers.get("content-encoding", "").lower()) in (
        "",
        "identity",
    ):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"the content encoding {encoding} is not supported")
    # This wbits value auto-detects gzip and zlib headers.
    decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
    content = decompressor.decompress(body, LONGEST_RECORD)
    if not decompressor.eof:
        raise ValueError("the compressed content is cut off or too long")
    return content


def _iter_chunks(body: bytes) -> Iterator[bytes]:
    end = 0
    while chunk_header := CHUNK_SIZE_PATTERN.match(body, end):
        if not (size := int(chunk_header[1], 16)):
            return
        end = min(chunk_header.end() + size, len(body))
        yield body[chunk_header.end() : end]
    raise ValueError("the chunks of the content break off")


def _text(content: bytes, headers: dict[str, str]) -> str:
    meta_tags = re.findall(r"(?i)<meta[^>]*", content[:1024].decode("latin-1"))
    for charset in re.findall(
        CHARSET_PATTERN, " ".join([headers["content-type"], *meta_tags]).lower()
    ):
        try:
            # Some codecs emit lone surrogates, which are invalid in a string column.
            return (
                content.decode(CHARSET_SUPERSETS.get(charset, charset), "replace")
                .encode()
                .decode()
            )
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")
