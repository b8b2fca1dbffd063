"""Single records of the WARC 1.1 format (ISO 28500). For use inside tasks."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A target is mandatory; this one stands for a page without an address.
DEFAULT_TARGET_URI = "about:blank"
# An extension field, which other readers ignore.
PAGE_ID_FIELD = "WARC-Page-ID"


def digest(content: bytes) -> str:
    """SHA-1 in upper-case base32, labelled with its algorithm."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(*identity: object) -> str:
    """An id that depends on nothing but what the record stands for."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(identity))}>"


def target(url: str | None) -> str:
    """The URL with spaces and control characters percent-encoded, so that it cannot break a header."""
    return re.sub(
        r"[\x00-\x20\x7f]",
        lambda found: f"%{ord(found[0]):02X}",
        url or DEFAULT_TARGET_URI,
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """The record that opens a file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tonebridge\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, copy: int, original: dict | None, date: str) -> bytes:
    """A response that holds the page's payload or, given the ``original`` page that does, a revisit of it."""
    payload = page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(page["page_id"], page["content"], copy, date),
        "WARC-Date": date,
        "WARC-Target-URI": target(page["url"]),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(fields, http.encode() + payload)
    referral = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id(original["page_id"], page["content"], 0, date),
        "WARC-Refers-To-Target-URI": target(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(fields | referral, http.encode())


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's fields, under lower-case names, and its block. A damaged record raises ``ValueError``."""
    while first_line := stream.readline():
        if not first_line.startswith(b"WARC/"):
            raise ValueError(
                f"expected the start of a record, found {first_line[:40]!r}"
            )
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.strip().decode()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or fields.get(
            "warc-block-digest"
        ) != digest(block):
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not match its length and digest"
            )
        yield fields, block


def _serialize_record(fields: dict, block: bytes) -> bytes:
    fields = fields | {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([VERSION, header.encode(), BLANK_LINE, block, BLANK_LINE])
