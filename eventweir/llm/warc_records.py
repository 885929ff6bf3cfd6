"""Serialize and parse WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"
_BLANK_LINES = (b"\r\n", b"\n")
_MAX_HEADER_BYTES = 16 * 1024**2
_CHUNK_BYTES = 1024**2
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_record(page: dict, date: str, fallback_id: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record without a payload if `refers_to` is set.

    A response's record id is derived from its page id and payload, so a revisit in any file can reference it.
    """
    digest = base64.b32encode(page["sha1"]).decode()
    refers_to = page["refers_to"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}\r\n\r\n"
    block = http_header.encode() + (page["payload"] if refers_to is None else b"")
    is_referenceable = refers_to is None and page["page_id"] is not None
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(
            page["page_id"] if is_referenceable else fallback_id, digest
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if refers_to is not None:
        reference_fields = {
            "WARC-Refers-To": _record_id(refers_to, digest),
            "Refers-To-Page-ID": refers_to,
        }
        fields |= {"WARC-Profile": _REVISIT_PROFILE, **reference_fields}
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, RECORD_END])


def split_records(
    stream: BinaryIO,
) -> Iterator[tuple[bytes, dict[str, str], Iterator[bytes]]]:
    """Yield each record's raw header, parsed fields and content chunks. Exhaust the chunks before advancing.

    Records are delimited only by Content-Length. A malformed or truncated record raises ValueError.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line in _BLANK_LINES:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record but found {line[:40]!r}")
        header, fields = _read_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a WARC record has no valid Content-Length")
        yield line + header, fields, _read_chunks(stream, int(fields["content-length"]))


def parse_record(fields: dict[str, str], block: BinaryIO) -> dict:
    """Parse a record into a row. Size and digest are computed from the payload, or read from a revisit's headers."""
    http_headers = {}
    if fields.get("content-type", "").startswith("application/http"):
        block.readline()
        _, http_headers = _read_fields(block)
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(http_headers.get("content-length"))
        digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    else:
        payload = block.read()
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _read_fields(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Read a header through its terminating blank line. Return the raw bytes and the fields keyed by lowercase name."""
    header, fields, name = bytearray(), {}, None
    while line := stream.readline(_MAX_HEADER_BYTES):
        header += line
        if line in _BLANK_LINES:
            break
        if len(header) > _MAX_HEADER_BYTES:
            raise ValueError("the header of a WARC record doesn't end")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return bytes(header), fields


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        if not (chunk := stream.read(min(length, _CHUNK_BYTES))):
            raise ValueError("the archive ends inside a WARC record")
        length -= len(chunk)
        yield chunk


def _record_id(key: object, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}/{digest}').urn}>"


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
