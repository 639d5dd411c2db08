"""Serialization and parsing of individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import string
from collections.abc import Mapping
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    """Raised when a record is inconsistent with its own header or with the index."""


def render_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize header fields and a content block into a WARC record."""
    lines = [_VERSION, *map(": ".join, fields.items()), f"Content-Length: {len(block)}"]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and content block."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = dict(line.partition(": ")[::2] for line in lines)
    block = body.removesuffix(_BLANK_LINE)
    if not version.startswith("WARC/") or fields.get("Content-Length") != str(
        len(block)
    ):
        raise CorruptRecordError(
            f"record {fields.get('WARC-Record-ID')} is cut short or malformed"
        )
    return fields, block


def render_http_headers(payload: bytes) -> bytes:
    """Build the HTTP status line and response headers for an HTML payload."""
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return f"{header_prefix}{len(payload)}".encode() + _BLANK_LINE


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response."""
    return block.partition(_BLANK_LINE)[2]


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, following the WARC convention."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for safe use in a header, or return ``about:blank`` if it is missing."""
    return quote(url, safe=string.punctuation) if url else "about:blank"
