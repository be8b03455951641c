"""Build, parse and validate individual WARC 1.1 records (ISO 28500), including their digests."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
# WARC requires a target URI, so pages without a URL use this placeholder.
_NO_URL = "about:invalid#no-url"


class CorruptArchive(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


class Page(NamedTuple):
    page_id: int | None
    url: str | None


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def build_warcinfo_record(filename: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        headers, b"software: stallbook\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page,
    payload: bytes,
    digest: str,
    date: str,
    occurrence: int,
    original: Page | None,
) -> bytes:
    """Build a response record, or a revisit record if `original` is given.

    `occurrence` indexes rows with the same page id and payload, keeping their record ids unique.
    """
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page.page_id, digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page.url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD % len(payload) + _BLANK_LINE
    if not original:
        return _serialise_record(headers, http_headers + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original.page_id, digest, 0),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original.url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _serialise_record(headers, http_headers)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream, verifying their digests."""
    for headers, block in _parse_records(stream):
        record_type = headers["WARC-Type"]
        if record_type not in ("response", "revisit"):
            continue
        http_headers, _, payload = block.partition(_BLANK_LINE)
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        if record_type == "response" and sha256(payload) != digest:
            raise CorruptArchive(f"Wrong payload digest in {headers['WARC-Record-ID']}")
        page_id, refers_to = (
            headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
        )
        url = headers["WARC-Target-URI"]
        yield {
            "page_id": page_id and int(page_id),
            "url": None if url == _NO_URL else url,
            "record_id": headers["WARC-Record-ID"],
            "record_type": record_type,
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http_headers)[1]),
            "payload_digest": digest,
            "payload": payload if record_type == "response" else None,
        }


def _serialise_record(headers: dict[str, object], block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": f"sha256:{sha256(block)}",
        "Content-Length": len(block),
    }
    fields = (headers | block_headers).items()
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in fields if value is not None
    )
    return b"".join((_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE))


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if version != _VERSION:
            raise CorruptArchive(f"A record starts with {version[:20]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        is_terminated = stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        if (
            not is_terminated
            or headers["WARC-Block-Digest"] != f"sha256:{sha256(block)}"
        ):
            raise CorruptArchive(
                f"Wrong length or block digest in {headers['WARC-Record-ID']}"
            )
        yield headers, block


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters to prevent header truncation or injection."""
    return (
        _NO_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )
