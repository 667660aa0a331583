"""Serialize and parse individual WARC 1.1 response and revisit records."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def _record_id(collection: str, page_key: int | str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{collection}#{page_key}').urn}>"


def _format_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def format_record(page: Mapping, collection: str, date: str) -> tuple[str, bytes]:
    """Serialize a page (`page_id`, `url`, `payload`, `refers_to`) and return its record id and bytes.

    A page that refers to another one becomes a revisit record, which holds only the HTTP headers.
    """
    page_id = page["page_id"]
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    url = _INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or _UNKNOWN_URL
    )
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record_id = _record_id(
        collection, f"{url} {digest}" if page_id is None else page_id
    )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(collection, page["refers_to"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_headers(_VERSION, warc_headers) + block + _BLANK_LINE


def parse_records(content: bytes) -> Iterator[dict]:
    """Parse the records in `content`, finding their ends by Content-Length, never by scanning."""
    offset = 0
    while offset < len(content):
        header_end = content.index(_BLANK_LINE, offset)
        version, *lines = content[offset:header_end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(headers["Content-Length"])
        if version != _VERSION or not content.startswith(_BLANK_LINE, block_end):
            raise ValueError(
                f"The WARC record at byte {offset} of its frame is damaged."
            )
        payload = content[block_start:block_end].partition(_BLANK_LINE)[2]
        yield {
            "record_id": headers["WARC-Record-ID"],
            "record_type": headers["WARC-Type"],
            "page_id": (
                int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
            ),
            "url": headers["WARC-Target-URI"],
            "refers_to": headers.get("WARC-Refers-To"),
            "payload": payload if headers["WARC-Type"] == "response" else None,
        }
        offset = block_end + len(_BLANK_LINE)
