"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension field, as permitted by the standard, that holds the page's row ID.
PAGE_ID_FIELD = "WARC-Page-ID"
# Placeholder for a missing URL, because a response requires a target URI.
DEFAULT_TARGET_URI = "about:blank"

_UNSAFE_URI_CHARACTERS = re.compile(r"[\x00-\x20\x7f<>]")
_SHA1_DIGEST = re.compile(
    r"sha1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", re.ASCII | re.IGNORECASE
)
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")


def record_id(capture: dict, payload_digest: str, record_type: str) -> str:
    """Return a deterministic record ID, so that a revisit can reference a response written by another task."""
    key = (
        record_type,
        capture["page_id"],
        _format_target_uri(capture["url"]),
        _format_warc_date(capture["captured_at"]),
        payload_digest,
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key)).urn}>"


def serialize_capture(capture: dict) -> bytes:
    """Serialize a response with its payload, or a revisit with its HTTP headers and a reference to any ``original``."""
    original = capture["original"]
    digest = capture["payload_digest"]
    fields = {
        "WARC-Type": capture["record_type"],
        "WARC-Record-ID": record_id(capture, digest, capture["record_type"]),
        "WARC-Date": _format_warc_date(capture["captured_at"]),
        "WARC-Target-URI": _format_target_uri(capture["url"]),
        PAGE_ID_FIELD: capture["page_id"],
        "WARC-Payload-Digest": digest and _format_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
    }
    if capture["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
    if original:
        fields["WARC-Refers-To"] = record_id(original, digest, "response")
        fields["WARC-Refers-To-Target-URI"] = _format_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = _format_warc_date(original["captured_at"])
    return _serialize_record(fields, capture["http_head"] + (capture["payload"] or b""))


def serialize_warcinfo(file_name: str, written_at: datetime) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": _format_warc_date(written_at),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: releasedesk\r\nformat: WARC File Format 1.1\r\n"
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises ``ValueError`` if a record is corrupt or truncated.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while (line := stream.readline()).strip():
            if line[:1] in b" \t":
                fields[name] = (
                    f"{fields.get(name, '')} {line.strip().decode(errors='replace')}".lstrip(
                        " "
                    )
                )
            else:
                raw_name, _, value = line.partition(b":")
                name = raw_name.strip().decode(errors="replace").lower()
                fields[name] = value.strip().decode(errors="replace")
        content_length = int(fields.get("content-length", -1))
        block = stream.read(max(content_length, 0))
        expected_digest = _parse_digest(fields.get("warc-block-digest"))
        if (
            len(block) != content_length
            or expected_digest
            and expected_digest != hashlib.sha1(block).hexdigest()
        ):
            raise ValueError(
                f"record {fields.get('warc-record-id')} is cut off or damaged"
            )
        yield fields, block


def parse_capture(fields: dict[str, str], block: bytes) -> dict:
    """Parse a response or revisit record into a capture.

    The payload digest is computed for a response and read from the header for a revisit.
    """
    header_end = (
        _HEADER_TERMINATOR.search(block) if block.startswith(b"HTTP/") else None
    )
    is_response = fields["warc-type"] == "response"
    header_length = header_end.end() if header_end else 0 if is_response else len(block)
    payload = block[header_length:] if is_response else None
    page_id = fields.get(PAGE_ID_FIELD.lower())
    url = fields.get("warc-target-uri", DEFAULT_TARGET_URI).strip("<>")
    return {
        "page_id": int(page_id) if page_id else None,
        "url": None if url == DEFAULT_TARGET_URI else url,
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "record_type": fields["warc-type"],
        "payload_digest": (
            hashlib.sha1(payload).hexdigest()
            if is_response
            else _parse_digest(fields.get("warc-payload-digest"))
        ),
        "http_head": block[:header_length],
        "payload": payload,
        "payload_bytes": len(payload) if is_response else None,
        "record_id": fields.get("warc-record-id"),
        "refers_to_id": fields.get("warc-refers-to"),
    }


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def _format_target_uri(url: str | None) -> str:
    return _UNSAFE_URI_CHARACTERS.sub(
        lambda match: quote(match[0]), url or DEFAULT_TARGET_URI
    )


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _parse_digest(labelled_digest: str | None) -> str | None:
    match = _SHA1_DIGEST.fullmatch(labelled_digest or "")
    return (
        match and (match[1] or base64.b32decode(match[2], casefold=True).hex()).lower()
    )
