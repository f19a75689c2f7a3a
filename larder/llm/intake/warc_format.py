"""Streaming serialisation and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from larder.errors import StorageError

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = """record_id string, chunk_no int, is_last boolean, data binary, bytes_so_far long,
    digest_so_far string, record_type string, page_id string, url string, refers_to string,
    stated_digest string"""

_MAX_LINE_BYTES = 1 << 20
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")


def base32(digest: bytes) -> str:
    """Encode a digest as Base32, the conventional encoding for WARC digests."""
    return base64.b32encode(digest).decode()


def escape_field(value: str) -> str:
    """Percent-encode spaces and control characters so the value is safe in a header field."""
    return _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), value)


def build_record_header(
    fields: Mapping[str, str | None], payload_bytes: int, has_payload: bool
) -> bytes:
    """Build the WARC header and HTTP response header that precede a record's payload."""
    http_header = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {payload_bytes}\r\n\r\n"
    )
    field_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{field_lines}"
        "Content-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(http_header) + payload_bytes * has_payload}\r\n\r\n{http_header}"
    ).encode()


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield `CHUNK_SCHEMA` rows for every record in an uncompressed stream."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        fields = _read_fields(stream) if line.startswith(b"WARC/") else {}
        if not fields.get("content-length", "").isdecimal():
            raise StorageError(f"no WARC record with a length begins at {line[:40]!r}")
        remaining_bytes = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            remaining_bytes -= _skip_http_header(stream, remaining_bytes)
        yield from _payload_chunks(stream, remaining_bytes, chunk_bytes, fields)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _skip_http_header(stream: BinaryIO, max_bytes: int) -> int:
    skipped_bytes = 0
    while line := stream.readline(min(max_bytes - skipped_bytes, _MAX_LINE_BYTES)):
        skipped_bytes += len(line)
        if line in (b"\r\n", b"\n"):
            break
    return skipped_bytes


def _payload_chunks(
    stream: BinaryIO, payload_bytes: int, chunk_bytes: int, fields: Mapping[str, str]
) -> Iterator[tuple]:
    record_id = fields.get("warc-record-id")
    field_names = (
        "warc-type",
        "page-id",
        "warc-target-uri",
        "warc-refers-to",
        "warc-payload-digest",
    )
    metadata = tuple(map(fields.get, field_names))
    hasher = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, payload_bytes)
        data = stream.read(stop - start)
        if len(data) < stop - start:
            raise StorageError(f"the record {record_id} is cut short")
        hasher.update(data)
        yield record_id, chunk_no, stop == payload_bytes, data, stop, base32(
            hasher.digest()
        ), *metadata
