"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

RESPONSE, REVISIT = "response", "revisit"

RECORD_STRUCT = pa.struct(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_UNKNOWN_URL = "about:blank"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def build_record_fields(
    page_id: int | None, url: str | None, digest: str, original: int | None
) -> dict:
    """Build a page's record fields. The record is a revisit if an ``original`` page id is given."""
    return {
        "page_id": page_id,
        "url": url,
        "record_id": _derive_record_id(page_id, digest),
        "record_type": RESPONSE if original is None else REVISIT,
        "refers_to_record": (
            None if original is None else _derive_record_id(original, digest)
        ),
        "payload_digest": f"sha256:{digest}",
    }


def encode_record(
    fields: Mapping, payload: bytes, date: str, compression_level: int
) -> bytes:
    """Serialize and compress a record. A revisit keeps the HTTP headers but omits the payload."""
    url = _INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), fields["url"] or _UNKNOWN_URL
    )
    is_revisit = fields["record_type"] == REVISIT
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _HEADER_TERMINATOR
        + (b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": fields["record_type"],
        "WARC-Record-ID": fields["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": fields["payload_digest"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": fields["refers_to_record"],
        "X-Page-ID": fields["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header_bytes + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        compression_level,
        mtime=0,
    )


def decode_record(record: bytes) -> dict:
    """Parse an uncompressed record into its ``RECORD_STRUCT`` fields."""
    header_bytes, _, body = record.partition(_HEADER_TERMINATOR)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("not a complete WARC record")
    block = body[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    return {
        "page_id": int(headers["x-page-id"]) if "x-page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload": block.partition(_HEADER_TERMINATOR)[2] if is_http else block,
    }


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(1 << 16):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(1 << 16)):
                raise EOFError(f"the record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _derive_record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"
