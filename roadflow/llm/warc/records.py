"""The ``.warc.zst`` file format: a dictionary in a skippable frame, then one frame per record."""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# Defined by the WARC 1.1 standard and its specification for Zstandard compression.
WARC_VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_RECORD_END = b"\r\n\r\n"

PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


class Record(NamedTuple):
    """An archived page. A revisit omits the payload but keeps its size and hex SHA-1 digest."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    refers_to_url: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def _encode_uri(url: str | None) -> str:
    return quote(url or PLACEHOLDER_URL, _URL_SAFE_CHARS)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_encode_uri(url)} {page_id} {digest}').urn}>"


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def format_record(record: Record, date: str) -> bytes:
    """Serialize a record as WARC. The id is derived from its content, so retries are idempotent."""
    digest = record.payload_digest
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(record.url),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == "revisit":
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                record.refers_to, record.refers_to_url, digest
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(record.refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": record.refers_to,
        }
    return _format_header(WARC_VERSION, fields) + block + _RECORD_END


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Parse uncompressed WARC records. Raise ValueError on bad framing or a digest mismatch."""
    while first_line := stream.readline():
        fields = _read_header_fields(stream)
        block = io.BytesIO(stream.read(int(fields.get("content-length", 0))))
        if (
            first_line.strip() != WARC_VERSION.encode()
            or stream.read(len(_RECORD_END)) != _RECORD_END
        ):
            raise ValueError("The archive holds a torn record.")
        payload_bytes = int(_read_header_fields(block)["content-length"])
        digest = base64.b32decode(
            fields["warc-payload-digest"].removeprefix("sha1:")
        ).hex()
        payload = block.read() if fields["warc-type"] == "response" else None
        if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"The payload of {fields['warc-record-id']} is damaged.")
        page_ids = {
            name: int(value)
            for name, value in fields.items()
            if name.endswith("page-id")
        }
        page = page_ids.get("page-id"), fields["warc-target-uri"]
        refers_to = page_ids.get("refers-to-page-id"), fields.get(
            "warc-refers-to-target-uri"
        )
        yield Record(
            *page, fields["warc-type"], *refers_to, payload_bytes, digest, payload
        )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of a file."""
    return (
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(dictionary))
        + dictionary
    )


def read_dictionary_frame(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Read a file's leading dictionary frame and return a decompressor for its records."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("The archive does not start with a dictionary frame.")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(file.read(size)))
