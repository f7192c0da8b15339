"""Encode and parse WARC 1.1 (ISO 28500) records of HTTP responses, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, has invalid framing or fails digest verification."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record and the location of its gzip member in the file. Keys of `headers` are lowercase."""

    offset: int
    stored_bytes: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """Return a digest in the `algorithm:base32` format used by WARC headers."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def encode_record(headers: dict[str, str], block: bytes, level: int = 3) -> bytes:
    """Encode a record as a gzip member, adding the block's length and digest to the headers."""
    headers = headers | {
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return zlib.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Verify and yield an archive's records in order, holding only one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        try:
            content, stored_bytes, buffer = _inflate_member(stream, buffer)
            record = WarcRecord(offset, stored_bytes, *_parse_record(content))
        except (zlib.error, ValueError) as error:
            raise CorruptArchiveError(f"record at byte {offset}: {error}") from error
        yield record
        offset += stored_bytes


def _inflate_member(stream: BinaryIO, buffer: bytes) -> tuple[bytes, int, bytes]:
    """Decompress the gzip member that starts with `buffer`. Return its content, compressed size and leftover bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    n_read = 0
    while buffer:
        n_read += len(buffer)
        chunks.append(decompressor.decompress(buffer))
        if decompressor.eof:
            return (
                b"".join(chunks),
                n_read - len(decompressor.unused_data),
                decompressor.unused_data,
            )
        buffer = stream.read(_READ_BYTES)
    raise ValueError("the file ends inside it")


def _parse_record(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    raw_headers, _, body = content.partition(_BLANK_LINE)
    headers = _parse_header_fields(raw_headers)
    if (
        not raw_headers.startswith(b"WARC/")
        or not headers.get("content-length", "").isdigit()
    ):
        raise ValueError("it has no WARC header")
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ValueError("it doesn't end where its Content-Length says")
    payload, http_headers = body[:length], {}
    _verify_digest(headers, "warc-block-digest", payload)
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = payload.partition(_BLANK_LINE)
        http_headers = _parse_header_fields(raw_http_headers)
    # A revisit record declares the digest of a payload it omits, so that digest cannot be verified.
    if headers.get("warc-type") != "revisit":
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, http_headers, payload


def _parse_header_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding indented continuation lines."""
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines[1:])
    }


def _verify_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    if name in headers:
        algorithm, _, expected = headers[name].partition(":")
        actual = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(actual).decode().rstrip("="),
            actual.hex().upper(),
        ):
            raise ValueError(f"it doesn't match its {name}")
