"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

READ_BYTES = 16 * 1024

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"


class _CorruptRecordError(Exception):
    """Raised when a gzip member is not a valid record. The message is the error code."""


@dataclass(frozen=True)
class Record:
    """A byte range of an archive, with its parsed record (lowercase header names) or error code."""

    offset: int
    length: int
    error: str | None
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def sha1_base32(data: bytes) -> str:
    """Return the base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def header_block(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a start line and the non-null headers, followed by a blank line."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Compress a record into one gzip member, adding the block digest and length headers."""
    framing = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    record = header_block("WARC/1.1", {**headers, **framing}) + block + _BLANK_LINE
    return zlib.compress(record, wbits=_GZIP_WINDOW)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read records sequentially from a seekable stream, keeping one in memory at a time.

    A corrupt byte range yields one item with the error `bad_gzip`, `truncated`, `bad_header` or
    `bad_length`, and reading resumes at the next record. A well-formed record is returned in full,
    with `bad_block_digest` or `bad_payload_digest` if verification fails.
    """
    while stream.read(1):
        offset = stream.seek(-1, io.SEEK_CUR)
        try:
            headers, block = _parse_member(_decompress_member(stream))
        except _CorruptRecordError as error:
            _seek_record(stream, offset + 1)
            yield Record(offset, stream.tell() - offset, str(error))
        else:
            yield _verify_record(offset, stream.tell() - offset, headers, block)


def _decompress_member(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, leaving the stream at the end of the member."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    while not decompressor.eof:
        if not (compressed := stream.read(READ_BYTES)):
            raise _CorruptRecordError("truncated")
        try:
            yield decompressor.decompress(compressed)
        except zlib.error as error:
            raise _CorruptRecordError("bad_gzip") from error
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse a decompressed member into its headers and a block of Content-Length bytes."""
    data = bytearray()
    for chunk in chunks:
        data += chunk
        if _BLANK_LINE in data or not _WARC_MAGIC.startswith(data[: len(_WARC_MAGIC)]):
            break
    raw_headers, separator, data = data.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = parse_int64(headers.get("content-length"))
    if (
        not (separator and raw_headers.startswith(_WARC_MAGIC))
        or length is None
        or length < 0
    ):
        raise _CorruptRecordError("bad_header")
    for chunk in chunks:
        data += chunk
        if len(data) > length + len(_BLANK_LINE):
            break
    if data[length:] != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    return headers, bytes(data[:length])


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, or return None if it is invalid or out of range."""
    try:
        number = int(text)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def _verify_record(
    offset: int, length: int, headers: dict[str, str], block: bytes
) -> Record:
    raw_http_headers = b""
    payload = block
    error = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
    if headers.get("warc-type") == "revisit":
        payload = None
    elif not _digest_matches(headers.get("warc-payload-digest"), payload):
        error = "bad_payload_digest"
    if not _digest_matches(headers.get("warc-block-digest"), block):
        error = "bad_block_digest"
    return Record(
        offset, length, error, headers, _parse_headers(raw_http_headers), payload
    )


def _digest_matches(declared_digest: str | None, data: bytes) -> bool:
    """Verify a base32 or hex `algorithm:value` digest; missing or unsupported digests pass."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return value.rstrip("=") in (base32_digest, digest.hex())


def _seek_record(stream: BinaryIO, position: int) -> None:
    """Seek to the first member at or after `position` with the WARC magic bytes, or to EOF."""
    while True:
        stream.seek(position)
        window = stream.read(READ_BYTES + len(_GZIP_MAGIC))
        magic_offset = window.find(_GZIP_MAGIC)
        if magic_offset < 0 and len(window) <= READ_BYTES:
            return
        position += READ_BYTES if magic_offset < 0 else magic_offset
        if magic_offset >= 0 and _is_record_start(stream, position):
            stream.seek(position)
            return
        position += 1


def _is_record_start(stream: BinaryIO, position: int) -> bool:
    stream.seek(position)
    try:
        prefix = zlib.decompressobj(_GZIP_WINDOW).decompress(
            stream.read(4096), len(_WARC_MAGIC)
        )
    except zlib.error:
        return False
    return prefix == _WARC_MAGIC
