"""Serialization and parsing of WARC records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4
_MAX_LINE_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def compress_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so readers can seek to any record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(header + block + b"\r\n\r\n", _COMPRESSION_LEVEL, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in an uncompressed stream."""
    while version := stream.readline(_MAX_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {version[:20]!r}")
        lines = []
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            lines.append(line)
        fields = parse_fields(b"".join(lines))
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchiveError(
                f"record {fields.get('warc-record-id')} is incomplete"
            )
        yield fields, block


def parse_fields(text: bytes) -> dict[str, str]:
    """Parse fields into a dict keyed by lowercase name.

    Continuation lines and repeated fields are joined with a space.
    """
    fields, name = {}, ""
    for line in text.decode(errors="replace").split("\n"):
        if line[:1] in (" ", "\t"):
            value = line
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
        else:
            continue
        fields[name] = f"{fields.get(name, '')} {value.strip()}".strip()
    return fields


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head and raw payload. Servers may end lines with a bare LF."""
    head, _, payload = block.partition(b"\r\n\r\n")
    if b"\n\n" in head:
        head, _, payload = block.partition(b"\n\n")
    return head, payload
