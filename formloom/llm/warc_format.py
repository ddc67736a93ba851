"""Serialize and parse WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from io import BufferedReader, BytesIO

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"


def format_record(fields: dict[str, str], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, so that other tools can seek to it."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(
        b"".join([header.encode(), block, b"\r\n\r\n"]), compresslevel=1, mtime=0
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises `ValueError` if the archive is corrupt.
    """
    stream = BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a record starts with {line[:20]!r}")
            fields = _read_fields(stream)
            length = int(fields.get("content-length", ["-1"])[0])
            if length < 0 or len(block := stream.read(length)) < length:
                raise ValueError("a record has no length, or ends before it")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(str(error)) from error


def _read_fields(stream) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    values = [""]
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.strip().lower(), [])
            values.append(value.strip())
    return fields


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and raw body."""
    separator = _BLANK_LINE.search(block)
    head, body = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    return head.decode("latin-1"), body


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()
