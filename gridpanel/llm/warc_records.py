"""Read and write WARC records (ISO 28500): header fields followed by a block of declared length."""

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1"
RECORD_END = b"\r\n\r\n"

# Header lines longer than this are assumed to be corrupt.
_MAX_LINE_BYTES = 1 << 24

# Unescaped control characters could terminate a header field or inject a new one.
_FIELD_ESCAPES = {code: quote(chr(code)) for code in (*range(32), 127)}


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding header control characters."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "".join(
        f"{line if line.isprintable() else line.translate(_FIELD_ESCAPES)}\r\n"
        for line in lines
    )
    length_header = f"Content-Length: {len(block)}\r\n\r\n"
    return b"".join(
        [VERSION, b"\r\n", (header + length_header).encode(), block, RECORD_END]
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse fields up to a blank line, lowercasing names and joining repeats with commas."""
    fields, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and fields:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def scan_headers(stream: BinaryIO) -> Iterator[tuple[int, dict[str, str]]]:
    """Yield each record's offset and header fields, leaving the stream at the start of its block.

    Any unread part of a block is skipped by seeking. Raises `ValueError` on a malformed record.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        offset = stream.tell() - len(line)
        fields = _read_fields(stream) if line.startswith(b"WARC/") else {}
        if not fields.get("content-length", "").isdecimal():
            raise ValueError(f"no record starts at byte {offset}")
        end = stream.tell() + int(fields["content-length"])
        yield offset, fields
        stream.seek(end)
        if not stream.read(2).isspace():
            raise ValueError(f"the record at byte {offset} does not end where it says")


def _decode_chunked_body(stream: BinaryIO) -> bytes:
    chunks = []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(size))
        stream.readline()
    return b"".join(chunks)


def decode_block(fields: Mapping[str, str], block: bytes) -> tuple[int | None, bytes]:
    """Return a block's HTTP status and payload, or ``(None, block)`` if it is not HTTP.

    Decodes chunked transfer encoding and gzip or deflate content encoding. Crawlers often decode
    the body but keep the header, so a body that does not match its declared encoding is returned
    as is.
    """
    if not fields.get("content-type", "").startswith("application/http"):
        return None, block
    stream = io.BytesIO(block)
    start_line = stream.readline().split()
    headers = _read_fields(stream)
    has_status = (
        len(start_line) > 1 and start_line[1].isdigit() and len(start_line[1]) == 3
    )
    status = int(start_line[1]) if has_status else None
    body = stream.read()
    try:
        if "chunked" in headers.get("transfer-encoding", "").lower():
            body = _decode_chunked_body(io.BytesIO(body))
        if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
            body = zlib.decompress(body, zlib.MAX_WBITS | 32)
    except (ValueError, zlib.error):
        return status, body
    return status, body


def open_archive(file: BinaryIO, name: str) -> BinaryIO:
    """Wrap an open WARC file in a seekable stream, decompressing it if ``name`` ends in ``.gz``."""
    buffered = io.BufferedReader(file, 1 << 18)
    return (
        io.BufferedReader(gzip.GzipFile(fileobj=buffered))
        if name.endswith(".gz")
        else buffered
    )
