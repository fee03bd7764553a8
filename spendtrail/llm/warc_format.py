"""Byte-level serialization and lazy parsing of WARC records (ISO 28500)."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

# A gzip header with the conventional "sl" (skip lengths) field: compressed, then uncompressed size.
_SIZED_MEMBER_HEADER = struct.Struct("<4s6s6sII")
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_INFLATE_CHUNK_BYTES = 256
_MAX_LINE_BYTES = 1 << 24


class Record(NamedTuple):
    """Headers by lower-case name, and a lazy block reader valid until the next record is read."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def serialize(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize one WARC record, adding the ``Content-Length`` header."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("A WARC header cannot hold a line break")
    header_bytes = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return b"".join([header_bytes, BLANK_LINE, block, BLANK_LINE])


def sized_member(record: bytes) -> bytes:
    """Build a gzip member that stores its own size, so readers can skip it without inflating it."""
    body = zlib.compress(record, level=1, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _SIZED_MEMBER_HEADER.size + len(body) + len(trailer)
    header = _SIZED_MEMBER_HEADER.pack(
        _GZIP_WITH_EXTRA, b"\0\0\0\0\0\xff", _SKIP_LENGTHS, size, len(record)
    )
    return header + body + trailer


def parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the fields after a version or status line, merging folded lines and repeated names."""
    headers: dict[str, str] = {}
    name = None
    for line in header_bytes.decode(errors="replace").split("\n")[1:]:
        if name and line[:1] in (" ", "\t"):
            headers[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _parse_record_headers(header_bytes: bytes) -> tuple[dict[str, str], int]:
    headers = parse_headers(header_bytes)
    if (
        not header_bytes.startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"Not the start of a WARC record: {header_bytes[:60]!r}")
    return headers, int(headers["content-length"])


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    if len(content := stream.read(length)) < length:
        raise EOFError("The archive ends inside a record")
    return content


def _iter_stream_records(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline(_MAX_LINE_BYTES):
        lines = []
        while line.strip():
            lines.append(line)
            line = (
                stream.readline(_MAX_LINE_BYTES)
                if lines[0].startswith(b"WARC/")
                else b""
            )
        if lines:
            headers, length = _parse_record_headers(b"".join(lines))
            block_end = stream.tell() + length
            yield Record(headers, partial(_read_exactly, stream, length))
            if stream.tell() < block_end:
                stream.seek(block_end - 1)
                _read_exactly(stream, 1)


def _parse_gzip_member(member: bytes) -> Record:
    """Decompress just enough to parse the headers, deferring the rest until the block is read."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    buffer = decompressor.decompress(member, _INFLATE_CHUNK_BYTES)
    while (
        BLANK_LINE not in buffer
        and decompressor.unconsumed_tail
        and not decompressor.eof
    ):
        buffer += decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
    header_bytes, _, block_prefix = buffer.partition(BLANK_LINE)
    headers, length = _parse_record_headers(header_bytes)
    return Record(
        headers,
        lambda: (block_prefix + decompressor.decompress(decompressor.unconsumed_tail))[
            :length
        ],
    )


def iter_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, raising if it is corrupt or truncated.

    Unread blocks are skipped. Only gzip members that do not store their size have to be
    decompressed to find their end.
    """
    while (
        len(header := file.read(_SIZED_MEMBER_HEADER.size)) == _SIZED_MEMBER_HEADER.size
    ):
        magic, _, extra_field, size, _ = _SIZED_MEMBER_HEADER.unpack(header)
        if (magic, extra_field) != (_GZIP_WITH_EXTRA, _SKIP_LENGTHS) or size <= len(
            header
        ):
            break
        yield _parse_gzip_member(header + _read_exactly(file, size - len(header)))
    file.seek(-len(header), io.SEEK_CUR)
    is_gzip = header.startswith(_GZIP_WITH_EXTRA[:2])
    yield from _iter_stream_records(
        gzip.GzipFile(fileobj=file, mode="rb") if is_gzip else file
    )
