"""Byte-level serialization and parsing of WARC records (ISO 28500, version 1.1)."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
VERSION = b"WARC/1."
VERSION_LINE = re.compile(rb"(?<!/)WARC/1\.\d\r\n")
MAX_HEADER_BYTES = 2**20

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"

# Deflate's maximum compression ratio is about 1000:1, so this also bounds a chunk's decompressed size.
CHUNK_BYTES = 2**13
MAX_BUFFERED_CHUNKS = 16

# Chunk stream sentinels: EDGE is a boundary that no record spans; BROKEN marks the partial record as corrupt.
EDGE, BROKEN = b"", None

Fields = list[tuple[str, str]]
Record = tuple[int, Fields | None, bytes]


def digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 of a payload, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )


def parse_header_fields(lines: bytes) -> Fields:
    """Parse `Name: value` lines in order, lowercasing names. Folded lines are joined and non-field lines skipped."""
    text = lines.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = re.sub(r"\r?\n[ \t]+", " ", text)
    parts = (line.partition(":") for line in text.split("\n"))
    return [(name.lower(), value.strip()) for name, colon, value in parts if colon]


def iter_file_records(file: BinaryIO, compressed: bool) -> Iterator[Record]:
    """Iterate over the records of a seekable archive using `split_records`."""
    if compressed:
        return split_records(_decompress_members(file))
    size = file.seek(0, io.SEEK_END)
    file.seek(0)
    return split_records(iter(lambda: file.read(MAX_HEADER_BYTES), b""), size)


def split_records(
    chunks: Iterable[bytes | None], size: float = math.inf
) -> Iterator[Record]:
    """Yield the offset, header fields and block of each record in an arbitrarily chunked byte stream.

    Blocks are delimited by `Content-Length`, so they may contain any bytes. Unparseable bytes, or a record
    with an incorrect length, yield a single entry with no fields, and parsing resumes at the next record.
    A length that extends past an `EDGE` or the stream's `size` is rejected without reading further.
    """
    buffer = bytearray()
    offset = 0
    required_bytes = 0
    resyncing = False
    for chunk in chain(chunks, [EDGE]):
        if chunk is BROKEN:
            if not resyncing:
                yield offset, None, b""
            buffer, offset, required_bytes, resyncing = (
                bytearray(),
                offset + len(buffer),
                0,
                True,
            )
            continue
        buffer += chunk
        pos, has_more = 0, chunk != EDGE
        while len(buffer) - pos >= (
            max(required_bytes, len(VERSION)) if has_more else 1
        ):
            header_end = (
                buffer.find(BLANK_LINE, pos, pos + MAX_HEADER_BYTES)
                if buffer.startswith(VERSION, pos)
                else None
            )
            if header_end == -1 and len(buffer) - pos < MAX_HEADER_BYTES and has_more:
                break
            # A truncated header runs into the next record's version line.
            if (
                header_end
                and header_end > 0
                and not VERSION_LINE.search(buffer, pos + 1, header_end)
            ):
                fields = parse_header_fields(buffer[pos:header_end])
                length = dict(fields).get("content-length", "")
                if re.fullmatch("[0-9]{1,20}", length):
                    start = header_end + len(BLANK_LINE)
                    required_bytes = start + int(length) + len(BLANK_LINE) - pos
                    if (
                        len(buffer) - pos < required_bytes <= size - offset - pos
                        and has_more
                    ):
                        break
                    if buffer.startswith(BLANK_LINE, start + int(length)):
                        yield offset + pos, fields, bytes(
                            buffer[start : start + int(length)]
                        )
                        pos = pos + required_bytes
                        required_bytes = 0
                        resyncing = False
                        continue
            next_pos = buffer.find(VERSION, pos + 1)
            next_pos = (
                next_pos
                if next_pos >= 0
                else max(pos + 1, len(buffer) - len(VERSION) + 1)
            )
            if not resyncing and buffer[pos:next_pos].strip():
                resyncing = True
                yield offset + pos, None, b""
            pos, required_bytes = next_pos, 0
        offset += pos
        del buffer[:pos]


def _decompress_members(file: BinaryIO) -> Iterator[bytes | None]:
    """Yield the decompressed chunks of all gzip members, with an `EDGE` before each member that starts a record.

    A truncated member consumes bytes from later members before the error is detected. Each member's last
    chunks are therefore buffered until its checksum is verified, and dropped if that fails and another member follows.
    """
    start, size = 0, file.seek(0, io.SEEK_END)
    while file.seek(start) < size:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        pending = deque()
        with suppress(zlib.error):
            while not decompressor.eof and (compressed := file.read(CHUNK_BYTES)):
                if chunk := decompressor.decompress(compressed):
                    pending += (
                        [EDGE, chunk]
                        if not pending and chunk.startswith(VERSION)
                        else [chunk]
                    )
                if len(pending) > MAX_BUFFERED_CHUNKS:
                    yield pending.popleft()
        start = (
            file.tell() - len(decompressor.unused_data)
            if decompressor.eof
            else _find_next_member(file, start + 1)
        )
        if decompressor.eof or start == size:
            yield from pending
        if not decompressor.eof:
            yield BROKEN


def _find_next_member(file: BinaryIO, start: int) -> int:
    """Return the offset of the next candidate gzip header, or the end of the file if there is none."""
    while True:
        file.seek(start)
        chunk = file.read(CHUNK_BYTES + len(GZIP_MAGIC))
        if GZIP_MAGIC in chunk:
            return start + chunk.index(GZIP_MAGIC)
        if len(chunk) <= CHUNK_BYTES:
            return start + len(chunk)
        start += CHUNK_BYTES
