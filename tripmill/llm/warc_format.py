"""Encode and decode WARC 1.1 (ISO 28500) records, one per gzip member, and locate them within a byte range."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
VERSION_PREFIX = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
MANDATORY_HEADERS = {"warc-record-id", "warc-type", "warc-date", "content-length"}

# Deflate stores incompressible data verbatim, with at most this many bytes between block headers.
MAX_STORED_BLOCK_BYTES = 65_535

READ_BYTES, FEED_BYTES = 1 << 20, 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of a valid record."""


@dataclass(frozen=True)
class Record:
    """A WARC record spanning the bytes from ``offset`` to ``end`` (exclusive). Header names are lowercase."""

    offset: int
    end: int
    headers: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def encode(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, omitting headers whose value is None."""
    header_lines = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    )
    return zlib.compress(
        header_text.encode() + BLANK_LINE + block + BLANK_LINE, wbits=GZIP_FORMAT
    )


class Archive:
    """Streaming reader for an open ``.warc.gz`` file. Holds one record and one read buffer in memory at a time."""

    def __init__(self, name: str, file: pa.NativeFile) -> None:
        self.name, self.size = name, file.size()
        self._file = file
        self._buffer = b""
        self._buffered_from = 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in the byte range, reading each in full even if it extends past ``end``.

        Ranges that partition a file yield each record exactly once. Corruption raises :class:`CorruptArchiveError`.
        The reader looks slightly past ``end`` to detect corruption that would make the next range skip a record.
        """
        offset = self._first_record(start, end) if start else 0
        if offset is None:
            return
        scan_limit = self.size
        while offset < scan_limit:
            record = self._decode(offset)
            if record is None:
                raise CorruptArchiveError(
                    f"{self.name} has no valid record at byte {offset}"
                )
            if offset < end:
                yield record
                if record.end >= end:
                    scan_limit = min(
                        scan_limit, record.end + MAX_STORED_BLOCK_BYTES + 1
                    )
            offset = record.end

    def _first_record(self, start: int, end: int) -> int | None:
        """Return the offset of the first top-level record in the range, or None if there is none.

        A payload may be a nested archive whose members are stored verbatim and decode as valid records. These
        cannot span more than one stored block, so a run of records that is longer, or reaches EOF, is top-level.
        """
        for candidate in self._magic_offsets(start, end):
            offset = candidate
            while record := self._decode(offset):
                offset = record.end
                if offset == self.size or offset - candidate > MAX_STORED_BLOCK_BYTES:
                    return candidate
        return None

    def _magic_offsets(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, FEED_BYTES):
            chunk = self._read(
                chunk_start, min(FEED_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            match_index = -1
            while (match_index := chunk.find(GZIP_MAGIC, match_index + 1)) >= 0:
                yield chunk_start + match_index

    def _decode(self, offset: int) -> Record | None:
        """Decode the record at ``offset``. Return None if its checksum, version, headers or length are invalid."""
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            chunk = self._read(position, FEED_BYTES)
            position += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not VERSION_PREFIX.startswith(
                content[: len(VERSION_PREFIX)]
            ):
                return None
        header_bytes, _, body = bytes(content).partition(BLANK_LINE)
        unfolded = (
            header_bytes.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        if (
            not headers.keys() >= MANDATORY_HEADERS
            or not headers["content-length"].isdecimal()
        ):
            return None
        content_length = int(headers["content-length"])
        if body[content_length:] != BLANK_LINE:
            return None
        return Record(
            offset,
            position - len(decompressor.unused_data),
            headers,
            body[:content_length],
        )

    def _read(self, offset: int, num_bytes: int) -> bytes:
        buffer_offset = offset - self._buffered_from
        if buffer_offset < 0 or min(
            offset + num_bytes, self.size
        ) > self._buffered_from + len(self._buffer):
            self._buffer, self._buffered_from, buffer_offset = (
                self._file.read_at(READ_BYTES, offset),
                offset,
                0,
            )
        return self._buffer[buffer_offset : buffer_offset + num_bytes]
