"""Locate records in a compressed web archive from an arbitrary byte offset, without an index.

Each task scans its split for the gzip magic bytes and decodes each candidate. A candidate is a valid record only if it
decompresses to a WARC header, matches the declared length, and passes the gzip checksum. Once the first record is
found, the rest are read sequentially. A task reads every record that starts in its split, even if it ends beyond it.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from tillstar.llm import files

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE)
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**14
#: Maximum size of a stored (uncompressed) DEFLATE block.
_STORED_BLOCK_BYTES = 65_535


class Record(NamedTuple):
    offset: int
    end: int
    header: str
    block: bytes


class CorruptArchiveError(ValueError):
    pass


def read_records_in_range(path: str, start: int, stop: int) -> Iterator[Record]:
    with files.open_seekable(path) as file:
        reader = _ArchiveReader(file, path)
        first_offset = (
            0
            if start == 0
            else next(
                filter(reader.starts_record, reader.candidates(start, stop)), None
            )
        )
        if first_offset is None:
            return
        next_offset = first_offset
        for record in reader.records(first_offset, stop):
            next_offset = record.end
            yield record
        # Validate past the split: the next task would mistake corruption just after its first record for a nested
        # archive and skip it.
        reader.follow(next_offset)


class _ArchiveReader:
    def __init__(self, file: pa.NativeFile, path: str):
        self._file = file
        self._path = path
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def candidates(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, min(stop, self._size), _READ_BYTES):
            chunk = self._read(
                chunk_start, min(_READ_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
            )

    def starts_record(self, offset: int) -> bool:
        """Return whether a top-level record starts at ``offset``, rather than one from an archive nested in a payload.

        Nested records are only visible inside a stored DEFLATE block, so reading them sequentially fails within the
        maximum length of such a block.
        """
        try:
            self.follow(offset)
        except CorruptArchiveError:
            return False
        return True

    def follow(self, offset: int) -> None:
        for _ in self.records(offset, offset + _STORED_BLOCK_BYTES + 1):
            pass

    def records(self, offset: int, stop: int) -> Iterator[Record]:
        while offset < min(stop, self._size):
            record = self._record_at(offset)
            if record is None:
                raise CorruptArchiveError(
                    f"{self._path} has no valid record at byte {offset}"
                )
            yield record
            offset = record.end

    def _record_at(self, offset: int) -> Record | None:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            compressed = self._read(position, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
            position += len(compressed)
        header, _, body = bytes(content).partition(b"\r\n\r\n")
        length_match = _CONTENT_LENGTH.search(header)
        if (
            not length_match
            or len(body) < (length := int(length_match[1]))
            or body[length:].strip(b"\r\n")
        ):
            return None
        return Record(
            offset,
            position - len(decompressor.unused_data),
            header.decode(errors="replace"),
            body[:length],
        )

    def _read(self, offset: int, num_bytes: int) -> bytes:
        stop = min(offset + num_bytes, self._size)
        if offset < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(max(num_bytes, _READ_BYTES), offset),
                offset,
            )
        return self._buffer[offset - self._buffer_start : stop - self._buffer_start]
