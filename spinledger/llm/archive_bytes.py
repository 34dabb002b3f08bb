"""Buffered readers that load large files and gzip members a few megabytes at a time."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from copy import copy

import pyarrow as pa

READ_CHUNK_BYTES = 1 << 13
BUFFER_BYTES = 1 << 23


class CorruptArchiveError(Exception):
    """Raised when archive data is corrupt. The message identifies the failed check."""


class BufferedFileReader:
    """Random-access file reader that buffers only a few megabytes at a time."""

    def __init__(self, file: pa.NativeFile | GzipMemberReader):
        self.size = file.size()
        self._file, self._start, self._held = file, 0, b""

    def read(self, offset: int, length: int) -> bytes:
        """Read `length` bytes starting at `offset`, or fewer at the end of the file."""
        end = min(offset + length, self.size)
        if offset >= end:
            return b""
        if offset < self._start or end > self._start + len(self._held):
            read_size = min(max(length, BUFFER_BYTES), self.size - offset)
            self._start, self._held = offset, self._file.read_at(read_size, offset)
        return self._held[offset - self._start : end - self._start]

    def find(
        self, pattern: re.Pattern[bytes], max_match_length: int, offset: int
    ) -> int:
        """Return the offset of the next match from `offset`, or the file size if there is none."""
        for position in range(offset, self.size, READ_CHUNK_BYTES):
            if match := pattern.search(
                self.read(position, READ_CHUNK_BYTES + max_match_length)
            ):
                return position + match.start()
        return self.size


class _GzipCursor:
    """Cursor in a gzip member, tracking file offset (`position`) and output bytes (`done`)."""

    def __init__(self, reader: BufferedFileReader, position: int):
        self._window = reader
        self.stream = zlib.decompressobj(wbits=31)
        self.position, self.done = position, 0

    def fork(self) -> _GzipCursor:
        """Return an independent copy of this cursor at the same position."""
        clone = copy(self)
        clone.stream = self.stream.copy()
        return clone

    def inflate_to(self, end: int) -> Iterator[bytes]:
        """Yield decompressed chunks up to offset `end` or the end of the member.

        zlib verifies the CRC and size on reaching the end of the member.
        """
        while self.done < end and not self.stream.eof:
            compressed = self._window.read(self.position, READ_CHUNK_BYTES)
            try:
                chunk = self.stream.decompress(compressed, end - self.done)
            except zlib.error as error:
                raise CorruptArchiveError("bad_gzip") from error
            if not (compressed or chunk):
                raise CorruptArchiveError("truncated")
            unconsumed = (
                self.stream.unused_data
                if self.stream.eof
                else self.stream.unconsumed_tail
            )
            self.position += len(compressed) - len(unconsumed)
            self.done += len(chunk)
            yield chunk


class GzipMemberReader:
    """File-like reader for a gzip member of any size, up to its `end` or first error (`fault`).

    An initial pass validates the member. Only the last decompressed block stays in memory. For
    each earlier block, a saved cursor allows it to be decompressed again on demand.
    """

    def __init__(self, reader: BufferedFileReader, offset: int):
        cursor = _GzipCursor(reader, offset)
        self._starts = []
        self.fault = None
        try:
            while not cursor.stream.eof:
                self._starts.append(cursor.fork())
                self._last_piece = bytearray()
                for chunk in cursor.inflate_to(cursor.done + BUFFER_BYTES):
                    self._last_piece += chunk
        except CorruptArchiveError as error:
            self.fault = str(error)
        self._size = cursor.done
        self.end = cursor.position

    def size(self) -> int:
        """Return the decompressed size in bytes."""
        return self._size

    def read_at(self, length: int, offset: int) -> bytes:
        """Read `length` bytes at `offset`. The range must lie within the decompressed data."""
        first_block, block_offset = divmod(offset, BUFFER_BYTES)
        block_indices = range(first_block, (offset + length - 1) // BUFFER_BYTES + 1)
        return b"".join(map(self._piece, block_indices))[
            block_offset : block_offset + length
        ]

    def _piece(self, index: int) -> bytes:
        if index == len(self._starts) - 1:
            return self._last_piece
        return b"".join(
            self._starts[index].fork().inflate_to((index + 1) * BUFFER_BYTES)
        )

    def cut_to(self, size: int) -> None:
        """Truncate the decompressed data to `size` bytes and move `end` back to match."""
        cursor = self._starts[size // BUFFER_BYTES].fork()
        self._size = cursor.done + sum(map(len, cursor.inflate_to(size)))
        self.end = cursor.position
