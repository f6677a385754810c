"""WARC record serialization and parsing, including header-only reads that skip content blocks."""

import io
import re
import struct
import zlib
from collections.abc import Iterable
from typing import BinaryIO

from larder.errors import LarderError

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**20

# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
# The field allows a record to be skipped without decompressing it; other readers ignore it.
_GZIP_MAGIC = b"\x1f\x8b"
_SKIPPABLE = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0" + b"sl\x08\0"
_SIZE_FIELDS = struct.Struct("<II")
_HEADER_READ_BYTES = 1024
_BLOCK_READ_BYTES = 2**20
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


class MalformedArchiveError(LarderError):
    """Raised when a file is not a WARC archive, or is corrupt or truncated."""


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding line breaks in the others."""
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    lines = [
        line if line.isprintable() else line.translate(_LINE_BREAK_ESCAPES)
        for line in lines
    ]
    header = "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(content: bytes, level: int) -> bytes:
    compressed = zlib.compress(content, level, wbits=-zlib.MAX_WBITS)
    member_size = len(_SKIPPABLE) + len(compressed) + 2 * _SIZE_FIELDS.size
    trailer = _SIZE_FIELDS.pack(zlib.crc32(content), len(content))
    return b"".join(
        [_SKIPPABLE, _SIZE_FIELDS.pack(member_size, len(content)), compressed, trailer]
    )


class RecordCursor:
    """Cursor over the records in a record-aligned byte range of a plain or gzipped file.

    After each :meth:`next_header`, call either :meth:`read_block` or :meth:`skip_block`.
    """

    def __init__(self, file: BinaryIO, start: int, end: int):
        self._file, self._end = file, end
        file.seek(start)
        self._gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(start)
        self._pending = b""
        self._block_size = 0
        self._member = None
        self._member_end: int | None = None
        self._member_left = 0

    def next_header(self) -> dict[str, str] | None:
        """Return the next record's header fields by lowercase name, or None if no records remain."""
        buffer = self._pending.lstrip(b"\r\n")
        while BLANK_LINE not in buffer:
            chunk = self._more(_HEADER_READ_BYTES)
            if not chunk and not buffer:
                return None
            if not chunk or len(buffer) > MAX_HEADER_BYTES:
                raise MalformedArchiveError("a header does not end")
            buffer = (buffer + chunk).lstrip(b"\r\n")
        header, _, self._pending = buffer.partition(BLANK_LINE)

        version, *lines = _HEADER_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\r\n")
        fields: dict[str, str] = {}
        for line in lines:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise MalformedArchiveError("a record lacks its version or length")
        self._block_size = int(fields["content-length"])
        return fields

    def read_block(self) -> bytes:
        size = self._block_size + len(BLANK_LINE)
        chunks = [self._pending]
        remaining = size - len(self._pending)
        while remaining > 0:
            chunks.append(self._more_of_block(remaining))
            remaining -= len(chunks[-1])
        content = b"".join(chunks)
        if content[self._block_size : size] != BLANK_LINE:
            raise MalformedArchiveError("a record does not end where its length says")
        self._pending = content[size:]
        return content[: self._block_size]

    def skip_block(self) -> None:
        """Seek past the block. Decompression is only needed for a gzip member of unknown length."""
        size = self._block_size + len(BLANK_LINE)
        remaining, self._pending = size - len(self._pending), self._pending[size:]
        if remaining <= 0:
            return
        if not self._gzipped:
            self._file.seek(remaining, io.SEEK_CUR)
        elif self._member_end is not None and remaining == self._member_left:
            self._file.seek(self._member_end)
            self._member = None
        else:
            while remaining > 0:
                remaining -= len(self._more_of_block(remaining))
        if self._file.tell() > self._end:
            raise MalformedArchiveError("a record is cut off")

    def _more_of_block(self, remaining: int) -> bytes:
        if chunk := self._more(min(remaining, _BLOCK_READ_BYTES)):
            return chunk
        raise MalformedArchiveError("a record is cut off")

    def _more(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` of uncompressed content. Empty only at the end of the range."""
        if not self._gzipped:
            return self._file.read(min(max_bytes, self._end - self._file.tell()))
        while True:
            if self._member is None or self._member.eof:
                if self._file.tell() >= self._end:
                    return b""
                self._open_member()
            compressed = self._file.read(max(max_bytes, _HEADER_READ_BYTES))
            content = self._member.decompress(compressed, max_bytes)
            unconsumed = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            self._file.seek(-len(unconsumed), io.SEEK_CUR)
            self._member_left -= len(content)
            if content:
                return content
            if not compressed:
                raise MalformedArchiveError("a gzip member is cut off")

    def _open_member(self) -> None:
        start = self._file.tell()
        header_size = len(_SKIPPABLE) + _SIZE_FIELDS.size
        header = self._file.read(header_size)
        self._file.seek(start)
        self._member, self._member_end = zlib.decompressobj(16 + zlib.MAX_WBITS), None
        if len(header) == header_size and header.startswith(_SKIPPABLE):
            member_size, self._member_left = _SIZE_FIELDS.unpack_from(
                header, len(_SKIPPABLE)
            )
            self._member_end = start + member_size
