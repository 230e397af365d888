"""Locate the members of a ZIP or ZIP64 file from its central directory, without a full scan."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa

STORED, DEFLATED = 0, 8


@dataclass(frozen=True)
class _RecordFormat:
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes) -> tuple[int, ...]:
        if len(data) != self.size or not data.startswith(self.signature):
            raise ValueError(
                f"damaged ZIP file: expected the record {self.signature!r}"
            )
        return struct.unpack(self.layout, data)


# ZIP record formats. Each layout unpacks only the fields this module uses.
_EOCD = _RecordFormat(b"PK\x05\x06", "<4xH6xIIH")
_ZIP64_EOCD_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<16xI20xQQ")
_CENTRAL_HEADER = _RecordFormat(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26xHH")
_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF

_BUFFER_BYTES = 2**20


@dataclass(frozen=True)
class ZipMember:
    """A ZIP entry whose data is ``length`` bytes at ``offset``, compressed with ``method``."""

    name: str
    method: int
    offset: int
    length: int


def read_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield members in directory order. Raises ``ValueError`` if the ZIP is invalid or truncated."""
    length, start = _locate_directory(file)
    directory = open_range(file, start, length)
    while central_header := directory.read(_CENTRAL_HEADER.size):
        flags, method, compressed_size, size, *lengths, header_offset = (
            _CENTRAL_HEADER.unpack(central_header)
        )
        name, extra, _ = map(directory.read, lengths)
        if flags & _ENCRYPTED:
            raise ValueError("encrypted ZIP members cannot be read")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [size, compressed_size, header_offset], extra
        )
        # The local header's name and extra field lengths may differ from the central directory's.
        local_lengths = _LOCAL_HEADER.unpack(
            file.read_at(_LOCAL_HEADER.size, header_offset)
        )
        data_offset = header_offset + _LOCAL_HEADER.size + sum(local_lengths)
        encoding = "utf-8" if flags & _UTF8_NAME else "cp437"
        yield ZipMember(name.decode(encoding), method, data_offset, compressed_size)


def open_range(file: pa.NativeFile, offset: int, length: int) -> BinaryIO:
    """Open a buffered stream over a byte range. Nothing outside the range is fetched."""
    return io.BufferedReader(
        file.get_stream(offset, length), min(length + 1, _BUFFER_BYTES)
    )


def open_member(file: pa.NativeFile, member: ZipMember) -> BinaryIO:
    """Open a stream over a member's decompressed content."""
    data = open_range(file, member.offset, member.length)
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unknown compression method {member.method}"
        )
    return data if member.method == STORED else io.BufferedReader(_InflateReader(data))


class _InflateReader(io.RawIOBase):
    def __init__(self, deflated: BinaryIO) -> None:
        self._deflated = deflated
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not (data or self._inflater.eof):
            chunk = self._inflater.unconsumed_tail or self._deflated.read(
                io.DEFAULT_BUFFER_SIZE
            )
            data = self._inflater.decompress(chunk, len(buffer))
            if not (chunk or data):
                raise ValueError("a deflated member ends early")
        buffer[: len(data)] = data
        return len(data)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the length and offset of the central directory."""
    eocd_size = _EOCD.size
    locator_size = _ZIP64_EOCD_LOCATOR.size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature. The real EOCD's comment ends at EOF.
    pos = len(tail) - eocd_size + 1
    while (pos := tail.rfind(_EOCD.signature, 0, max(pos + 3, 0))) >= 0:
        disk, length, offset, comment_length = _EOCD.unpack(tail[pos : pos + eocd_size])
        if pos + eocd_size + comment_length == len(tail):
            break
    else:
        raise ValueError("not a ZIP file, or cut short: it has no directory")

    if (locator := tail[max(pos - locator_size, 0) : pos]).startswith(
        _ZIP64_EOCD_LOCATOR.signature
    ):
        (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.unpack(locator)
        disk, length, offset = _ZIP64_EOCD.unpack(
            file.read_at(_ZIP64_EOCD.size, zip64_eocd_offset)
        )
    if disk:
        raise ValueError("a ZIP file that spans several disks cannot be read")
    return length, offset


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with values from the ZIP64 extra field."""
    while len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values
