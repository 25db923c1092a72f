"""Locate the members of a ZIP or ZIP64 file with a few range reads."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signatures and struct layouts of ZIP records. Unused fields are skipped.
_EOCD = b"PK\x05\x06", "<10xHIIH"
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<32xQQQ"
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_LOCAL_FILE_HEADER = b"PK\x03\x04", "<26xHH"
_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF

_READ_BYTES = 1 << 20


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry. ``size`` is the member's compressed size."""

    name: str
    method: int
    size: int
    header_offset: int


def _record_size(record: tuple[bytes, str]) -> int:
    return struct.calcsize(record[1])


def _unpack(record: tuple[bytes, str], data: bytes, offset: int = 0) -> tuple[int, ...]:
    signature, layout = record
    if not data.startswith(signature, offset) or len(data) < offset + _record_size(
        record
    ):
        raise ValueError(f"damaged ZIP file: a {signature!r} record is missing")
    return struct.unpack_from(layout, data, offset)


class ZipDirectory:
    """An open ZIP file's ``members``, keyed by name. Raises ``ValueError`` for an invalid file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        count, size, offset = self._locate()
        self.members = {
            m.name: m for m in _parse_entries(file.read_at(size, offset), count)
        }

    def _locate(self) -> tuple[int, int, int]:
        """Return the entry count, size and offset of the central directory."""
        tail_size = min(
            self._file.size(),
            _record_size(_ZIP64_EOCD_LOCATOR)
            + _record_size(_EOCD)
            + _MAX_COMMENT_BYTES,
        )
        tail = self._file.read_at(tail_size, self._file.size() - tail_size)
        eocd_pos = len(tail) - _record_size(_EOCD) + 1
        # The signature may also appear in the comment. Only the real record's comment ends at EOF.
        while eocd_pos > 0 and (eocd_pos := tail.rfind(_EOCD[0], 0, eocd_pos + 3)) >= 0:
            *directory_info, comment_size = _unpack(_EOCD, tail, eocd_pos)
            if eocd_pos + _record_size(_EOCD) + comment_size == len(tail):
                locator_pos = eocd_pos - _record_size(_ZIP64_EOCD_LOCATOR)
                if locator_pos < 0 or not tail.startswith(
                    _ZIP64_EOCD_LOCATOR[0], locator_pos
                ):
                    return tuple(directory_info)
                (offset,) = _unpack(_ZIP64_EOCD_LOCATOR, tail, locator_pos)
                return _unpack(
                    _ZIP64_EOCD, self._file.read_at(_record_size(_ZIP64_EOCD), offset)
                )
        raise ValueError("not a ZIP file: it doesn't end with a central directory")

    def data_offset(self, member: ZipMember) -> int:
        """Return the offset of a member's data.

        Reads the local header, which may differ in size from the central directory entry.
        """
        header = self._file.read_at(
            _record_size(_LOCAL_FILE_HEADER), member.header_offset
        )
        return (
            member.header_offset
            + _record_size(_LOCAL_FILE_HEADER)
            + sum(_unpack(_LOCAL_FILE_HEADER, header))
        )

    def content(self, member: ZipMember) -> Iterator[bytes]:
        """Yield the uncompressed content of a stored or deflated member in chunks."""
        if member.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{member.name} is compressed with unknown method {member.method}"
            )
        start = self.data_offset(member)
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        for offset in range(0, member.size, _READ_BYTES):
            chunk = self._file.read_at(
                min(_READ_BYTES, member.size - offset), start + offset
            )
            yield decompressor.decompress(chunk) if member.method == DEFLATED else chunk


def _parse_entries(directory: bytes, count: int) -> Iterator[ZipMember]:
    pos = 0
    for _ in range(count):
        flags, method, size, uncompressed_size, *lengths, offset = _unpack(
            _CENTRAL_DIRECTORY_HEADER, directory, pos
        )
        name_pos = pos + _record_size(_CENTRAL_DIRECTORY_HEADER)
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, size, offset = _resolve_zip64_values(
            (uncompressed_size, size, offset), extra
        )
        yield ZipMember(name, method, size, offset)
        pos = name_pos + sum(lengths)


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Resolve values that overflow 32 bits from the ZIP64 extra field, which stores only those."""
    pos = 0
    while _IN_ZIP64_EXTRA in values and pos + 4 <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, pos)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_IN_ZIP64_EXTRA)}Q", extra, pos + 4)
            )
            return tuple(
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            )
        pos += 4 + size
    return values
