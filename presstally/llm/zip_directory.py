"""Locate ZIP and ZIP64 members from the central directory using range reads (PKWARE APPNOTE)."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and binary layout of each ZIP structure; ``x`` skips unused fields.
_END = (b"PK\x05\x06", struct.Struct("<12xIIH"))
_ZIP64_LOCATOR = (b"PK\x06\x07", struct.Struct("<8xQ4x"))
_ZIP64_END = (b"PK\x06\x06", struct.Struct("<40xQQ"))
_CENTRAL_HEADER = (b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI"))
_LOCAL_HEADER = (b"PK\x03\x04", struct.Struct("<26xHH"))

_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class Member:
    """A ZIP member occupying ``size`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the member's decompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} uses the unknown compression method {self.method}"
            )
        decompress = zlib.decompressobj(-zlib.MAX_WBITS).decompress
        for offset in range(0, self.size, _CHUNK_BYTES):
            chunk = file.read_at(
                min(_CHUNK_BYTES, self.size - offset), self.start + offset
            )
            yield decompress(chunk) if self.method == DEFLATED else chunk


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return the members in the central directory. Raises ValueError if the file is corrupt."""
    size, start = _locate_directory(file)
    directory = _read_range(file, start, size)
    members = []
    offset = 0
    while offset < len(directory):
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack(_CENTRAL_HEADER, directory, offset)
        name_offset = offset + _CENTRAL_HEADER[1].size
        extra_offset = name_offset + name_size
        offset = extra_offset + extra_size + comment_size
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            [file_size, compressed_size, header_offset],
            directory[extra_offset : extra_offset + extra_size],
        )
        # The local header has its own variable-length name and extra field.
        header_size = _LOCAL_HEADER[1].size + sum(
            _unpack_at(_LOCAL_HEADER, file, header_offset)
        )
        members.append(
            Member(name, method, header_offset + header_size, compressed_size)
        )
    return members


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 end record if present."""
    signature, layout = _END
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + _MAX_COMMENT_BYTES)
    tail = _read_range(file, file.size() - tail_size, tail_size)
    offset = max(0, len(tail) - layout.size + len(signature))
    while (offset := tail.rfind(signature, 0, offset)) >= 0:
        size, start, comment_size = _unpack(_END, tail, offset)
        # The signature can also appear in the ZIP comment; a valid end record ends exactly at EOF.
        if offset + layout.size + comment_size != len(tail):
            continue
        if offset >= locator_size and tail.startswith(
            _ZIP64_LOCATOR[0], offset - locator_size
        ):
            return _unpack_at(
                _ZIP64_END, file, *_unpack(_ZIP64_LOCATOR, tail, offset - locator_size)
            )
        return size, start
    raise ValueError("not a whole ZIP file: it has no end record")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field."""
    zip64_values, offset = [], 0
    while offset + 4 <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, offset)
        field = extra[offset + 4 : offset + 4 + size]
        offset = offset + 4 + size
        if tag == _ZIP64_EXTRA:
            zip64_values = list(struct.unpack_from(f"<{len(field) // 8}Q", field))
    if len(zip64_values) < values.count(_ZIP64_SENTINEL):
        raise ValueError("damaged ZIP file: a ZIP64 field is missing")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]


def _read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    if start + size > file.size():
        raise ValueError("damaged ZIP file: it points beyond its end")
    return file.read_at(size, start)


def _unpack(
    structure: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = structure
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise ValueError(f"damaged ZIP file: expected the signature {signature!r}")
    return layout.unpack_from(data, offset)


def _unpack_at(
    structure: tuple[bytes, struct.Struct], file: pa.NativeFile, offset: int
) -> tuple:
    return _unpack(structure, _read_range(file, offset, structure[1].size))
