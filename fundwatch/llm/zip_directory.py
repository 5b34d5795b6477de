"""Locate ZIP members from the central directory using only byte-range reads."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_CHUNK_BYTES = 1 << 20

# Signatures and layouts from the .ZIP File Format Specification, section 4.3; unused fields are skipped.
_EOCD = b"PK\x05\x06", "<8xHHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<24xQQQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<8xHH4xIIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"
_END_BYTES = 22
_LOCATOR_BYTES = 20
_ZIP64_END_BYTES = 56
_CENTRAL_BYTES = 46
_LOCAL_BYTES = 30
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or does not support range reads."""


class ZipMember(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    encrypted: bool
    crc32: int
    packed_size: int
    header_offset: int


def read_central_directory(file: pa.NativeFile) -> list[ZipMember]:
    """Return the members of a ZIP or ZIP64 file in central directory order."""
    n_members, size, offset = _locate_central_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    for _ in range(n_members):
        flags, method, crc32, compressed_size, size, *lengths, header_offset = _fields(
            _CENTRAL_HEADER, directory, pos
        )
        name_start = pos + _CENTRAL_BYTES
        name_end = name_start + lengths[0]
        name = directory[name_start:name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        extra = directory[name_end : name_end + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [size, compressed_size, header_offset], extra
        )
        members.append(
            ZipMember(
                name,
                method,
                bool(flags & _ENCRYPTED),
                crc32,
                compressed_size,
                header_offset,
            )
        )
        pos = name_start + sum(lengths)
    return members


def get_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset from its local header, whose extra field may differ from the central header's."""
    if member.encrypted:
        raise ArchiveError(f"{member.name} is encrypted")
    header = read_range(file, member.header_offset, _LOCAL_BYTES)
    return member.header_offset + _LOCAL_BYTES + sum(_fields(_LOCAL_HEADER, header))


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a stored or deflated member's content in bounded chunks, verifying its CRC-32 at the end."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} uses compression method {member.method}")
    start = get_data_offset(file, member)
    end = start + member.packed_size
    chunks = (
        read_range(file, pos, min(READ_CHUNK_BYTES, end - pos))
        for pos in range(start, end, READ_CHUNK_BYTES)
    )
    crc32 = 0
    for chunk in (
        inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks
    ):
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise ArchiveError(f"{member.name} fails its checksum")


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in bounded chunks."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, READ_CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly `length` bytes at `offset`, raising `ArchiveError` if the range is out of bounds."""
    if not 0 <= offset <= offset + length <= file.size():
        raise ArchiveError(f"bytes {offset} to {offset + length} lie outside the file")
    return file.read_at(length, offset)


def _locate_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(file.size(), _LOCATOR_BYTES + _END_BYTES + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the EOCD signature, so find the record whose comment ends at EOF.
    pos = tail.find(_EOCD[0])
    while 0 <= pos <= len(tail) - _END_BYTES and pos + _END_BYTES + _fields(
        _EOCD, tail, pos
    )[-1] != len(tail):
        pos = tail.find(_EOCD[0], pos + 1)
    if not 0 <= pos <= len(tail) - _END_BYTES:
        raise ArchiveError("there is no end of central directory")
    n_disk_entries, *directory_info, _ = _fields(_EOCD, tail, pos)
    if pos >= _LOCATOR_BYTES and tail.startswith(
        _ZIP64_LOCATOR[0], pos - _LOCATOR_BYTES
    ):
        (offset,) = _fields(_ZIP64_LOCATOR, tail, pos - _LOCATOR_BYTES)
        n_disk_entries, *directory_info = _fields(
            _ZIP64_EOCD, read_range(file, offset, _ZIP64_END_BYTES)
        )
    if n_disk_entries != directory_info[0]:
        raise ArchiveError("the archive spans several files")
    return directory_info


def _fields(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_spec
    if not data.startswith(signature, offset) or len(data) < offset + struct.calcsize(
        layout
    ):
        raise ArchiveError(f"a record with the signature {signature.hex()} is missing")
    return struct.unpack_from(layout, data, offset)


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace each 32-bit overflow sentinel with the next value from the ZIP64 extra field."""
    pos, zip64_values = 0, []
    while pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_FIELD_ID:
            zip64_values = list(
                struct.unpack_from(
                    f"<{min(size, len(extra) - pos - 4) // 8}Q", extra, pos + 4
                )
            )
        pos += 4 + size
    if len(zip64_values) < values.count(_ZIP64_SENTINEL):
        raise ArchiveError("a ZIP64 extra field is missing")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]
