"""Locate the members of a ZIP or ZIP64 archive using a few range reads."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

# The signature of each ZIP record type, paired with the struct layout of the fields needed from it.
END = b"PK\x05\x06", struct.Struct("<4s6xHIIH")
ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
ZIP64_END = b"PK\x06\x06", struct.Struct("<4s28xQQQ")
DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<4s4xHH4xIIIHHH8xI")
LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")

MAX_COMMENT_BYTES = 0xFFFF
ZIP64_FIELD, SEE_ZIP64_FIELD = 0x0001, 0xFFFFFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 0x0001, 0x0800
STORED, DEFLATED = 0, 8
READ_BYTES = 1 << 20


class ZipMember(NamedTuple):
    name: str
    method: int
    crc32: int
    stored_bytes: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """Return the members listed in the central directory."""
    n_members, directory_bytes, directory_offset = _locate_directory(file)
    directory = file.read_at(directory_bytes, directory_offset)
    pos = 0
    members = []
    for _ in range(n_members):
        (
            flags,
            method,
            crc32,
            compressed_size,
            file_size,
            name_bytes,
            extra_bytes,
            comment_bytes,
            offset,
        ) = _unpack(DIRECTORY_ENTRY, directory, pos)
        pos += DIRECTORY_ENTRY[1].size
        name = directory[pos : pos + name_bytes].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"member {name} is encrypted")
        extra = directory[pos + name_bytes : pos + name_bytes + extra_bytes]
        _, compressed_size, offset = _resolve_zip64_values(
            [file_size, compressed_size, offset], extra
        )
        members.append(ZipMember(name, method, crc32, compressed_size, offset))
        pos += name_bytes + extra_bytes + comment_bytes
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Read a member's data offset from its local header, which may be longer than its directory entry."""
    name_bytes, extra_bytes = _unpack(
        LOCAL_HEADER, file.read_at(LOCAL_HEADER[1].size, member.header_offset)
    )
    return member.header_offset + LOCAL_HEADER[1].size + name_bytes + extra_bytes


def read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"member {member.name} uses compression method {member.method}"
        )
    start = read_data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc32 = 0
    for offset in range(0, member.stored_bytes, READ_BYTES):
        chunk = file.read_at(
            min(READ_BYTES, member.stored_bytes - offset), start + offset
        )
        if member.method == DEFLATED:
            chunk = decompressor.decompress(chunk)
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise ValueError(f"member {member.name} is damaged")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_bytes = min(
        file.size(), ZIP64_LOCATOR[1].size + END[1].size + MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_bytes, file.size() - tail_bytes)
    pos = len(tail) - END[1].size + 1
    # The signature may also appear in the archive comment, so only accept a record that ends exactly at EOF.
    while (pos := tail.rfind(END[0], 0, max(pos + len(END[0]) - 1, 0))) >= 0:
        *directory_info, comment_bytes = _unpack(END, tail, pos)
        if pos + END[1].size + comment_bytes != len(tail):
            continue
        locator_pos = pos - ZIP64_LOCATOR[1].size
        if locator_pos >= 0 and tail.startswith(ZIP64_LOCATOR[0], locator_pos):
            [offset] = _unpack(ZIP64_LOCATOR, tail, locator_pos)
            directory_info = _unpack(ZIP64_END, file.read_at(ZIP64_END[1].size, offset))
        return tuple(directory_info)
    raise ValueError(
        "no ZIP directory was found; the file is cut off or of another kind"
    )


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the entry's ZIP64 extra field."""
    n_overflowed = values.count(SEE_ZIP64_FIELD)
    pos = 0
    while n_overflowed and pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == SEE_ZIP64_FIELD else value
                for value in values
            ]
        pos += 4 + size
    return values


def _unpack(
    record_format: tuple[bytes, struct.Struct], buffer: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_format
    if not buffer.startswith(signature, offset) or offset + layout.size > len(buffer):
        raise ValueError("the ZIP directory is damaged")
    return layout.unpack_from(buffer, offset)[1:]
