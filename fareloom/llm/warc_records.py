"""Encode and parse individual WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
BLANK_LINE = b"\r\n\r\n"
INFLATE_CHUNK_BYTES = 2**13


class InvalidRecordError(ValueError):
    """Raised when no complete, valid record starts at the offset being read."""


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode(fields: Mapping[str, object], block: bytes, gzip_level: int | None) -> bytes:
    """Serialize a record, adding its block digest and content length. A ``gzip_level`` of None disables compression."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in all_fields.items()
    ).encode()
    record = b"".join([VERSION_LINES[1], header, BLANK_LINE, block, BLANK_LINE])
    return record if gzip_level is None else zlib.compress(record, gzip_level, wbits=31)


def _read_header(stream: BinaryIO) -> tuple[dict[str, str], int]:
    if stream.read(len(VERSION_LINES[0])) not in VERSION_LINES:
        raise InvalidRecordError("no version line")
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line and line.endswith("\r\n"):
            name, value = line.split(":", 1)
            fields[name := name.lower()] = value.strip()
        else:
            raise InvalidRecordError("a broken header")
    length = fields.get("content-length", "")
    if not (length.isdecimal() and len(length) < 19):
        raise InvalidRecordError("no content length")
    return fields, int(length)


def _skip_block(stream: BinaryIO, length: int, file_size: int) -> None:
    if stream.tell() + length > file_size:
        raise InvalidRecordError("a block that runs past the end")
    stream.seek(length, io.SEEK_CUR)
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise InvalidRecordError("no end mark after the block")


def _inflate_member(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress the current gzip member in size-bounded chunks, leaving the stream just after the member."""
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        if not (compressed := stream.read(INFLATE_CHUNK_BYTES)):
            raise InvalidRecordError("a gzip member that is cut short")
        try:
            yield decompressor.decompress(compressed)
        except zlib.error as error:
            raise InvalidRecordError("a broken gzip member") from error
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _is_compressed(stream: BinaryIO, offset: int) -> bool:
    stream.seek(offset)
    magic = stream.read(len(GZIP_MAGIC))
    stream.seek(offset)
    return magic == GZIP_MAGIC


def next_record_offset(stream: BinaryIO, offset: int, file_size: int) -> int:
    """Return the offset just after the record at ``offset``, without holding its content block in memory."""
    if _is_compressed(stream, offset):
        for _ in _inflate_member(stream):
            pass
    else:
        _skip_block(stream, _read_header(stream)[1], file_size)
    return stream.tell()


def read_records_at(stream: BinaryIO, offset: int, file_size: int) -> list[WarcRecord]:
    """Read the record at ``offset``, or all records in the gzip member there, leaving the stream at the next record."""
    if _is_compressed(stream, offset):
        content = b"".join(_inflate_member(stream))
        member, records = io.BytesIO(content), []
        while member.tell() < len(content):
            records += read_records_at(member, member.tell(), len(content))
        return records
    fields, length = _read_header(stream)
    block = stream.read(min(length, file_size))
    _skip_block(stream, length - len(block), file_size)
    return [WarcRecord(fields, block)]
