"""Encode and decode WARC 1.1 records (ISO 28500). Each is a separate gzip member, allowing random access by offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSION = "WARC/1.1"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_READ_CHUNK_BYTES = 2**14


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains an invalid record."""


class Record(NamedTuple):
    """A record's header ``fields`` and content ``block``, with the offset and length of its gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header."""
        return self.block.partition(_HEADER_TERMINATOR)[2]


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, omitting fields set to ``None``. Fields must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSION, *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def decode_records(stream: BinaryIO, offset: int = 0) -> Iterator[Record]:
    """Yield records from a stream already positioned at ``offset``, keeping one in memory at a time."""
    pending = b""
    while pending := pending or stream.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        bytes_read = 0
        while not decompressor.eof:
            chunk = pending or stream.read(_READ_CHUNK_BYTES)
            pending = b""
            if not chunk:
                raise CorruptArchiveError(f"The record at offset {offset} is cut off")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"The record at offset {offset} is damaged: {error}"
                ) from error
            bytes_read += len(chunk)
        pending = decompressor.unused_data
        yield _parse_record(offset, bytes_read - len(pending), b"".join(parts))
        offset += bytes_read - len(pending)


def _parse_record(offset: int, length: int, content: bytes) -> Record:
    header, _, body = content.partition(_HEADER_TERMINATOR)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name: value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = body.removesuffix(_HEADER_TERMINATOR)
    if not version.startswith("WARC/") or fields.get("Content-Length") != str(
        len(block)
    ):
        raise CorruptArchiveError(f"There is no whole WARC record at offset {offset}")
    return Record(offset, length, fields, block)
