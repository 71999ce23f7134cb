"""Streaming parser for WARC records (ISO 28500) with bounded memory use."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
GZIP_FORMAT = 16 + zlib.MAX_WBITS

_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20


class MalformedArchiveError(ValueError):
    """Raised when a stream is not a sequence of complete WARC records."""


@dataclass(frozen=True)
class RecordHeader:
    """A WARC header: the raw bytes, including the version line, and the parsed fields keyed by lower-case name."""

    written: bytes
    fields: dict[str, str]

    @classmethod
    def read(cls, stream: BinaryIO) -> RecordHeader | None:
        """Read the next header, leaving the stream at the start of its content block. Return ``None`` at EOF."""
        line = stream.readline(_CHUNK_BYTES)
        while line in (b"\r\n", b"\n"):
            line = stream.readline(_CHUNK_BYTES)
        if not line:
            return None
        if not line.startswith(b"WARC/"):
            raise MalformedArchiveError(f"a record starts with {line[:40]!r}")
        raw_header, fields, name = bytearray(line), {}, ""
        while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
            raw_header += line
            if not line or len(raw_header) > _MAX_HEADER_BYTES:
                raise MalformedArchiveError("a record's head does not end")
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                fields[name] += f" {text.strip()}"
            else:
                name, _, value = text.partition(":")
                fields[name := name.lower()] = value.strip(" \t\r\n")
        if not fields.get("content-length", "").isdecimal():
            raise MalformedArchiveError("a record has no length")
        return cls(bytes(raw_header + line), fields)

    def block(self, stream: BinaryIO) -> Iterator[bytes]:
        """Yield the record's content block in chunks."""
        remaining_bytes = int(self.fields["content-length"])
        while remaining_bytes:
            chunk = stream.read(min(remaining_bytes, _CHUNK_BYTES))
            if not chunk:
                raise MalformedArchiveError(
                    f"a record lacks its last {remaining_bytes} bytes"
                )
            remaining_bytes -= len(chunk)
            yield chunk


def copy_as_gzip_members(
    source: BinaryIO, target: BinaryIO, compression_level: int
) -> Iterator[tuple[RecordHeader, int, int]]:
    """Write each record of the decompressed source as a separate gzip member; yield its header, offset and length."""
    offset = 0
    while header := RecordHeader.read(source):
        compressor = zlib.compressobj(compression_level, wbits=GZIP_FORMAT)
        length = target.write(compressor.compress(header.written))
        for chunk in header.block(source):
            length += target.write(compressor.compress(chunk))
        length += target.write(compressor.compress(RECORD_END) + compressor.flush())
        yield header, offset, length
        offset += length


def extract_payload(header: RecordHeader, block: bytes) -> bytes:
    """Strip the HTTP header, if any, from a content block. Transfer and content encodings are not decoded."""
    if header.fields.get("content-type", "").startswith("application/http"):
        return block.partition(b"\r\n\r\n")[2]
    return block
