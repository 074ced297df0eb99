"""Split a WARC file, uncompressed or gzipped per record, into records within a task."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)

_BUFFER_BYTES = 1 << 22
_STEP_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + re.escape(_VERSION_PREFIX)
)
_HEADER_FIELD_PATTERN = re.compile(
    rb"(?im)^(content-length|warc-record-id|warc-target-uri):[ \t]*(.*?)[ \t]*\r$"
)


def find_first_record(file: pa.NativeFile, offset: int) -> int:
    """Return the start of the first complete record at or after ``offset``, else the file size.

    The boundary is a heuristic, since a record's payload may contain another record.
    """
    return _find_next_record(_BufferedReader(file), offset)


def read_records(
    file: pa.NativeFile, offset: int = 0, stop: float = math.inf
) -> Iterator[dict]:
    """Yield the metadata and SHA-256 digest of each record that starts in ``[offset, stop)``.

    ``offset`` must be a record boundary. Unparseable bytes up to the next record are reported as
    one record with ``readable`` set to false, so every byte of the file belongs to exactly one
    record. Records are streamed and can be any size.
    """
    reader = _BufferedReader(file)
    while offset < min(stop, reader.size):
        end, fields = _parse_record(reader, offset) or (
            _find_next_record(reader, offset + 1),
            {},
        )
        digest = hashlib.sha256()
        for chunk_start in range(offset, end, _BUFFER_BYTES):
            digest.update(
                reader.read(chunk_start, min(end - chunk_start, _BUFFER_BYTES))
            )
        yield {
            "offset": offset,
            "length": end - offset,
            "digest": digest.digest(),
            "readable": bool(fields),
            "record_id": fields.get("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"),
        }
        offset = end


class _BufferedReader:
    """Random-access file reader backed by a single buffer."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def read(self, offset: int, count: int) -> bytes:
        """Read ``count`` bytes from ``offset``, or fewer at the end of the file."""
        end = min(offset + count, self.size)
        if offset >= end:
            return b""
        if offset < self._start or end > self._start + len(self._buffer):
            self._start = offset
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self.size - offset), offset
            )
        return self._buffer[offset - self._start : end - self._start]


def _parse_record(
    reader: _BufferedReader, offset: int
) -> tuple[int, dict[str, str]] | None:
    """Return a record's end offset and header fields, or None if it is invalid or truncated."""
    if reader.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
        return _parse_gzip_member(reader, offset)
    header = _parse_header(reader.read(offset, _MAX_HEADER_BYTES))
    if header is None:
        return None
    end, fields = offset + header[0], header[1]
    return (end, fields) if reader.read(end - 4, 4) == _BLANK_LINE else None


def _parse_gzip_member(
    reader: _BufferedReader, offset: int
) -> tuple[int, dict[str, str]] | None:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    prefix = b""
    while not decompressor.eof:
        compressed = reader.read(offset, _STEP_BYTES)
        if not compressed:
            return None
        try:
            prefix += decompressor.decompress(compressed)[
                : _MAX_HEADER_BYTES - len(prefix)
            ]
        except zlib.error:
            return None
        offset += len(compressed) - len(decompressor.unused_data)
    header = _parse_header(prefix)
    return header and (offset, header[1])


def _parse_header(prefix: bytes) -> tuple[int, dict[str, str]] | None:
    """Parse the declared record size and header fields from a record's leading bytes."""
    header_size = (
        prefix.find(_BLANK_LINE) + len(_BLANK_LINE)
        if prefix.startswith(_VERSION_PREFIX)
        else 0
    )
    pairs = _HEADER_FIELD_PATTERN.findall(prefix[:header_size])
    fields = {
        name.decode().lower(): value.decode(errors="replace") for name, value in pairs
    }
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    return header_size + int(fields["content-length"]) + len(_BLANK_LINE), fields


def _find_next_record(reader: _BufferedReader, offset: int) -> int:
    for chunk_start in range(offset, reader.size, _STEP_BYTES):
        for match in _RECORD_START_PATTERN.finditer(
            reader.read(chunk_start, _STEP_BYTES + len(_VERSION_PREFIX))
        ):
            if _parse_record(reader, chunk_start + match.start()):
                return chunk_start + match.start()
    return reader.size
