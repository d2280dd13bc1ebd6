"""Streaming parser for WARC records (ISO 28500).

Headers are parsed eagerly and content blocks are read lazily. In an uncompressed file, unread
blocks are skipped with a seek. So are gzip members that store their length in the `sl` extra field,
as those written here do. Any other member must be decompressed and discarded to find its end.
"""

import io
import re
import struct
import zlib
from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property

_GZIP_WBITS = zlib.MAX_WBITS + 16
_AUTO_DETECT_WBITS = zlib.MAX_WBITS + 32

# A gzip header with one extra field: the member's compressed and uncompressed lengths.
_GZIP_START = b"\x1f\x8b\x08\x04"
_LENGTHS_FIELD = b"\x0c\x00sl\x08\x00"
_MEMBER_HEAD, _MEMBER_HEAD_BYTES = "<4s6x6sII", 24

_HEAD_BYTES = 1024
_CHUNK_BYTES = 2**16
_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into its own gzip member, which readers can skip without decompressing."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record))
    length = _MEMBER_HEAD_BYTES + len(body)
    return (
        struct.pack(_MEMBER_HEAD, _GZIP_START, _LENGTHS_FIELD, length, len(record))
        + body
    )


class Record:
    """A WARC record with `headers` keyed by lowercase name. Valid until the next record is read."""

    def __init__(self, stream: io.BufferedReader, offset: int):
        self.offset = offset
        self.headers = _parse_headers(iter(stream.readline, b""))
        length = self.headers.get("content-length", "")
        if not length.isdecimal():
            raise ValueError(f"The record at byte {offset} states no length")
        self.length = self.n_unread = int(length)
        self._stream = stream

    @cached_property
    def http(self) -> tuple[int | None, dict[str, str]]:
        """The status and headers of the HTTP message in the block, if any."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, {}
        status = _STATUS.match(self._line())
        return status and int(status[1]), _parse_headers(iter(self._line, b""))

    @cached_property
    def payload(self) -> bytes:
        """The body after any HTTP headers, with chunked, gzip and zlib encodings decoded.

        A body that does not match its declared encoding is returned as stored.
        """
        _, headers = self.http
        body = self._read(self.n_unread)
        with suppress(ValueError):
            if "chunked" in headers.get("transfer-encoding", "").lower():
                body = _decode_chunked(io.BytesIO(body))
        with suppress(zlib.error):
            if headers.get("content-encoding", "").lower() in (
                "gzip",
                "x-gzip",
                "deflate",
            ):
                body = zlib.decompress(body, _AUTO_DETECT_WBITS)
        return body

    def discard(self) -> None:
        """Read and discard the rest of the block."""
        while self.n_unread:
            self._read(min(self.n_unread, _CHUNK_BYTES))

    def _line(self) -> bytes:
        line = self._stream.readline(self.n_unread)
        self.n_unread -= len(line)
        return line

    def _read(self, n_bytes: int) -> bytes:
        data = self._stream.read(n_bytes)
        if len(data) < n_bytes:
            raise ValueError(f"The record at byte {self.offset} is cut off")
        self.n_unread -= n_bytes
        return data


def read_records(file: io.BufferedReader, start: int, end: int) -> Iterator[Record]:
    """Yield the records between two record boundaries of an uncompressed or gzip file."""
    file.seek(start)
    while (offset := file.tell()) < end:
        first_byte = file.peek(1)[:1]
        if first_byte in (b"\r", b"\n"):
            file.read(1)
        elif first_byte == _GZIP_START[:1]:
            yield from _GzipMember(file).records()
        else:
            yield (record := _open_record(file, file.readline(_HEAD_BYTES), offset))
            if file.tell() + record.n_unread > end:
                raise ValueError(f"The record at byte {offset} is cut off")
            file.seek(record.n_unread, io.SEEK_CUR)
    if offset > end:
        raise ValueError("The last record is cut off")


class _GzipMember(io.RawIOBase):
    """A single gzip member, decompressed lazily as it is read."""

    def __init__(self, file: io.BufferedReader):
        self._file, self._start = file, file.tell()
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        header = file.read(_MEMBER_HEAD_BYTES).ljust(_MEMBER_HEAD_BYTES)
        magic, extra_field, length, _ = struct.unpack(_MEMBER_HEAD, header)
        self._length = (
            length if (magic, extra_field) == (_GZIP_START, _LENGTHS_FIELD) else None
        )
        file.seek(self._start)

    def records(self) -> Iterator[Record]:
        stream = io.BufferedReader(self, _HEAD_BYTES)
        while line := stream.readline(_HEAD_BYTES):
            if line.strip():
                yield (record := _open_record(stream, line, self._start))
                if self._length and record.n_unread:
                    self._file.seek(self._start + self._length)
                    return
                record.discard()
        self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            if decompressed := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise ValueError(f"The record at byte {self._start} is cut off")
        return 0


def _open_record(stream: io.BufferedReader, first_line: bytes, offset: int) -> Record:
    if not first_line.startswith(b"WARC/"):
        raise ValueError(f"No record starts at byte {offset}")
    return Record(stream, offset)


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to a blank line, unfolding continuations and joining repeated headers."""
    headers, name = {}, None
    for line in lines:
        if not line.strip():
            break
        if line[:1] in b" \t" and name:
            headers[name] += " " + line.strip().decode(errors="replace")
            continue
        raw_name, _, raw_value = line.partition(b":")
        name, value = (
            part.strip().decode(errors="replace")
            for part in (raw_name.lower(), raw_value)
        )
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _decode_chunked(body: io.BytesIO) -> bytes:
    chunks, body_size = [], len(body.getbuffer())
    while (chunk_size := int(body.readline().partition(b";")[0], 16)) > 0:
        chunks.append(body.read(min(chunk_size, body_size)))
        body.readline()
    return b"".join(chunks)
