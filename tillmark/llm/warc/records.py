"""Parse and serialize WARC records. Headers are read eagerly, and a record's block is read lazily."""

import gzip
import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with the "skip lengths" extra field suggested by the WARC spec: compressed and uncompressed size.
_MEMBER_HEADER, _HEADER_BYTES = "<4s6x6sII", 24
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_MAX_LINE_BYTES = 1 << 24
_MAX_LENGTH_DIGITS = 18
# Read blocks in chunks so that a corrupt Content-Length cannot allocate far more memory than the file holds.
_READ_CHUNK_BYTES = 1 << 24
# Guard against decompression bombs, which malicious servers send to crawlers.
_MAX_DECOMPRESSED_BYTES = 64 << 20
_COMPRESSION_LEVEL = 3


class MalformedArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC archive."""


def gzip_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a record as a gzip member that stores its own size. Line breaks in headers are percent-encoded."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers),
        f"Content-Length: {len(block)}",
    ]
    header_bytes = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    ).encode()
    record = b"\r\n\r\n".join([header_bytes, block, b""])
    body = zlib.compress(record, _COMPRESSION_LEVEL, wbits=-zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record))
    return (
        struct.pack(
            _MEMBER_HEADER,
            _MEMBER_START,
            _SKIP_FIELD,
            _HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


class Record:
    """A WARC record with parsed ``headers``, keyed by lowercase name. Only valid until the next record is read."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.headers = _parse_headers(
            iter(lambda: stream.readline(_MAX_LINE_BYTES), b"")
        )
        length = self.headers.get("content-length", "")
        if not length.isdecimal() or len(length) > _MAX_LENGTH_DIGITS:
            raise MalformedArchiveError("A record has no valid Content-Length.")
        self._unread = int(length)
        self._http_headers: dict[str, str] = {}
        self._payload_start = b""

    def read_http_head(self) -> tuple[int | None, dict[str, str]]:
        """Return the status code (responses only) and headers of the block's HTTP message, if it contains one."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, {}
        start_line = self._read_line()
        if b"HTTP/" not in start_line:
            self._payload_start = start_line
            return None, {}
        self._http_headers = _parse_headers(iter(self._read_line, b""))
        status = b"".join(start_line.split()[1:2])
        return (
            int(status) if len(status) == 3 and status.isdigit() else None
        ), self._http_headers

    def read_payload(self) -> bytes:
        """Read the rest of the block, decoding HTTP chunked transfer encoding and compression.

        A body that cannot be decoded, or would decompress to over 64 MB, is returned in full but still encoded.
        """
        chunks = [self._payload_start]
        while self._unread:
            chunks.append(self._stream.read(min(self._unread, _READ_CHUNK_BYTES)))
            if not chunks[-1]:
                raise MalformedArchiveError("A record is cut off.")
            self._unread -= len(chunks[-1])
        payload = b"".join(chunks)
        with suppress(ValueError):
            if "chunked" in self._http_headers.get("transfer-encoding", "").lower():
                payload = _decode_chunked_body(payload)
        is_compressed = self._http_headers.get("content-encoding", "").lower() in (
            "gzip",
            "x-gzip",
            "deflate",
        )
        return _decompress_body(payload) if is_compressed else payload

    def _read_line(self) -> bytes:
        line = self._stream.readline(min(self._unread, _MAX_LINE_BYTES))
        self._unread -= len(line)
        return line

    def skip(self) -> None:
        """Seek to the end of the block."""
        if self._unread:
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            if not self._stream.read(1):
                raise MalformedArchiveError("A record is cut off.")


def read_records(file: BinaryIO, size: int) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzipped archive of ``size`` bytes.

    Unread blocks are skipped by seeking. This requires no decompression if the file is uncompressed
    or its gzip members store their size.
    """
    position = 0
    while position < size:
        file.seek(position)
        prefix, extra, member_size, _ = struct.unpack(
            _MEMBER_HEADER, file.read(_HEADER_BYTES).ljust(_HEADER_BYTES)
        )
        file.seek(position)
        if (prefix, extra) != (_MEMBER_START, _SKIP_FIELD):
            stream = (
                gzip.GzipFile(fileobj=file, mode="rb")
                if prefix.startswith(_GZIP_MAGIC)
                else file
            )
            while record := _next_record(stream):
                if (
                    stream is file
                    and file.tell() + int(record.headers["content-length"]) > size
                ):
                    raise MalformedArchiveError("A record is cut off.")
                yield record
                record.skip()
            return
        position += member_size
        record = position <= size and _next_record(
            io.BufferedReader(_GzipMember(file, member_size), 1024)
        )
        if not record:
            raise MalformedArchiveError("A gzip member is cut off.")
        yield record


def _next_record(stream: BinaryIO) -> Record | None:
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        continue
    if line and not line.startswith(b"WARC/"):
        raise MalformedArchiveError("A record does not begin with a WARC version.")
    return Record(stream) if line else None


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._unread = file, size
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail
            if not compressed:
                compressed = self._file.read(min(self._unread, 1 << 14))
                self._unread -= len(compressed)
            if decompressed := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                break
        return 0


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers up to the first blank line, unfolding folded lines and joining repeated fields with commas."""
    headers: dict[str, str] = {}
    name = ""
    for raw_line in lines:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and headers:
            headers[name] = f"{headers[name]} {line.strip()}".lstrip()
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _decompress_body(body: bytes) -> bytes:
    """Try gzip, zlib and raw deflate, since servers send any of them regardless of the declared Content-Encoding."""
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        with suppress(zlib.error):
            decompressed = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
            # Raw deflate has no checksum, so accept it only if there are no trailing bytes.
            if decompressor.eof and (wbits > 0 or not decompressor.unused_data):
                return decompressed
    return body


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)
