"""Read and write WARC records, with support for header-only reads that skip the content blocks."""

import base64
import hashlib
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
MAX_HEADER_LINE = 1 << 20
# Guard against decompression bombs: some servers send crawlers a small body that inflates to gigabytes.
MAX_INFLATED_BYTES = 128 << 20

GZIP_MAGIC = b"\x1f\x8b"
# Wget-style gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
# Layout: magic, method, flags, mtime, level, OS, extra length, field name, field length, the two sizes.
SIZED_GZIP_HEADER = struct.Struct("<2sBBIBBH2sHII")
GZIP_TRAILER = struct.Struct("<II")
GZIP_FEXTRA_FLAG = 4
COMPRESSED_BYTES_PER_READ = 16 << 10


class WarcError(ValueError):
    """Raised for a malformed WARC file or record."""


class Record(NamedTuple):
    """A WARC record with lower-case header names. ``offset`` is the file position of the record or its gzip member."""

    offset: int
    headers: dict[str, str]
    block: bytes | None


def read_records(
    file: io.BufferedReader, header_filter: Callable[[dict], bool], with_blocks: bool
) -> Iterator[Record]:
    """Yield the records that match ``header_filter`` from an uncompressed or gzipped archive.

    Unneeded blocks are never held in memory. They are skipped with a seek in uncompressed files and in gzip
    members that declare their size; any other member must be decompressed to find its end.
    """
    if file.peek(2)[:2] != GZIP_MAGIC:
        yield from _iter_records(file, header_filter, with_blocks)
        return
    while file.peek(1):
        member = _GzipMember(file)
        for record in _iter_records(
            io.BufferedReader(member, 1024), header_filter, with_blocks
        ):
            yield record._replace(offset=member.offset)


def parse_http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP message into its headers, with the start line under ``:start``, and its raw body."""
    stream = io.BytesIO(block)
    start_line = stream.readline().strip().decode("utf-8", "replace")
    return {":start": start_line, **_read_headers(stream)}, stream.read()


def decode_body(
    body: bytes,
    http_headers: Mapping[str, str],
    max_inflated_bytes: int = MAX_INFLATED_BYTES,
) -> bytes:
    """Decode chunked transfer encoding and gzip or deflate content encoding.

    A body that does not match its declared encoding is left as is. One that would decompress to more than
    ``max_inflated_bytes`` is left compressed rather than truncated.
    """
    try:
        if "chunked" in http_headers.get("transfer-encoding", "").lower():
            body = b"".join(_iter_http_chunks(io.BytesIO(body)))
        if http_headers.get("content-encoding", "").lower() in (
            "gzip",
            "x-gzip",
            "deflate",
        ):
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
            decompressed = decompressor.decompress(body, max_inflated_bytes + 1)
            return (
                decompressed
                if decompressor.eof and len(decompressed) <= max_inflated_bytes
                else body
            )
        return body
    except (ValueError, zlib.error):
        return body


def sha1_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a WARC record with the given headers and a computed ``Content-Length``."""
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    ]
    if any("\r" in line or "\n" in line for line in lines):
        raise WarcError("a header must not hold a line break")
    return b"".join(
        [VERSION_LINE, "\r\n".join(lines).encode(), RECORD_END, block, RECORD_END]
    )


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into its own gzip member, storing its size in the header so readers can skip it."""
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    member_size = SIZED_GZIP_HEADER.size + len(compressed) + GZIP_TRAILER.size
    header = SIZED_GZIP_HEADER.pack(
        GZIP_MAGIC,
        8,
        GZIP_FEXTRA_FLAG,
        0,
        0,
        255,
        12,
        b"sl",
        8,
        member_size,
        len(record),
    )
    return header + compressed + GZIP_TRAILER.pack(zlib.crc32(record), len(record))


class _GzipMember(io.RawIOBase):
    """Decompresses the gzip member at the current file position, leaving the file at the next member when done."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.offset = file.tell()
        self.position = 0
        self.inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self.finished = False
        self.packed = file.read(SIZED_GZIP_HEADER.size)
        header = SIZED_GZIP_HEADER.unpack(self.packed.ljust(SIZED_GZIP_HEADER.size))
        _, _, flags, *_, field_name, _, compressed_size, uncompressed_size = header
        self.n_packed, self.n_plain = (
            (compressed_size, uncompressed_size)
            if flags & GZIP_FEXTRA_FLAG and field_name == b"sl"
            else (None, None)
        )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = self._inflate(len(buffer))
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Seek forward. This requires decompression unless the target is the declared end of the member."""
        target = offset + (self.position if whence == io.SEEK_CUR else 0)
        if target == self.n_plain and target > self.position:
            _skip(self.file, self.offset + self.n_packed - self.file.tell())
            self.position, self.finished = target, True
        while self.position < target:
            if not self._inflate(min(target - self.position, 1 << 20)):
                raise WarcError("a record is cut short")
        return self.position

    def _inflate(self, max_bytes: int) -> bytes:
        decompressed = b""
        while not decompressed and not self.finished:
            compressed = self.packed or self.file.read(COMPRESSED_BYTES_PER_READ)
            try:
                decompressed = self.inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise WarcError(
                    f"the gzip member at byte {self.offset} is damaged"
                ) from error
            self.packed, self.finished = (
                self.inflater.unconsumed_tail,
                self.inflater.eof,
            )
            if self.finished:
                self.file.seek(-len(self.inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise WarcError("a gzip member is cut short")
        self.position += len(decompressed)
        return decompressed


def _iter_records(
    stream: io.BufferedReader, header_filter: Callable[[dict], bool], with_blocks: bool
) -> Iterator[Record]:
    while line := stream.readline(MAX_HEADER_LINE):
        if line.isspace():
            continue
        offset = stream.tell() - len(line)
        headers = _read_headers(stream) if line.startswith(b"WARC/") else {}
        if not headers.get("content-length", "").isdecimal():
            raise WarcError(f"no record header at byte {offset}")
        length = int(headers["content-length"])
        matches_filter = header_filter(headers)
        block = None
        if matches_filter and with_blocks:
            block = stream.read(length)
            if len(block) < length:
                raise WarcError("a record is cut short")
        else:
            _skip(stream, length + len(RECORD_END))
        if matches_filter:
            yield Record(offset, headers, block)


def _skip(stream: io.BufferedReader, n_bytes: int) -> None:
    if isinstance(stream.raw, _GzipMember):
        stream.seek(n_bytes, io.SEEK_CUR)
        return
    # Seeking past EOF does not fail, so read the last byte to detect truncation.
    stream.seek(n_bytes - 1, io.SEEK_CUR)
    if not stream.read(1):
        raise WarcError("a record is cut short")


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to a blank line, unfolding continuation lines and joining repeated headers with commas."""
    headers: dict[str, str] = {}
    name = None
    while (
        line := stream.readline(MAX_HEADER_LINE)
        .rstrip(b"\r\n")
        .decode("utf-8", "replace")
    ):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _iter_http_chunks(stream: BinaryIO) -> Iterator[bytes]:
    while size := int(stream.readline().partition(b";")[0], 16):
        yield stream.read(size)
        stream.readline()
