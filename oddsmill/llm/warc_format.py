"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from io import BufferedIOBase, BytesIO
from uuid import NAMESPACE_URL, uuid5

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
HEADER_END = re.compile(rb"\r?\n\r?\n")
STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")

Record = tuple[dict[str, str], bytes]


class MalformedWarcError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def record_id(name: str) -> str:
    """Return a deterministic record id derived from `name`."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTML response, chunked if over `chunk_bytes`. A None payload gives headers only."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if payload is None:
        return header + CRLF
    if len(payload) <= chunk_bytes:
        return header + b"Content-Length: %d\r\n\r\n%b" % (len(payload), payload)
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    chunked_body = b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )
    return header + b"Transfer-Encoding: chunked\r\n\r\n" + chunked_body


def parse_http_response(
    block: bytes, has_body: bool = True
) -> tuple[int, bytes | None]:
    """Return a response's status code and body, decoding any chunked transfer encoding."""
    status = STATUS_LINE.match(block)
    header_end = HEADER_END.search(block)
    if not status or not header_end:
        raise MalformedWarcError("bad_http_head")
    offset = header_end.end()
    if not has_body:
        return int(status[1]), None
    if not CHUNKED.search(block, 0, header_end.start()):
        return int(status[1]), block[offset:]

    chunks = []
    while size_line := CHUNK_SIZE.match(block, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return int(status[1]), b"".join(chunks)
        if block[end : end + 2] != CRLF:
            break
        chunks.append(block[size_line.end() : end])
        offset = end + 2
    raise MalformedWarcError("bad_chunks")


def segment_record(
    headers: dict[str, str], block: bytes, segment_bytes: int
) -> Iterator[Record]:
    """Split a record into a first segment and continuations, or yield it unchanged if it fits."""
    if len(block) <= segment_bytes:
        yield headers, block
        return
    origin_id = headers["WARC-Record-ID"]
    yield {**headers, "WARC-Segment-Number": "1"}, block[:segment_bytes]
    for segment_number, offset in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}/{segment_number}"),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": str(segment_number),
        }
        if offset + segment_bytes >= len(block):
            continuation["WARC-Segment-Total-Length"] = str(len(block))
        yield continuation, block[offset : offset + segment_bytes]


def compress_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record as its own gzip member so that readers can seek to it."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + CRLF * 2, compresslevel=1, mtime=0)


def parse_records(archive: bytes) -> Iterator[Record]:
    """Lazily parse the records of a plain or gzipped archive, lowercasing header names."""
    stream: BufferedIOBase = BytesIO(archive)
    if archive.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for first_line in filter(bytes.strip, stream):
            if not first_line.startswith(b"WARC/"):
                raise ValueError("no record starts here")
            headers: dict[str, str] = {}
            name = ""
            while line := stream.readline().decode(errors="replace").rstrip():
                if line[0] in " \t":
                    headers[name] = f"{headers[name]} {line.strip()}".strip()
                else:
                    name, _, value = line.partition(":")
                    name = name.lower()
                    headers[name] = value.strip()
            yield headers, _read_exactly(stream, int(headers["content-length"]))
    except (OSError, EOFError, zlib.error, KeyError, ValueError) as error:
        raise MalformedWarcError("damaged_archive") from error


def _read_exactly(stream: BufferedIOBase, length: int) -> bytes:
    """Read `length` bytes in chunks, so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise EOFError("the block is not as long as its header says")
    return b"".join(chunks)
