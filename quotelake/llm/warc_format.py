"""WARC records as bytes: framing, segments and chunked transfer coding."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import NamedTuple

_LINE = b"\r\n"
_CHUNK = 1 << 14
_DATE = b"2026-01-01T00:00:00Z"


class Record(NamedTuple):
    """Header fields by lower-case name, and the block."""

    fields: dict[str, str]
    block: bytes


def frame(fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member; the order of the fields is kept."""
    lines = [b"WARC/1.1", *(f"{name}: {value}".encode() for name, value in fields.items()),
             b"WARC-Date: " + _DATE, b"Content-Length: %d" % len(block)]
    return gzip.compress(_LINE.join(lines) + 2 * _LINE + block + 2 * _LINE, 4, mtime=0)


def read_records(archive: bytes) -> Iterator[Record]:
    """Records of an archive, compressed record by record or not at all."""
    file = gzip.open(io.BytesIO(archive)) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield Record(fields, file.read(int(fields.get("content-length", 0))))


def response_block(payload: bytes) -> bytes:
    """An HTTP response that carries the payload in chunks."""
    parts = [b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"]
    for at in range(0, len(payload), _CHUNK):
        chunk = payload[at:at + _CHUNK]
        parts += [b"%x\r\n" % len(chunk), chunk, _LINE]
    return b"".join([*parts, b"0\r\n\r\n"])


def revisit_block(length: int) -> bytes:
    """The head of an HTTP response whose payload is stored elsewhere."""
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length


def split_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and the body as transferred."""
    head, _, body = block.partition(2 * _LINE)
    pairs = (line.decode("latin-1").partition(":") for line in head.split(_LINE)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, body


def unchunk(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the chunks do not add up."""
    parts, at = [], 0
    while True:
        end = body.find(_LINE, at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        start = end + 2
        if size < 0 or start + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[start:start + size])
        at = start + size + 2


def payload_of(block: bytes) -> bytes | None:
    """The payload of an HTTP response block, None if it is damaged."""
    fields, body = split_response(block)
    return unchunk(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body
