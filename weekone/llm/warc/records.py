"""Serialise and parse WARC 1.1 records, each compressed as a separate gzip member."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_READ_BYTES = 2**14
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class ArchiveError(ValueError):
    """Raised when an archive is truncated or a record does not match its headers."""


@dataclass(frozen=True)
class Record:
    """A WARC record: its ``headers`` (excluding Content-Length) and content ``block``."""

    headers: Mapping[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse a record from a decompressed gzip member. Header names are lowercased."""
        raw_headers, _, body = data.partition(_BLANK_LINE)
        headers = _parse_headers(raw_headers)
        length = int(headers.pop("content-length", -1))
        if not raw_headers.startswith(b"WARC/") or not 0 <= length <= len(body):
            raise ArchiveError("a gzip member is no whole WARC record")
        if body[length:].strip():
            raise ArchiveError("a gzip member holds more than one record")
        return cls(headers, body[:length])

    def compressed(self) -> bytes:
        fields = {**self.headers, "Content-Length": len(self.block)}
        header_text = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return zlib.compress(
            header_text.encode() + _BLANK_LINE + self.block + _BLANK_LINE,
            _COMPRESSION_LEVEL,
            _GZIP_WBITS,
        )

    def http(self) -> tuple[dict[str, str], bytes]:
        """Parse the content block as an HTTP response and return its headers and payload."""
        raw_headers, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_headers(raw_headers), payload


def build_http_header(content_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % content_length
    )


def escape_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL is safe to use in a header."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record) tuples, holding one record in memory at a time."""
    offset, buffer = 0, stream.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ArchiveError(f"the record at byte {offset} is cut short")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(_READ_BYTES)
        yield offset, length, Record.parse(b"".join(chunks))
        offset += length


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
