"""Encode and decode individual WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Magic bytes at the start of an uncompressed record and a gzip member.
PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = bytes.fromhex("1F 8B 08")

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_FIELD_LINES_PATTERN = re.compile(rb"(?:(?:[\w.-]++:|[ \t])[^\r\n]*+\r\n)*+")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A WARC record: header ``fields`` keyed by lowercase name, and the content ``block``."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the raw body if the block is an HTTP message, otherwise the whole block."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_DOUBLE_CRLF)[2] if is_http else self.block


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode(fields: Mapping[str, object], block: bytes, gzip_level: int | None) -> bytes:
    """Serialize a record, omitting None fields and compressing it as a gzip member if ``gzip_level`` is given."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = _DOUBLE_CRLF.join([header.encode(), block, b""])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def decode(data: bytes) -> Record:
    """Parse exactly one record from uncompressed or gzip-compressed bytes."""
    uncompressed = (
        zlib.decompress(data, _GZIP_WBITS) if data.startswith(GZIP_MAGIC) else data
    )
    fields, start, size = _parse_header(iter([uncompressed]))
    if uncompressed[start + size :] != _DOUBLE_CRLF:
        raise ValueError("the record does not end where its length says")
    return Record(fields, uncompressed[start : start + size])


def plain_length(chunks: Iterator[bytes]) -> int:
    """Return the declared length of the uncompressed record at the start of ``chunks``, reading only its header."""
    _, start, size = _parse_header(chunks)
    return start + size + len(_DOUBLE_CRLF)


def member_length(chunks: Iterator[bytes]) -> int:
    """Return the length of the gzip member at the start of ``chunks``. Its content is validated and discarded."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    length = 0
    for chunk in chunks:
        try:
            decompressor.decompress(chunk)
        except zlib.error as exc:
            raise ValueError("no gzip member") from exc
        length += len(chunk) - len(decompressor.unused_data)
        if decompressor.eof:
            return length
    raise ValueError("the gzip member is cut off")


def _parse_header(chunks: Iterator[bytes]) -> tuple[dict[str, str], int, int]:
    """Return the header fields and the content block's offset and size, consuming only the chunks needed."""
    data = next(chunks, b"")
    if not (version := _VERSION_PATTERN.match(data)):
        raise ValueError("no record header")
    end = _FIELD_LINES_PATTERN.match(data, version.end()).end()
    while data.find(b"\n", end) < 0 and (chunk := next(chunks, b"")):
        data += chunk
        end = _FIELD_LINES_PATTERN.match(data, end).end()
    lines = _LINE_FOLD_PATTERN.sub(
        " ", data[version.end() : end].decode(errors="replace")
    ).split("\r\n")[:-1]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not data.startswith(b"\r\n", end)
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("no record header")
    return fields, end + 2, int(fields["content-length"])
