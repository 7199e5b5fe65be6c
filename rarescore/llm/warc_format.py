"""Serialize and parse individual records in the Web ARChive (WARC) format (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

# The blank line that terminates a WARC header, an HTTP header section, and a record's block.
DOUBLE_CRLF = b"\r\n\r\n"

_VERSION = re.compile(rb"[\r\n]*WARC/\d+\.\d+\r\n")


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize header fields, skipping None values and percent-encoding line breaks."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return "".join(f"{line}\r\n" for line in escaped).encode()


def parse_fields(lines: bytes) -> dict[str, str]:
    """Parse header fields, lowercasing names and joining repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def gzip_member(data: bytes, level: int) -> bytes:
    """Compress bytes into a gzip member that a reader can seek to and decompress independently."""
    compressor = zlib.compressobj(level, wbits=31)
    return compressor.compress(data) + compressor.flush()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record with the given header fields, adding ``Content-Length``."""
    header = format_fields({**fields, "Content-Length": len(block)})
    return b"".join([b"WARC/1.1\r\n", header, b"\r\n", block, DOUBLE_CRLF])


def parse_records(
    chunks: Iterable[bytes], filename: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and block, raising ``ValueError`` on a corrupt stream."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while version := _VERSION.match(buffer):
            if (header_end := buffer.find(DOUBLE_CRLF, version.end())) < 0:
                break
            fields = parse_fields(buffer[version.end() : header_end])
            if (
                not fields.get("content-length", "").isdecimal()
                or "warc-record-id" not in fields
            ):
                raise ValueError(f"{filename} has a record without a length or an id")
            block_end = header_end + len(DOUBLE_CRLF) + int(fields["content-length"])
            if len(buffer) < block_end + len(DOUBLE_CRLF):
                break
            yield fields, bytes(buffer[header_end + len(DOUBLE_CRLF) : block_end])
            del buffer[:block_end]
        if not version and DOUBLE_CRLF in buffer.lstrip():
            raise ValueError(f"{filename} has bytes that belong to no record")
    if buffer.strip():
        raise ValueError(f"{filename} ends inside a record")


def split_http(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split an HTTP message into its start line, header fields and raw body."""
    head, _, body = message.partition(DOUBLE_CRLF)
    first_line, _, header_lines = head.partition(b"\r\n")
    return first_line.decode(errors="replace"), parse_fields(header_lines), body
