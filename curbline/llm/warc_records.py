"""Serialization and parsing of WARC 1.1 records."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import BinaryIO

PAGE_FIELD = "WARC-Page-ID"

_HEADER_TERMINATOR = b"\r\n\r\n"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Blocks are framed only by ``Content-Length``, so they may contain any bytes, including other
    records.
    """
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("a WARC record has no length or ends early")
        yield fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the block without its HTTP header, if any. Transfer encodings are not decoded."""
    if fields.get("content-type", "").startswith("application/http"):
        return block.partition(_HEADER_TERMINATOR)[2]
    return block
