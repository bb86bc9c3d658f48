"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_BLANK_LINES = (b"\r\n", b"\n")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or a record does not match its header."""


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the `sha1:` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(collection: str, name: object) -> str:
    """Return a deterministic, collection-specific ID that any task can derive from `name`."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{collection}#{name}').urn}>"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting `None` fields and adding the block's digest and length."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header_lines = (
        f"{name}: {str(value).translate({10: '%0A', 13: '%0D'})}\r\n"
        for name, value in {**fields, **computed_fields}.items()
        if value is not None
    )
    return b"".join(
        [f"WARC/1.1\r\n{''.join(header_lines)}\r\n".encode(), block, b"\r\n\r\n"]
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if line in _BLANK_LINES:
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record begins with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) and line not in _BLANK_LINES:
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t\r\n")
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchiveError(
                f"Record {fields.get('warc-record-id')} is incomplete"
            )
        yield fields, block
