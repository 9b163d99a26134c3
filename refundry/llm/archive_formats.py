"""Streaming record I/O for ARC (versions 1 and 2) and WARC 1.1 (ISO 28500) web archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

from refundry.sources.task_files import open_file

# Record header patterns by ARC version. Old crawlers left spaces in URLs and content types, and truncated dates.
_ARC_HEADER_PREFIX = rb"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>\d{8}(?:\d\d){0,3})\d{0,3} (?P<content_type>.*?)"
_ARC_HEADER_PATTERNS = {
    1: re.compile(_ARC_HEADER_PREFIX + rb" (?P<length>\d+)\r?\n"),
    2: re.compile(
        _ARC_HEADER_PREFIX
        + rb" (?:\d{1,3}|-) (?P<checksum>\S+) \S+ (?:\d+|-) \S+ (?P<length>\d+)\r?\n"
    ),
}
_VERSION_BLOCK_PATTERN = re.compile(rb"filedesc:.* (\d+)\r?\n")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_ERROR_MESSAGES = ("zlib ", "Truncated compressed stream")
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_READ_BYTES = 2**20


class DamagedArchiveError(ValueError):
    """Raised when an archive is corrupt or its contents do not match its headers."""


@dataclass(frozen=True)
class ArcRecord:
    """A single capture, or the version block at the start of a file. ``offset`` is in uncompressed bytes."""

    offset: int
    version: int
    url: str
    ip: str | None
    date: str
    content_type: str
    checksum: str | None
    block: bytes

    @property
    def is_version_block(self) -> bool:
        return self.url.startswith("filedesc:")


def read_arc(path: str) -> Iterator[ArcRecord]:
    """Yield the records of a plain or gzipped ARC file. Concatenated archives are supported."""
    version, offset = None, 0
    with _open_decompressed(path) as stream:
        while line := stream.readline(_READ_BYTES):
            start, offset = offset, offset + len(line)
            if line.isspace():
                continue
            block = None
            if version_match := _VERSION_BLOCK_PATTERN.fullmatch(line):
                block = _read_block(stream, int(version_match[1]))
                version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
            if version is None or not (
                header_match := _ARC_HEADER_PATTERNS[version].fullmatch(line)
            ):
                raise DamagedArchiveError(
                    f"no header of a known ARC version at byte {start}"
                )
            if block is None:
                block = _read_block(stream, int(header_match["length"]))
                if stream.peek(1)[:1] not in (b"", b"\r", b"\n"):
                    raise DamagedArchiveError(
                        f"the record at byte {start} does not end where it declares"
                    )
            offset += len(block)
            yield _parse_arc_record(start, version, header_match.groupdict(), block)


def read_warc(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, block) for each record in a plain or gzipped WARC file. Field names are lowercased."""
    with _open_decompressed(path) as stream:
        while line := stream.readline(_READ_BYTES):
            if line.isspace():
                continue
            header_lines = []
            while field := stream.readline(_READ_BYTES).rstrip(b"\r\n"):
                header_lines.append(field.decode(errors="replace"))
            pairs = (
                field.partition(":")
                for field in re.sub(r"\n[ \t]+", " ", "\n".join(header_lines)).split(
                    "\n"
                )
            )
            fields = {name.lower(): value.strip() for name, _, value in pairs}
            if (
                not line.startswith(b"WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise DamagedArchiveError(
                    f"{path} has a record without a WARC version or a length"
                )
            yield fields, _read_block(stream, int(fields["content-length"]))


def serialise_warc_record(
    fields: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialise a record as a separate gzip member so readers can seek to it. Empty fields are omitted."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in all_fields.items() if value
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        compression_level,
        mtime=0,
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _HEADER_END_PATTERN.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def hex_digest(digest_field: str) -> str:
    """Return the value of a hex- or Base32-encoded digest field as lowercase hexadecimal."""
    value = digest_field.partition(":")[2]
    if re.fullmatch("[0-9A-Fa-f]{40,}", value):
        return value.lower()
    return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()


@contextmanager
def _open_decompressed(path: str) -> Iterator[io.BufferedReader]:
    with open_file(path) as raw_file:
        stream = (
            pa.CompressedInputStream(raw_file, "gzip")
            if raw_file.read_at(2, 0) == _GZIP_MAGIC
            else raw_file
        )
        raw_file.seek(0)
        try:
            yield io.BufferedReader(stream, _READ_BYTES)
        except OSError as error:
            # Arrow reports corrupt gzip data as an I/O error. Real I/O errors must fail the task so it is retried.
            if str(error).startswith(_GZIP_ERROR_MESSAGES):
                raise DamagedArchiveError(str(error)) from error
            raise


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the actual data needs."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_BYTES)))
        if not chunks[-1]:
            raise DamagedArchiveError(
                f"the last record lacks {length} of its declared bytes"
            )
        length -= len(chunks[-1])
    return b"".join(chunks)


def _parse_arc_record(
    offset: int, version: int, header: Mapping[str, bytes], block: bytes
) -> ArcRecord:
    def get_optional_field(name: str) -> str | None:
        value = header.get(name, b"")
        return (
            None
            if value in (b"", b"-", b"0", b"0.0.0.0", b"no-type")
            else quote(value, safe=_URL_SAFE_CHARS + ' "')
        )

    date_digits = header["date"].decode().ljust(14, "0")
    try:
        date = (
            datetime.fromisoformat(f"{date_digits[:8]}T{date_digits[8:]}").isoformat()
            + "Z"
        )
    except ValueError:
        raise DamagedArchiveError(
            f"the record at byte {offset} has the impossible date {date_digits}"
        ) from None
    url = quote(header["url"], safe=_URL_SAFE_CHARS)
    content_type = get_optional_field("content_type") or "application/octet-stream"
    return ArcRecord(
        offset,
        version,
        url,
        get_optional_field("ip"),
        date,
        content_type,
        get_optional_field("checksum"),
        block,
    )
