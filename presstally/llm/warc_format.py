"""Single WARC 1.1 records (ISO 28500), and access to their files from inside a task."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

from pyarrow import fs

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"

# An extension field that carries the id of the page that a record was written for.
PAGE_ID_FIELD = "WARC-Page-ID"

_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a qualified Hadoop path, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """A record with those of ``fields`` that have a value, and its length."""
    fields = {**fields, "Content-Length": len(block)}
    lines = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, BLANK_LINE])


def parse_header(record: bytes) -> tuple[dict[str, str], int, int]:
    """A record's fields, named in lower case, and the start and end of its block."""
    head_size = record.find(BLANK_LINE)
    if not record.startswith(b"WARC/") or head_size < 0:
        raise ValueError("not the start of a WARC record")
    lines = _FOLDED_LINE.sub(" ", record[:head_size].decode(errors="replace")).split(
        "\r\n"
    )
    pairs = [line.partition(":") for line in lines[1:]]
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("the WARC record has no length")
    start = head_size + len(BLANK_LINE)
    return fields, start, start + int(fields["content-length"])


def parse_record(stored: bytes) -> tuple[dict[str, str], bytes]:
    """The fields and payload of a plain or gzipped record.

    The payload of an HTTP message is its body as it was sent, and that of any other block is all.
    """
    record = (
        zlib.decompress(stored, GZIP_WINDOW)
        if stored.startswith(GZIP_MAGIC)
        else stored
    )
    fields, start, end = parse_header(record)
    if end > len(record):
        raise ValueError("the WARC record is cut short")
    if fields.get("content-type", "").startswith("application/http"):
        head_end = _HTTP_HEADER_END.search(record, start, end)
        start = head_end.end() if head_end else end
    return fields, record[start:end]


def gunzip(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, int | None]]:
    """Inflate a run of gzip members: parts of the content, each with its member's end if last."""
    inflater = zlib.decompressobj(GZIP_WINDOW)
    position = 0
    unfinished = False
    for chunk in chunks:
        position += len(chunk)
        while chunk:
            content = inflater.decompress(chunk)
            chunk = inflater.unused_data
            unfinished = not inflater.eof
            yield content, None if unfinished else position - len(chunk)
            if inflater.eof:
                inflater = zlib.decompressobj(GZIP_WINDOW)
    if unfinished:
        raise ValueError("the last gzip member is cut short")
