"""Write pages as WACZ packages: ZIP files containing a WARC, its CDXJ index and a descriptor.

Each task attempt writes its packages under unique file names. Spark then commits a manifest table
of completed packages, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length, struct, unhex

from presstally.filesystem import exists, qualify_path
from presstally.llm import warc_format as warc
from presstally.llm.tasks import slice_batch, text_bytes
from presstally.shipping import ship_library
from presstally.workspace import materialize, scratch

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_REST = re.compile(r"(?:.*?://)?(?:www\.)?([^/?#]*)([^#]*)")

# Cap the records per package to limit the size of the index that a task sorts in memory.
_PACKAGE_RECORDS = 200_000
_GZIP_LEVEL = 3
_SLICE_BYTES = 4 << 20


class _Capture(NamedTuple):
    """A page to archive.

    ``payload`` is None for revisits. ``shared`` marks the payload as eligible for deduplication,
    so revisits may refer to it.
    """

    page_id: int | None
    url: str | None
    sha1: bytes
    size: int
    shared: bool
    payload: bytes | None


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to packages in a new ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ID becomes the response and
    the rest become revisits. Null IDs rank lowest, and duplicate rows produce exactly one response.

    Null IDs and URLs are omitted from the header. Spaces and control characters in URLs are
    percent-encoded. A package is closed after the record that brings it to ``package_bytes`` or
    more. Empty input produces no packages.

    Returns each package's ``path`` and ``records`` count, also saved to ``folder/manifest``.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    ship_library(spark)
    payload = text_bytes("html")
    captures = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url"),
        unhex(F.sha1(payload)),
        octet_length(payload),
        octet_length(payload) >= min_revisit_bytes,
        payload,
    ).toDF(*_Capture._fields)

    def deduplicate_by_payload(df: DataFrame) -> DataFrame:
        return df.groupBy("sha1").agg(F.max(struct("*")).alias("last")).select("last.*")

    with scratch(spark):
        metadata = materialize(captures.filter("shared").drop("payload"))
        records = deduplicate_by_payload(captures.filter("shared")).unionByName(
            metadata.exceptAll(deduplicate_by_payload(metadata)),
            allowMissingColumns=True,
        )
        if min_revisit_bytes > 0:
            records = records.unionByName(captures.filter("NOT shared"))
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        write = partial(
            _write_partition, qualify_path(spark, folder), date, package_bytes
        )
        packages = records.mapInArrow(write, "path string, records long")
        return materialize(packages, f"{folder}/manifest")


def _write_partition(
    folder: str, date: str, package_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in slice_batch(batch, "payload", _SLICE_BYTES)
    )
    captures = (
        _Capture(*row) for chunk in chunks for row in zip(*chunk.to_pydict().values())
    )
    for first in captures:
        file_system, fs_path = warc.resolve_file_system(folder)
        file_system.create_dir(fs_path)
        name, index = uuid.uuid4().hex, []
        records = _serialize_records(
            chain([first], captures), f"{name}.warc.gz", date, package_bytes, index
        )
        with (
            file_system.open_output_stream(
                f"{fs_path}/{name}.wacz", buffer_size=1 << 20
            ) as stream,
            zipfile.ZipFile(stream, "w") as package,
        ):
            resources = [_write_member(package, f"archive/{name}.warc.gz", records)]
            resources.append(
                _write_member(package, "indexes/index.cdxj", sorted(index))
            )
            descriptor = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "created": date,
            }
            package.writestr(
                "datapackage.json", json.dumps(descriptor | {"resources": resources})
            )
        yield pa.record_batch(
            {"path": [f"{folder}/{name}.wacz"], "records": [len(index)]}
        )


def _write_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP64 member and return its ``datapackage.json`` resource entry."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _serialize_records(
    captures: Iterator[_Capture],
    archive_name: str,
    date: str,
    byte_limit: int,
    index: list[bytes],
) -> Iterator[bytes]:
    """Yield gzipped records, appending a CDXJ line to ``index`` for each.

    Stops once ``byte_limit`` or the per-package record limit is reached.
    """
    offset, timestamp = 0, re.sub(r"\D", "", date)
    for capture in captures:
        fields = _fields(capture, date)
        record = warc.format_record(
            fields, _HTTP_HEADER % capture.size + (capture.payload or b"")
        )
        compressed = zlib.compress(record, _GZIP_LEVEL, warc.GZIP_WINDOW)
        entry = {
            "url": fields["WARC-Target-URI"],
            "mime": "warc/revisit" if capture.payload is None else "text/html",
            "status": 200,
            "digest": fields["WARC-Payload-Digest"],
            "filename": archive_name,
            "offset": offset,
            "length": len(compressed),
        }
        index.append(
            f"{_surt_key(entry['url'] or '')} {timestamp} {json.dumps(entry)}\n".encode()
        )
        yield compressed
        offset += len(compressed)
        if offset >= byte_limit or len(index) >= _PACKAGE_RECORDS:
            return


def _fields(capture: _Capture, date: str) -> dict[str, object]:
    is_revisit = capture.payload is None
    # Derive a shared response's ID from its payload digest so revisits need no lookup.
    shared_id = uuid.UUID(bytes=capture.sha1[:16], version=5)
    record_id = shared_id if capture.shared and not is_revisit else uuid.uuid4()
    url = capture.url and _INVALID_FIELD_CHARS.sub(
        lambda match: quote(match[0]), capture.url
    )
    return {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        warc.PAGE_ID_FIELD: capture.page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture.sha1).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{shared_id.urn}>" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }


def _surt_key(url: str) -> str:
    """Convert a URL to the SURT key used to sort indexes, such as ``org,example)/page``."""
    host, path_and_query = _HOST_AND_REST.match(url.lower()).groups()
    return f"{quote(','.join(reversed(host.split('.'))), safe=',:')}){path_and_query or '/'}"
