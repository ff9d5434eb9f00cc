"""Read WARC records directly from ZIP packages, such as WACZ files, without extracting them.

The first pass reads each package's central directory and CDXJ indexes to list the byte range of
every record. These entries are partitioned by file split, so many tasks can read one large package
in parallel. Filtering the entries limits which byte ranges are fetched.
"""

from __future__ import annotations

import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from presstally.llm import warc_format as warc
from presstally.llm.documents import unpack_row
from presstally.llm.tasks import map_batches, repartition_by_keys
from presstally.llm.zip_directory import STORED, Member, read_directory
from presstally.operators.joins import join_lookup
from presstally.workspace import materialize

_LOCATION_FIELDS = {"path": pa.string(), "start": pa.int64()}
_ENTRY_SCHEMA = pa.schema(
    _LOCATION_FIELDS | {"length": pa.int64(), "member": pa.string(), "url": pa.string()}
)
_RECORD_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | dict.fromkeys(
        ["record_id", "record_type", "refers_to", "url", "date"], pa.string()
    )
    | {"stated_digest": pa.string(), "page_id": pa.int64(), "payload": pa.binary()}
    | {"error": pa.string()}
)

# WARC header fields that populate the string columns of ``_RECORD_SCHEMA``, in schema order.
_HEADER_FIELDS = (
    "record-id",
    "type",
    "refers-to",
    "target-uri",
    "date",
    "payload-digest",
)

_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
_ENTRIES_PER_BATCH = 10_000
_FETCH_BYTES = 2 << 20
_MAX_HEADER_BYTES = 1 << 16


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of each file matching a glob pattern, without reading its content."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def list_records(packages: DataFrame) -> DataFrame:
    """Return ``(path, start, length, member, url)`` for each record in the packages at ``path``.

    ``start`` is the byte offset within the package. Unindexed archives are scanned sequentially,
    and their entries have a null ``url``. Null and duplicate paths are dropped. The job fails if a
    package is corrupt or its archives use ZIP-level compression.
    """
    paths = packages.select("path").where(col("path").isNotNull())
    return map_batches(
        repartition_by_keys(paths, "path").distinct(),
        _list_batch,
        from_arrow_schema(_ENTRY_SCHEMA),
    )


def read_records(
    entries: DataFrame, *, stretch_bytes: int = 8 << 20, keep_damaged: bool = False
) -> DataFrame:
    """Fetch and parse the records referenced by entries from :func:`list_records`.

    Returns ``path``, ``start``, ``record_id``, ``record_type``, ``refers_to``, ``url``, ``date``,
    ``stated_digest``, ``page_id`` and ``payload``; missing fields are null. A corrupt record fails
    the job unless ``keep_damaged`` is set, in which case its row has a location and an ``error``.
    """
    split_id = floor(col("start") / stretch_bytes)
    ranges = repartition_by_keys(
        entries.select("path", "start", "length"), "path", split_id
    )
    ranges = ranges.sortWithinPartitions("path", "start")
    return map_batches(
        ranges, partial(_read_batch, keep_damaged), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, inherited_columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit record's ``inherited_columns`` from its original response.

    ``records`` should be materialized. Adds ``original_page_id``, the response's page ID, which is
    null for non-revisit records. Revisits with no matching response get nulls.
    """
    inherited_columns = list(inherited_columns)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).select(struct("*").alias("row"), "refers_to")
    revisit_counts = revisits.groupBy("refers_to").agg(count("*").alias("revisits"))
    original_struct = struct("page_id", *inherited_columns).alias("first")
    originals = materialize(
        records.where(~is_revisit)
        .select(col("record_id").alias("refers_to"), original_struct)
        .join(revisit_counts, "refers_to")
        .dropDuplicates(["refers_to"])
    )
    resolved = unpack_row(
        join_lookup(revisits, originals, ["refers_to"], "left", counted_by="revisits"),
        {name: col("first")[name] for name in inherited_columns}
        | {"original_page_id": col("first.page_id")},
    )
    non_revisits = records.where(~is_revisit).withColumn(
        "original_page_id", lit(None).cast("long")
    )
    return non_revisits.unionByName(resolved)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=schema)


def _list_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for path in batch["path"].to_pylist():
        file_system, fs_path = warc.resolve_file_system(path)
        with file_system.open_input_file(fs_path) as file:
            entries = ((path, *entry) for entry in _iter_package_entries(file))
            try:
                while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
                    yield _to_record_batch(rows, _ENTRY_SCHEMA)
            except (KeyError, ValueError, zlib.error) as error:
                raise ValueError(f"cannot list {path}: {error!r}") from error


def _iter_package_entries(
    file: pa.NativeFile,
) -> Iterator[tuple[int, int, str, str | None]]:
    members = read_directory(file)
    archives = [member for member in members if member.name.endswith(_ARCHIVE_SUFFIXES)]
    if any(archive.method != STORED for archive in archives):
        raise ValueError("an archive that the ZIP compresses cannot be read by range")
    archives_by_name = {
        posixpath.basename(archive.name): archive for archive in archives
    }
    archives_by_name |= {archive.name: archive for archive in archives}
    indexed_names = set()
    for index in (
        member for member in members if member.name.endswith(_INDEX_SUFFIXES)
    ):
        for entry in _iter_index_entries(file, index):
            archive = archives_by_name[entry["filename"]]
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset < offset + length <= archive.size:
                raise ValueError(f"{index.name} points outside {archive.name}")
            indexed_names.add(archive.name)
            yield archive.start + offset, length, archive.name, entry.get("url")
    for archive in (
        archive for archive in archives if archive.name not in indexed_names
    ):
        offset = 0
        for end in _iter_record_ends(file, archive):
            yield archive.start + offset, end - offset, archive.name, None
            offset = end


def _iter_index_entries(file: pa.NativeFile, index: Member) -> Iterator[dict]:
    """Yield the parsed JSON of each ``key time {...}`` line, skipping headers and other formats."""
    chunks = index.chunks(file)
    if index.name.endswith(".gz"):
        chunks = (content for content, _ in warc.gunzip(chunks))
    for line in _iter_lines(chunks):
        json_block = line.split(b" ", 2)[-1]
        if json_block.startswith(b"{") and not line.startswith(b"!"):
            yield json.loads(json_block)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _iter_record_ends(file: pa.NativeFile, archive: Member) -> Iterator[int]:
    if archive.name.endswith(".gz"):
        yield from (end for _, end in warc.gunzip(archive.chunks(file)) if end)
        return
    offset = 0
    while offset < archive.size:
        *_, block_end = warc.parse_header(
            file.read_at(_MAX_HEADER_BYTES, archive.start + offset)
        )
        offset = min(archive.size, offset + block_end + len(warc.BLANK_LINE))
        yield offset


def _read_batch(keep_damaged: bool, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for path, ranges in groupby(zip(*batch.to_pydict().values()), itemgetter(0)):
        file_system, fs_path = warc.resolve_file_system(path)
        with file_system.open_input_file(fs_path) as file:
            # Coalesce nearby byte ranges into a single read request.
            for _, nearby_ranges in groupby(
                ranges, lambda entry: entry[1] // _FETCH_BYTES
            ):
                bounds = [(start, start + length) for _, start, length in nearby_ranges]
                offset = bounds[0][0]
                data = file.read_at(max(end for _, end in bounds) - offset, offset)
                rows = [
                    _parse_record_row(
                        path, start, data[start - offset : end - offset], keep_damaged
                    )
                    for start, end in bounds
                ]
                yield _to_record_batch(rows, _RECORD_SCHEMA)


def _parse_record_row(path: str, start: int, data: bytes, keep_damaged: bool) -> tuple:
    try:
        fields, payload = warc.parse_record(data)
        page_id = fields.get(warc.PAGE_ID_FIELD.lower())
        values = [fields.get(f"warc-{name}") for name in _HEADER_FIELDS]
        return path, start, *values, int(page_id) if page_id else None, payload, None
    except (ValueError, zlib.error) as error:
        if not keep_damaged:
            raise ValueError(
                f"damaged record at byte {start} of {path}: {error}"
            ) from error
        return path, start, *[None] * len(_HEADER_FIELDS), None, None, str(error)
