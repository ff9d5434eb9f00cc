import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from presstally.llm import queries
from presstally.llm.warc_format import resolve_file_system
from presstally.llm.warc_reader import (
    find_packages,
    list_records,
    read_records,
    resolve_revisits,
)
from presstally.llm.warc_writer import write_packages
from presstally.llm.zip_directory import read_directory
from presstally.workspace import materialize
from tests.llm.helpers import collect_sorted, sort_rows, table

PAGES_SCHEMA = "page_id long, url string, html string"


def digest_row(page_id, html, refers_to, record_type):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page_id, len(payload), digest, record_type, refers_to


def make_third_party_record(record_number: int) -> bytes:
    """Build a synthetic WARC record as a third-party tool might write it."""
    block = b"HTTP/1.0 200 OK\nServer: test\n\nbody %d" % record_number
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://example.org/%d\r\n"
        b"Content-Type: application/http;msgtype=response\r\nContent-Length: %d\r\n\r\n"
    )
    return header % (record_number, len(block)) + block + b"\r\n\r\n"


def build_index(archive_name: str, records: list[bytes]) -> bytes:
    lines, offset = ['!meta 0 {"format": "cdxj"}'], 0
    for record in records:
        entry = {
            "filename": archive_name,
            "offset": str(offset),
            "length": str(len(record)),
        }
        lines.append(f"org,example)/ 20240101000000 {json.dumps(entry)}")
        offset += len(record)
    return "\n".join(lines).encode()


def test_archived_pages_round_trips_edge_cases(
    spark, tmp_path, as_if_large, with_clashing_columns
):
    # A synthetic payload that looks like the boundary between two WARC records.
    boundary_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    large_html = "<p>" * 2_000_000
    cases = [
        ((1, "http://a.example/\r\nWARC-Type: x", boundary_html), None, "response"),
        ((2, None, None), 3, "revisit"),
        ((3, "", ""), None, "response"),
        ((None, "u", "no id"), None, "response"),
        ((4, "u", large_html), None, "response"),
        ((99, "u", "same"), None, "response"),
        ((99, "u", "same"), 99, "revisit"),
        *(
            ((page_id, "z", "same"), 99, "revisit")
            for page_id in [None, *range(10, 70)]
        ),
    ]
    pages_df = with_clashing_columns(
        table(spark, [row for row, *_ in cases], PAGES_SCHEMA)
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted(queries.archived_pages(spark, str(tmp_path))) == sort_rows(
        digest_row(page_id, html, *rest) for (page_id, _, html), *rest in cases
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_packages_are_valid_zip_files_and_round_trip_pages(spark, sample_dir, tmp_path):
    pages_df = queries.read_table(spark, sample_dir, "pages")
    extra_rows = [
        (-1, "u", "tiny"),
        (-2, "u", "tiny"),
        (-3, "u", "larger"),
        (-4, "u", "larger"),
    ]
    pages_df = pages_df.union(table(spark, extra_rows, PAGES_SCHEMA))
    output_dir = str(tmp_path / "web archive")
    packages_df = write_packages(
        pages_df, output_dir, min_revisit_bytes=5, package_bytes=100_000
    )
    assert packages_df.count() > 2
    for path, count in packages_df.collect():
        with zipfile.ZipFile(resolve_file_system(path)[1]) as package:
            assert package.testzip() is None
            archive, index = json.loads(package.read("datapackage.json"))["resources"]
            assert (
                gzip.decompress(package.read(archive["path"])).count(b"WARC/1.1\r\n")
                == count
            )
            assert index["hash"].endswith(
                hashlib.sha256(package.read(index["path"])).hexdigest()
            )

    records_df = materialize(
        read_records(list_records(packages_df), stretch_bytes=20_000)
    )
    assert collect_sorted(
        records_df.filter("record_type = 'revisit'").select("page_id")
    ) == [(-4,)]
    restored_df = resolve_revisits(records_df).selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert collect_sorted(restored_df) == collect_sorted(pages_df)
    with pytest.raises(FileExistsError):
        write_packages(pages_df, output_dir)


def test_reads_third_party_packages_with_and_without_index(
    spark, tmp_path, monkeypatch
):
    raw_records = [make_third_party_record(i) for i in range(12)]
    gzip_records = [gzip.compress(record) for record in raw_records]
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as package:
        package.writestr("archive/a.warc.gz", b"".join(gzip_records[:3]))
        package.writestr(
            "indexes/a.cdx.gz",
            gzip.compress(build_index("a.warc.gz", gzip_records[:3])),
        )
        package.writestr("archive/b.warc", b"".join(raw_records[3:6]))
        package.writestr(
            "indexes/b.cdxj",
            build_index("b.warc", raw_records[3:6]),
            zipfile.ZIP_DEFLATED,
        )
        package.writestr("archive/c.warc.gz", b"".join(gzip_records[6:9]))
        package.writestr("archive/d.warc", b"".join(raw_records[9:]))
    packages_df = find_packages(spark, str(tmp_path / "*.wacz"))
    records_df = read_records(list_records(packages_df.union(packages_df)))
    assert collect_sorted(records_df.select("url", "payload", "page_id")) == sorted(
        (f"http://example.org/{i}", b"body %d" % i, None) for i in range(12)
    )


def test_reads_only_requested_ranges_and_reports_corrupt_records(spark, tmp_path):
    # The second record is deliberately corrupted.
    records = [gzip.compress(make_third_party_record(0)), b"\x1f\x8b not gzip"]
    with zipfile.ZipFile(tmp_path / "crawl.zip", "w") as package:
        package.writestr("a.warc.gz", b"".join(records))
        package.writestr("a.cdxj", build_index("a.warc.gz", records))
    entries_df = materialize(list_records(find_packages(spark, str(tmp_path))))
    valid_df = read_records(entries_df.filter(entries_df["length"] == len(records[0])))
    assert [row.payload for row in valid_df.collect()] == [b"body 0"]
    assert (
        read_records(entries_df, keep_damaged=True).filter("error IS NOT NULL").count()
        == 1
    )
    with pytest.raises(PythonException, match="damaged record"):
        read_records(entries_df).collect()


@pytest.mark.parametrize("zip64_from", [2**31, 10, 150_000])
def test_read_directory_locates_members_written_by_zipfile(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "empty": b"",
        "größe": bytes(range(256)) * 900,
        "packed": b"abc" * 9,
        "last": b"z",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"a comment with the end signature PK\x05\x06 in it, and more after that"
        )
        for name, data in members.items():
            package.writestr(
                name, data, zipfile.ZIP_DEFLATED if name == "packed" else None
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from < 2**31)
    reader = pa.BufferReader(buffer.getvalue())
    assert {
        entry.name: b"".join(entry.chunks(reader)) for entry in read_directory(reader)
    } == members
    for corrupt_bytes in (b"", buffer.getvalue()[:-80], buffer.getvalue()[40:]):
        with pytest.raises(ValueError, match="ZIP file"):
            read_directory(pa.BufferReader(corrupt_bytes))
