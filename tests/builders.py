"""Test data builders. All names, hosts and records in the tests are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presstally.sources.schema import ARCHIVE_SCHEMA, ARTICLE_FIELDS


def table(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def packed(*names: str) -> str:
    """Build an ``allnames`` string with character offsets 1,000 apart."""
    return ";".join(f"{name},{1000 * index}" for index, name in enumerate(names))


def article(*names: str, day: int = 1, **overrides) -> dict:
    """Build an archive row published at noon on ``day`` of March 2024 and loaded at 12:15."""
    defaults = {
        "pubdate": f"202403{day:02d}120000",
        "allnames": packed(*names),
        "loaded_at": datetime(2024, 3, day, 12, 15),
    }
    return defaults | overrides


def build_archive_table(articles: list[dict]) -> pa.Table:
    """Convert archive rows to an Arrow table, filling missing fields with null."""
    return pa.Table.from_pylist(articles, to_arrow_schema(ARCHIVE_SCHEMA))


def archive(spark: SparkSession, articles: list[dict]) -> DataFrame:
    """Create a DataFrame from archive rows."""
    return spark.createDataFrame(build_archive_table(articles), ARCHIVE_SCHEMA)


def segment_line(width: int = len(ARTICLE_FIELDS), **fields) -> str:
    """Build a tab-separated segment line, truncated or padded to ``width`` fields."""
    fields = {"pubdate": "20240301120000", "allnames": "A,1"} | fields
    values = [
        "" if fields.get(name) is None else str(fields[name]) for name in ARTICLE_FIELDS
    ]
    return "\t".join((values + ["surplus"] * width)[:width])


def write_lines(path: Path, lines: list[str]) -> None:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")


def read_text(output_dir: Path) -> list[str]:
    """Read the lines of Spark's part files under ``output_dir``, in file order."""
    files = sorted(output_dir.rglob("part-*"))
    return [line for file in files for line in file.read_text("utf-8").split("\n")[:-1]]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or "*")).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
