"""Segment files: headerless UTF-8 text with one tab-separated article record per line.

There are two ways to read them. :func:`read_segments` is permissive: it accepts any number of
fields and honors double quotes. :func:`read_lines` with :func:`parse_strict_records` treats
quotes as literal text and drops lines with the wrong field count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    lit,
    nullif,
    size,
    split,
    translate,
    when,
    year,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from presstally.filesystem import load_glob
from presstally.functions.dates import TIME_FORMAT
from presstally.sources.schema import ARTICLE_FIELDS, ARTICLE_SCHEMA, COLLECTION_FIELD

SEGMENT_SUFFIX = ".gkg.csv"
SEGMENT_GLOB = f"*{SEGMENT_SUFFIX}"
RECORD_WIDTH = len(ARTICLE_FIELDS)

TIMED_SCHEMA = StructType(
    [
        StructField("pubdate", TimestampNTZType()) if field.name == "pubdate" else field
        for field in ARTICLE_SCHEMA
    ]
)


def read_segments(
    spark: SparkSession, pattern: str, *, parse_time: bool = False, quoting: bool = True
) -> DataFrame:
    """Read article records from files matching ``pattern``; fails if no files match.

    Empty, missing and malformed fields become null, extra fields are ignored and blank lines
    are skipped. With ``parse_time``, ``pubdate`` is parsed as a timestamp.

    With ``quoting``, enclosing double quotes are stripped, and within them a backslash escapes a
    quote or a backslash. Quotes that close before the field ends are preserved. An unclosed leading
    quote consumes the rest of the line; if a later field closes it, the enclosed fields are merged
    and subsequent fields shift left. Disable ``quoting`` when quotes are literal text.
    """
    reader = spark.read.schema(TIMED_SCHEMA if parse_time else ARTICLE_SCHEMA).options(
        sep="\t",
        quote='"' if quoting else "",
        mode="PERMISSIVE",
        timestampNTZFormat=TIME_FORMAT,
    )
    records = load_glob(spark, reader.format("csv"), pattern)
    if not parse_time:
        return records
    # The format also accepts year 0 and signed years, which are invalid in a 14-digit timestamp.
    is_valid_year = year("pubdate").between(1, 9999)
    return records.withColumn("pubdate", when(is_valid_year, col("pubdate")))


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read raw lines from files matching ``pattern`` into a ``line_text`` column."""
    lines = load_glob(spark, spark.read.format("text"), pattern)
    return lines.select(col("value").alias("line_text"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array by splitting ``line_text`` on tabs, preserving empty fields."""
    # Spark inlines a plain expression into each filter that uses it, but never a generator.
    # Wrapping the split in explode ensures that each line is split only once.
    return lines.withColumn("fields", explode(array(split("line_text", "\t", -1))))


def field_at(fields: Column, name: str) -> Column:
    """Return the named field of a split line, or null if it is empty or the line is too short."""
    return nullif(get(fields, ARTICLE_FIELDS.index(name)), lit(""))


def parse_collection(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; return null for anything else."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def filter_full_width(lines: DataFrame, width: int = RECORD_WIDTH) -> DataFrame:
    """Split ``line_text`` into ``fields`` and keep rows with exactly ``width`` fields."""
    return with_fields(lines).filter(size("fields") == width)


def parse_strict_records(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse lines with the expected field count into articles, keeping ``passthrough_cols``."""
    values = {name: field_at(col("fields"), name) for name in ARTICLE_FIELDS}
    values[COLLECTION_FIELD] = parse_collection(values[COLLECTION_FIELD])
    columns = [value.alias(name) for name, value in values.items()]
    return filter_full_width(lines).select(*passthrough_cols, *columns)


def format_record_line() -> Column:
    """Serialize an article as a segment line. Tabs and line breaks in a value become spaces."""

    def sanitize_field(value: Column) -> Column:
        # Checking first is several times cheaper than translate(), which few values need.
        has_delimiter = (
            value.contains("\t") | value.contains("\r") | value.contains("\n")
        )
        return coalesce(
            when(has_delimiter, translate(value, "\t\r\n", "   ")), value, lit("")
        )

    return concat_ws(
        "\t", *(sanitize_field(col(name).cast("string")) for name in ARTICLE_FIELDS)
    )
