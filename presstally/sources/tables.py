"""Readers for input tables, each stored in the data directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presstally.sources.downloads import unpack_downloads
from presstally.sources.schema import ARCHIVE_SCHEMA
from presstally.workspace import new_folder

# Explicit schemas avoid an inference pass in every job and turn type drift into an error.
TABLE_SCHEMAS = {
    "articles": ARCHIVE_SCHEMA,
    "segment_lines": "file_name string, line_no bigint, line_text string",
    "segments": (
        "file_name string, slot_at timestamp_ntz, listed_bytes bigint, arrived_at timestamp_ntz"
    ),
    "watchlists": (
        "watch_id bigint, list_id bigint, watched_name string, "
        "first_day date, final_day date, threshold int"
    ),
    "name_aliases": "alias_id bigint, alias_name string, target_name string",
    "excluded_terms": "term string, whole_name boolean",
    "referents": (
        "referent_id bigint, full_name string, "
        "short_forms array<string>, associates array<string>, usual_themes array<string>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive, which has one row per delivery of an article record."""
    return read_table(spark, data_dir, "articles")


def unpack_segment_files(spark: SparkSession, data_dir: str) -> str:
    """Write ``segment_lines`` to the workspace as text files and return the segment glob."""
    lines = read_table(spark, data_dir, "segment_lines")
    return unpack_downloads(lines, new_folder(spark, "downloads"))
