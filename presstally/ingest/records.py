"""Maintain a table with the current version of each article record."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, format_string, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from presstally.functions.dates import day_key
from presstally.operators.deliveries import (
    RECORD_ID,
    deduplicate_by_id,
    latest_per_id,
    filter_with_id,
)
from presstally.operators.joins import split_by_bloom_filter
from presstally.sources.day_tables import day_folder
from presstally.sources.downloads import filter_finished_segments
from presstally.sources.schema import ARTICLE_FIELDS, ARTICLE_SCHEMA
from presstally.sources.segments import parse_strict_records
from presstally.sources.versioned import VersionedTable
from presstally.workspace import materialize

# Number of hash partitions for ids without a date prefix. Existing tables depend on this value.
UNDATED_PARTITIONS = 64


def record_table(
    spark: SparkSession, path: str, schema: StructType | str = ARTICLE_SCHEMA
) -> VersionedTable:
    """Return a table with one row per record id, partitioned by the id's date prefix.

    Unlike ``pubdate``, the prefix cannot change when a record is revised, so an upsert finds all
    previous versions in a few partitions, however much history the table holds. Ids without a date
    are hash-partitioned so that upserting one does not read or rewrite all the others.
    """
    hash_partition = format_string(
        "undated-%d", pmod(xxhash64(RECORD_ID), UNDATED_PARTITIONS)
    )
    return VersionedTable(
        spark, path, schema, day_folder(day_key(col(RECORD_ID)), hash_partition)
    )


def bootstrap_from_archive(table: VersionedTable, articles: DataFrame) -> None:
    """Initialize a new record table with the latest archived version of each record."""
    if not table.batches:
        table.commit(
            "archive", _deduplicate_by_id(filter_with_id(articles), latest_per_id)
        )


def upsert_lines(table: VersionedTable, lines: DataFrame) -> DataFrame:
    """Upsert the last segment line for each id, considering only lines with the full field count.

    Idempotent: upserting the same lines again leaves the data unchanged. Returns each incoming id
    with its ``outcome``, either ``inserted`` or ``replaced``.
    """
    records = parse_strict_records(
        filter_finished_segments(lines), "file_name", "line_no"
    )
    records = materialize(filter_with_id(records))
    latest_first = [desc("file_name"), desc("line_no")]
    incoming = _deduplicate_by_id(
        records, lambda candidates: deduplicate_by_id(candidates, latest_first)
    )
    ids = records.select(RECORD_ID)
    partitions = table.parts_of(ids)
    affected, unaffected = split_by_bloom_filter(
        table.read(partitions), ids, [RECORD_ID]
    )
    merged = affected.join(ids, RECORD_ID, "left_anti").unionByName(
        incoming.select(*ARTICLE_FIELDS)
    )
    table.commit(
        f"merge-{len(table.batches)}", merged, replacing=partitions, keeping=unaffected
    )

    replaced = affected.select(RECORD_ID, lit("replaced").alias("outcome"))
    return (
        ids.distinct().join(replaced, RECORD_ID, "left").fillna({"outcome": "inserted"})
    )


def _deduplicate_by_id(
    records: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``deduplicate`` only to possible duplicates, to avoid shuffling every wide record."""
    duplicate_ids = materialize(
        records.groupBy(RECORD_ID).count().filter(col("count") > 1)
    )
    candidates, unique_records = split_by_bloom_filter(
        records, duplicate_ids, [RECORD_ID]
    )
    return deduplicate(candidates).unionByName(unique_records)
