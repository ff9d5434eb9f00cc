"""Line-level and file-level validation of downloaded segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, when

from presstally.functions.dates import published_at, seconds_between
from presstally.sources.downloads import filter_finished_segments, stored_bytes
from presstally.sources.schema import COLLECTION_FIELD
from presstally.sources.segments import (
    RECORD_WIDTH,
    field_at,
    parse_collection,
    with_fields,
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` and the first rejection ``reason``, if any, to each segment line."""
    line, fields = col("line_text"), col("fields")
    collection = field_at(fields, COLLECTION_FIELD)
    reason = (
        when(line == "", "blank")
        .when(size(fields) != RECORD_WIDTH, "width")
        .when(published_at(field_at(fields, "pubdate")).isNull(), "date")
        .when(
            collection.isNotNull() & parse_collection(collection).isNull(), "collection"
        )
        .when(line.startswith('"') | line.contains('\t"'), "quote")
    )
    validation_columns = {"field_count": size(fields).cast("long"), "reason": reason}
    return (
        with_fields(filter_finished_segments(lines))
        .withColumns(validation_columns)
        .drop("fields")
    )


def write_accepted_and_quarantined(
    lines: DataFrame, accepted_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write valid lines as text, and invalid lines as Parquet with their origin and reason.

    Neither directory may already exist. Raises ``RuntimeError`` if the total number of lines
    written differs from the number read. Returns the quarantined rows.
    """
    spark = lines.sparkSession
    validated = validate_lines(lines)
    is_valid = col("reason").isNull()
    validated.filter(is_valid).select("line_text").write.text(accepted_dir)
    validated.filter(~is_valid).write.parquet(quarantine_dir)

    quarantine = spark.read.schema(validated.schema).parquet(quarantine_dir)
    written_count = (
        spark.read.text(accepted_dir).union(quarantine.select("line_text")).count()
    )
    read_count = filter_finished_segments(lines).count()
    if written_count != read_count:
        raise RuntimeError(
            f"{read_count} lines were read, but {written_count} were written"
        )
    return quarantine


def reconcile_file_sizes(index: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each downloaded file's size with the size in the publisher's index."""
    file_stats = (
        filter_finished_segments(lines)
        .groupBy("file_name")
        .agg(count("*").alias("line_count"), F.sum(stored_bytes()).alias("found_bytes"))
    )
    files = file_stats.join(index.withColumn("listed", lit(True)), "file_name", "full")
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("line_count") == 0, "missing")
        .when(col("listed_bytes").isNull(), "unsized")
        .when(col("found_bytes") < col("listed_bytes"), "short")
        .when(col("found_bytes") > col("listed_bytes"), "long")
        .otherwise("complete")
    )
    return files.fillna(0, ["line_count", "found_bytes"]).select(
        "file_name",
        "line_count",
        "found_bytes",
        status.alias("status"),
        seconds_between(col("slot_at"), col("arrived_at")).alias("delay_seconds"),
    )
