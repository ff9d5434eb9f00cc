"""Intermediate output of each daily ranking step, for debugging unexpected results.

Steps that work on raw lines read the segment files; the others read the archive. Arrays are
serialized as JSON so that empty elements and extra whitespace are visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sort_array, struct, to_json

from presstally.functions import dates, names
from presstally.operators import ranking
from presstally.operators.mentions import (
    counts_by_day_key,
    mentions,
    name_counts,
    aggregate_mentions,
    with_day_key,
    filter_with_names,
)
from presstally.sources import segments
from presstally.sources.downloads import filter_finished_segments
from presstally.sources.reports import write_report
from presstally.sources.tables import read_articles, read_table, unpack_segment_files
from presstally.workspace import new_folder


def scan_segments_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the segment files as records, parsing timestamps during the scan."""
    return segments.read_segments(
        spark, unpack_segment_files(spark, data_dir), parse_time=True
    )


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the segment files as raw lines."""
    return segments.read_lines(spark, unpack_segment_files(spark, data_dir))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each segment line on tabs."""
    return _as_json(
        segments.with_fields(_read_segment_lines(spark, data_dir)).drop("line_text"),
        "fields",
    )


def filter_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the segment lines that have the expected number of fields."""
    return segments.filter_full_width(_read_segment_lines(spark, data_dir)).drop(
        "fields"
    )


def project_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the date and name list by position from each line that has all fields."""
    records = segments.parse_strict_records(
        _read_segment_lines(spark, data_dir), "file_name", "line_no"
    )
    return records.select("file_name", "line_no", "pubdate", "allnames")


def filter_has_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the articles that have a name list."""
    return filter_with_names(read_articles(spark, data_dir))


def project_date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two archive columns needed for ranking."""
    return read_articles(spark, data_dir).select("pubdate", "allnames")


def day_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's unvalidated day key."""
    return _read_articles_with_day(spark, data_dir).select(
        "gkgrecordid", "pubdate", "day"
    )


def day_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's ISO date, or null if its timestamp is invalid."""
    day = dates.iso_day(dates.published_at(col("pubdate")))
    return read_articles(spark, data_dir).select(
        "gkgrecordid", "pubdate", day.alias("day")
    )


def strip_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the offsets from each name list."""
    return _project_name_lists(
        spark, data_dir, names.strip_offsets(col("allnames")).alias("stripped")
    )


def split_keep_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each name list into entries, keeping all empty entries."""
    entries = names.split_keep_trailing(col("allnames"))
    return _project_name_lists(spark, data_dir, to_json(entries).alias("entries"))


def split_drop_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each name list into entries, dropping trailing empty entries."""
    entries = names.split_drop_trailing(col("allnames"))
    return _project_name_lists(spark, data_dir, to_json(entries).alias("entries"))


def split_entry_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each name list entry on commas."""
    parts = names.entry_parts(names.split_drop_trailing(col("allnames")))
    return _project_name_lists(spark, data_dir, to_json(parts).alias("parts"))


def filter_category_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the name list entries that contain the category marker at any position."""
    entries = names.unmarked_entries(col("allnames"))
    return _project_name_lists(spark, data_dir, to_json(entries).alias("entries"))


def entry_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry along with the text before its first comma."""
    entry = explode(names.split_drop_trailing(col("allnames"))).alias("entry")
    return _project_name_lists(spark, data_dir, entry).withColumn(
        "name", names.entry_head(col("entry"))
    )


def explode_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode name lists into one ``(day, name)`` row per entry, before any filtering."""
    return mentions(
        _read_articles_with_day(spark, data_dir), "day", rule=names.STRIP, mark=None
    )


def filter_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mentions, excluding category labels."""
    return mentions(_read_articles_with_day(spark, data_dir), "day", rule=names.STRIP)


def filter_empty_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mentions whose name (the text before the first comma) is not empty."""
    return mentions(
        _read_articles_with_day(spark, data_dir), "day", rule=names.CLEAN, mark=None
    )


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode entries into one ``(day, token)`` row per comma-separated part, including offsets."""
    tokens = names.TOKENS.pieces(col("allnames"), None)
    return _read_articles_with_day(spark, data_dir).select(
        "day", explode(tokens).alias("token")
    )


def filter_numeric_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the tokens that consist only of digits."""
    return explode_tokens(spark, data_dir).filter(~names.is_number(col("token")))


def count_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions by day and name under the ``strip`` rule."""
    return name_counts(
        _read_articles_with_day(spark, data_dir), "day", rule=names.STRIP
    )


def count_by_struct_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions under the ``head`` rule, keyed by a ``(day, name)`` struct."""
    counts = name_counts(
        _read_articles_with_day(spark, data_dir), "day", rule=names.HEAD
    )
    return counts.select(struct("day", "name").alias("key"), "mentions")


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum a weight of one per mention by day and name under the ``clean`` rule."""
    return aggregate_mentions(
        mentions(_read_articles_with_day(spark, data_dir), "day"),
        "day",
        "name",
        weight=lit(1),
    )


def top_k_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the top ten names per day, including all ties."""
    return ranking.top_with_ties(count_mentions(spark, data_dir), ["day"])


def top_k_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep at most ten names per day, breaking ties by name."""
    return ranking.top_exact(counts_by_day_key(read_articles(spark, data_dir)), ["day"])


def collect_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each day's top ten names into an array sorted by name."""
    nested = ranking.collect_entries(top_k_exact(spark, data_dir), ["day"])
    return _as_json(nested.withColumn("top", sort_array("top")), "top")


def sort_list_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each day's array of top ten names by mention count."""
    return _as_json(ranking.nest_ranking(top_k_exact(spark, data_dir), ["day"]), "top")


def report_ranked_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive's daily top ten with one line per name, and read the lines back."""
    return _write_and_read_report(top_k_with_ties(spark, data_dir), "rows", output)


def report_daily_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive's daily top ten with one line per day, and read the lines back."""
    return _write_and_read_report(top_k_exact(spark, data_dir), "lists", output)


def _read_segment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finished_segments(read_table(spark, data_dir, "segment_lines"))


def _read_articles_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_day_key(read_articles(spark, data_dir))


def _project_name_lists(
    spark: SparkSession, data_dir: str, projection: Column
) -> DataFrame:
    return filter_with_names(read_articles(spark, data_dir)).select(
        "gkgrecordid", projection
    )


def _as_json(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, to_json(column))


def _write_and_read_report(
    top_names: DataFrame, style: str, output: str | None
) -> DataFrame:
    spark = top_names.sparkSession
    output = output or new_folder(spark, "report")
    write_report(top_names, output, style)
    return spark.read.text(output).toDF("line")
