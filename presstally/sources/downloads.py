"""Convert between downloaded files and a table of ``(file_name, line_no, line_text)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    url_decode,
    when,
)

from presstally.filesystem import load_glob
from presstally.operators.joins import join_lookup
from presstally.sources.segments import SEGMENT_GLOB, SEGMENT_SUFFIX
from presstally.workspace import materialize


def is_finished_segment() -> Column:
    """Check whether ``file_name`` is a segment, rather than a partial download or other file."""
    return col("file_name").endswith(SEGMENT_SUFFIX)


def filter_finished_segments(lines: DataFrame) -> DataFrame:
    """Keep only lines from fully downloaded segment files."""
    return lines.filter(is_finished_segment())


def stored_bytes() -> Column:
    """Return the size of ``line_text`` in bytes, including its trailing newline."""
    return octet_length("line_text") + 1


def unpack_downloads(lines: DataFrame, output_dir: str) -> str:
    """Write a table of lines as text files and return a glob pattern matching the segments.

    A *bundle* is a directory of text files that is named like a segment and that Spark reads like
    one. Writing one bundle for segment lines and one for the rest avoids both a shuffle and a
    small-files problem for readers.
    """
    bundle = when(is_finished_segment(), f"finished{SEGMENT_SUFFIX}").otherwise(
        "unfinished.tmp"
    )
    lines.select(bundle.alias("bundle"), "line_text").write.partitionBy("bundle").text(
        output_dir
    )
    return f"{output_dir}/{SEGMENT_GLOB}"


def read_downloads(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files matching ``pattern`` as a table of lines, numbered from 1 within each file.

    Large files are split into blocks across tasks. Lines are numbered within each block, then
    offset by the line count of the preceding blocks.
    """
    raw_lines = materialize(
        load_glob(spark, spark.read.format("text"), pattern).select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("block"),
            col("_metadata.file_name").alias("file_name"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("block"))
    block_offsets = materialize(
        raw_lines.groupBy("path", "block")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select("path", "block", (cumulative_lines - col("last_serial")).alias("shift"))
    )
    # Spark reports URI-encoded file names. Escape "+" so it is not decoded as a space.
    file_name = url_decode(replace("file_name", lit("+"), lit("%2B")))
    return join_lookup(raw_lines, block_offsets, ["path", "block"]).select(
        file_name.alias("file_name"),
        (col("serial") + col("shift")).alias("line_no"),
        "line_text",
    )
