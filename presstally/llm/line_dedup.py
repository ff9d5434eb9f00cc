"""Remove boilerplate lines that appear on many distinct sites.

Cookie notices and licence lines are identified by distinct site count rather than frequency, so a
footer repeated a million times on a single site is kept. Everything here runs in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from presstally.llm.documents import (
    DOCUMENT_KEY,
    join_decisions,
    document_key,
    unpack_row,
)
from presstally.operators.joins import join_lookup
from presstally.workspace import materialize, new_folder, scratch

# Trimmed from both ends of a line before comparison.
_TRIM_CHARS = " \t\r"

# Estimates this many standard errors from the threshold are trusted without an exact count.
_SKETCH_ERROR_MULTIPLIER = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    *,
    site: str = "source",
    sketch_bits: int = 12,
    count_column: str | None = "removed_lines",
) -> DataFrame:
    """Remove from ``text`` every line that appears on at least ``min_sites`` distinct sites.

    Requires ``doc_id``, ``text`` and the column named by ``site``. All rows and columns are
    preserved, and ``count_column``, if given, holds the number of lines removed from each row.
    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines are never removed. Null text stays null, and text that is all boilerplate becomes
    empty. A null site does not count towards ``min_sites``, but its documents are still cleaned.
    Null or duplicate ids and duplicate rows do not affect which lines are removed.
    """
    spark = docs.sparkSession
    output_dir = new_folder(spark, "boilerplate")
    with scratch(spark):
        lines = materialize(hash_lines(docs, site))
        boilerplate = materialize(find_boilerplate_lines(lines, min_sites, sketch_bits))
        lines_to_remove = join_lookup(
            lines.drop("site"), boilerplate, ["line_hash"], counted_by="occurrences"
        )
        removals = lines_to_remove.groupBy(*DOCUMENT_KEY).agg(
            collect_set("position").alias("removed")
        )
        removals = materialize(removals, output_dir)

    has_removals = col("removed").isNotNull()
    packed = join_decisions(docs, removals).withColumn(
        "lines", when(has_removals, split("row.text", "\n"))
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned_text = array_join(
        transform(kept_positions, lambda position: get("lines", position)), "\n"
    )
    return unpack_row(
        packed,
        {
            "text": when(has_removals, cleaned_text).otherwise(col("row.text")),
            count_column: zeroifnull(array_size("removed")).cast("long"),
        },
    )


def hash_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return the document key, ``position``, ``line_hash`` and ``site`` hash per non-blank line."""
    site_hash = when(col(site).isNotNull(), xxhash64(site)).alias("site")
    trimmed_line = btrim("line", lit(_TRIM_CHARS))
    return (
        docs.select(*document_key(), site_hash, "text")
        .select(
            *DOCUMENT_KEY,
            "site",
            posexplode(split("text", "\n")).alias("position", "line"),
        )
        .filter(trimmed_line != "")
        .select(
            *DOCUMENT_KEY, "position", xxhash64(trimmed_line).alias("line_hash"), "site"
        )
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return ``(line_hash, occurrences)`` for lines that appear on at least ``min_sites`` sites.

    ``lines`` must be materialized. Each task keeps one HyperLogLog sketch of sites per line and
    the aggregation merges them, so a line uses at most ``2 ** sketch_bits`` bytes per task
    regardless of its frequency. Sites are counted exactly only for lines whose estimate is within
    the error margin of the threshold.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    margin = 1 + _SKETCH_ERROR_MULTIPLIER * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    candidates = materialize(
        lines.groupBy("line_hash")
        .agg(estimate.alias("estimate"), count("*").alias("occurrences"))
        .filter(col("estimate") >= min_sites - margin)
    )
    is_above_margin = col("estimate") > min_sites + margin
    verified = (
        join_lookup(
            lines,
            candidates.filter(~is_above_margin),
            ["line_hash"],
            counted_by="occurrences",
        )
        .groupBy("line_hash", "occurrences")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .drop("estimate")
        .unionByName(verified.drop("sites"))
    )
