"""Detect names that distort rankings: rule-dependent names, boilerplate and typos."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    substr,
    xxhash64,
)

from presstally.functions.names import NameRule, name_set
from presstally.operators.joins import join_lookup
from presstally.operators.mentions import counts_by_rule, filter_with_names
from presstally.workspace import materialize


def compare_rules(articles: DataFrame, rules: Sequence[NameRule]) -> DataFrame:
    """Return names whose totals differ across rules, with a ``<rule>_mentions`` column per rule."""
    labels = [rule.label for rule in rules]
    mismatches = counts_by_rule(articles, rules=rules).filter(
        least(*labels) != greatest(*labels)
    )
    return mismatches.withColumnsRenamed(
        {label: f"{label}_mentions" for label in labels}
    )


def find_boilerplate(
    articles: DataFrame, min_rows: int = 10, min_share: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find names that appear in at least ``min_share`` of a source's articles with names.

    Sources with fewer than ``min_rows`` such articles are skipped. ``other_rows`` distinguishes
    a source-specific byline from a name that is common across sources.
    """
    source_col = "sourcecommonname"
    # Each article has one name at index 0, so counting those counts articles in the same pass.
    source_name_counts = materialize(
        filter_with_names(articles)
        .filter(col(source_col).isNotNull())
        .select(
            source_col, posexplode(name_set(col("allnames"))).alias("index", "name")
        )
        .groupBy(source_col, "name")
        .agg(count("*").alias("name_rows"), count_if(col("index") == 0).alias("firsts"))
    )
    source_totals = source_name_counts.groupBy(source_col).agg(
        F.sum("firsts").alias("source_rows")
    )
    source_totals = materialize(source_totals.filter(col("source_rows") >= min_rows))

    scaled_rows = col("name_rows") * min_share.denominator
    candidates = source_name_counts.filter(
        scaled_rows >= min_rows * min_share.numerator
    )
    flagged = join_lookup(candidates, source_totals, [source_col]).filter(
        scaled_rows >= col("source_rows") * min_share.numerator
    )
    name_totals = source_name_counts.groupBy("name").agg(
        F.sum("name_rows").alias("all_rows")
    )
    other_rows = (col("all_rows") - col("name_rows")).alias("other_rows")
    return flagged.join(name_totals, "name").select(
        source_col, "name", "source_rows", "name_rows", other_rows
    )


def find_spelling_variants(totals: DataFrame, min_length: int = 8) -> DataFrame:
    """Find all pairs of ``(name, mentions)`` rows whose names have an edit distance of one.

    ``name`` is the more mentioned of the two. Candidates come from symmetric delete matching: two
    such names are equal once the edited character is deleted from both, or from the longer one.
    The hashes of each name and its single-character deletions serve as the self-join keys.
    """
    name, delete_pos = col("name"), col("cut")
    names = materialize(
        totals.filter(length(name) >= min_length).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    # Position 0 leaves the name unchanged.
    deletion_variant = concat(left(name, delete_pos - 1), substr(name, delete_pos + 1))
    shared_keys = materialize(
        names.withColumn("cut", explode(sequence(lit(0), length(name))))
        .select(xxhash64(deletion_variant).alias("key"), "id", "cut")
        .withColumn("is_shared", count("*").over(Window.partitionBy("key")) > 1)
        .filter("is_shared")
        .drop("is_shared")
    )
    is_single_edit = (delete_pos == col("other_cut")) | (
        least(delete_pos, "other_cut") == 0
    )
    candidates = (
        shared_keys.join(shared_keys.toDF("key", "other_id", "other_cut"), "key")
        .filter((col("id") < col("other_id")) & is_single_edit)
        .select("id", "other_id")
        .distinct()
    )
    # Negate the count so that the more mentioned name's struct sorts first.
    entries = names.select(
        "id", struct(-col("mentions"), "name", "mentions").alias("one")
    )
    primary = least("one", "other")
    variant = greatest("one", "other")
    return (
        candidates.join(entries, "id")
        .join(entries.toDF("other_id", "other"), "other_id")
        .filter(levenshtein("one.name", "other.name", 1) == 1)
        .select(
            primary["name"].alias("name"),
            variant["name"].alias("variant_name"),
            primary["mentions"].alias("mentions"),
            variant["mentions"].alias("variant_mentions"),
        )
    )
