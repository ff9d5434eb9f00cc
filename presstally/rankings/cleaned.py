"""Deduplication, name normalization and term exclusion for daily rankings."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    size,
    struct,
    substr,
)

from presstally.functions.dates import published_at
from presstally.functions.folding import normalize_case, normalize_whitespace
from presstally.functions.names import split_drop_trailing
from presstally.operators.deliveries import latest_per_id, filter_missing_id
from presstally.operators.joins import join_lookup
from presstally.operators.mentions import filter_after_aggregation, filter_with_names
from presstally.operators.ranking import TOP_TEN, top_with_ties
from presstally.workspace import materialize

# Maximum number of substring terms to inline as predicates; larger sets are matched with a join.
MAX_INLINE_TERMS = 100


def get_latest_versions(articles: DataFrame) -> DataFrame:
    """Return the latest version of each record, plus all rows that have no ID."""
    return latest_per_id(articles).unionByName(filter_missing_id(articles))


def deduplicate_reprints(articles: DataFrame, min_entries: int = 3) -> DataFrame:
    """Return ``pubdate`` and ``allnames`` per distinct article, preferring the earliest valid time.

    Articles with the same names at the same offsets are treated as duplicates regardless of ID.
    Lists with fewer than ``min_entries`` entries can match by chance, so those are all kept.
    """
    name_lists = filter_with_names(articles).select("pubdate", "allnames")
    has_min_entries = size(split_drop_trailing(col("allnames"))) >= min_entries
    sort_key = struct(published_at(col("pubdate")).isNull(), "pubdate")
    earliest_pubdate = F.min(sort_key)["pubdate"].alias("pubdate")
    originals = (
        name_lists.filter(has_min_entries).groupBy("allnames").agg(earliest_pubdate)
    )
    return name_lists.filter(~has_min_entries).unionByName(originals)


def rank_normalized(counts: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Rank daily counts, merging names that differ only in case, whitespace or Unicode form.

    ``label`` is the day's most frequent spelling. Normalization follows aggregation, so it runs
    once per spelling and day instead of once per mention.
    """
    cleaned_name = normalize_whitespace(col("name"))
    normalized_counts = (
        filter_after_aggregation(counts, cleaned_name != "")
        .groupBy("day", normalize_case(cleaned_name).alias("folded_name"))
        .agg(
            F.min(struct(-col("mentions"), "name"))["name"].alias("label"),
            count("*").alias("spellings"),
            F.sum("mentions").alias("mentions"),
        )
    )
    return top_with_ties(normalized_counts, ["day"], k)


def exclude_terms(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Drop the counts whose name equals a ``whole_name`` term or contains any other term.

    Terms are matched literally. Null and empty terms are ignored.
    """
    valid_terms = terms.filter(col("term") != "")
    exact_terms = valid_terms.filter("whole_name").select(col("term").alias("name"))
    substring_terms = valid_terms.filter(~col("whole_name")).select("term").distinct()
    counts = counts.join(exact_terms, "name", "left_anti").select(*counts.columns)

    inline_terms = [row.term for row in substring_terms.take(MAX_INLINE_TERMS + 1)]
    if len(inline_terms) > MAX_INLINE_TERMS:
        return _exclude_substrings(materialize(counts), materialize(substring_terms))
    contains_term = reduce(
        operator.or_, map(col("name").contains, inline_terms), lit(False)
    )
    return filter_after_aggregation(counts, ~contains_term)


def _exclude_substrings(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Drop names that contain a term by joining on their substrings of each term length."""
    name, length = col("name"), col("length")
    term_lengths = terms.agg(collect_set(F.length("term"))).first()[0]
    substrings = (
        counts.select(name)
        .distinct()
        .withColumn("length", explode(lit(term_lengths)))
        .filter(length <= F.length(name))
        .withColumn("start", explode(sequence(lit(1), F.length(name) - length + 1)))
        .select(name, substr(name, "start", length).alias("term"))
    )
    matches = join_lookup(substrings, terms, ["term"], "left_semi")
    return counts.join(matches, "name", "left_anti").select(*counts.columns)
