"""Extract mentions from article records and aggregate them into counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from presstally.functions.dates import day_key, published_at
from presstally.functions.fields import place_name
from presstally.functions.names import (
    CLEAN,
    INVALID_NAME_MARKER,
    NameRule,
    entry_head,
    split_into_fragments,
    extract_names,
    split_keep_trailing,
)

# Maps each entity type to the feed column that holds its delimited list of entries.
TAGGED_LISTS = {
    "person": "v2persons",
    "organization": "v2organizations",
    "theme": "v2themes",
    "place": "v2locations",
}


def filter_with_names(articles: DataFrame) -> DataFrame:
    """Return the articles with a non-null name list."""
    return articles.filter(col("allnames").isNotNull())


def with_day_key(articles: DataFrame) -> DataFrame:
    """Add the unvalidated string prefix of ``pubdate`` as ``day``, keeping all articles."""
    return articles.withColumn("day", day_key(col("pubdate")))


def with_calendar_day(articles: DataFrame) -> DataFrame:
    """Add ``published_at`` and its date as ``day``, dropping articles without a valid timestamp."""
    parsed = articles.withColumn("published_at", published_at(col("pubdate")))
    valid = parsed.filter(col("published_at").isNotNull())
    return valid.withColumn("day", col("published_at").cast("date"))


def mentions(
    articles: DataFrame,
    *extra_cols: str,
    rule: NameRule = CLEAN,
    mark: str | None = INVALID_NAME_MARKER,
) -> DataFrame:
    """Return one row per mention, with ``extra_cols`` and ``name``. Duplicates are kept."""
    token = col("piece")
    return (
        filter_with_names(articles)
        .select(*extra_cols, explode(rule.pieces(col("allnames"), mark)).alias("piece"))
        .filter(rule.accepts(token, mark))
        .select(*extra_cols, rule.name_of(token).alias("name"))
    )


def names_per_article(articles: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per article and distinct name, with its count in that article as ``mentions``.

    The counts are the run lengths of the article's sorted list, so no shuffle is needed.
    """
    names = col("names")
    run_ends = col("ends")
    run_index = col("run")
    boundaries = transform(
        names, lambda name, i: when(~name.eqNullSafe(get(names, i + 1)), i)
    )
    previous_end = coalesce(get(run_ends, run_index - 1), lit(-1))
    return (
        filter_with_names(articles)
        .select(*extra_cols, sort_array(extract_names(col("allnames"))).alias("names"))
        .withColumn("ends", array_compact(boundaries))
        # A non-outer explode would make Spark recompute both arrays for a non-empty filter.
        .select("*", posexplode_outer(run_ends).alias("run", "end"))
        .filter(run_index.isNotNull())
        .select(
            *extra_cols,
            get(names, "end").alias("name"),
            (col("end") - previous_end).cast("long").alias("mentions"),
        )
    )


def tagged_mentions(
    articles: DataFrame, *extra_cols: str, kinds: Sequence[str]
) -> DataFrame:
    """Return one row per entry of the tagged lists, with ``extra_cols``, ``kind`` and ``name``."""
    tagged_lists = [
        struct(lit(kind).alias("kind"), col(TAGGED_LISTS[kind]).alias("packed"))
        for kind in kinds
    ]
    entry = col("entry")
    name = when(col("kind") == "place", place_name(entry)).otherwise(entry_head(entry))
    return (
        articles.select(*extra_cols, inline(array(*tagged_lists)))
        .select(
            *extra_cols,
            "kind",
            explode(split_keep_trailing(col("packed"))).alias("entry"),
        )
        .select(*extra_cols, "kind", name.alias("name"))
        .filter(col("name") != "")
    )


def aggregate_mentions(
    rows: DataFrame, *keys: str | Column, weight: Column | None = None
) -> DataFrame:
    """Compute ``mentions`` per key as the row count, or the sum of ``weight`` if given.

    Partial aggregation runs before the shuffle, so a hot key costs one row per task.
    """
    total = count("*") if weight is None else F.sum(weight)
    return rows.groupBy(*keys).agg(total.alias("mentions"))


def name_counts(
    articles: DataFrame,
    *group: str,
    rule: NameRule = CLEAN,
    mark: str | None = INVALID_NAME_MARKER,
) -> DataFrame:
    """Count ``mentions`` per ``group`` and ``name``."""
    return aggregate_mentions(
        mentions(articles, *group, rule=rule, mark=mark), *group, "name"
    )


def counts_by_rule(
    articles: DataFrame, *group: str, rules: Sequence[NameRule]
) -> DataFrame:
    """Compute :func:`name_counts` for several rules at once, with a column named after each rule.

    Duplicate entries are aggregated first, so the rules parse each distinct entry only once.
    """
    entries = filter_with_names(articles).withColumn(
        "entry", explode(split_into_fragments(col("allnames")))
    )
    entry = col("entry")
    token = col("piece")
    label = col("label")
    tokens_by_rule = [
        struct(
            lit(rule.label).alias("label"),
            rule.pieces(entry, INVALID_NAME_MARKER).alias("cut"),
        )
        for rule in rules
    ]
    names = [
        when(
            (label == rule.label) & rule.accepts(token, INVALID_NAME_MARKER),
            rule.name_of(token),
        )
        for rule in rules
    ]
    totals = [
        F.sum(when(label == rule.label, col("mentions")).otherwise(0)).alias(rule.label)
        for rule in rules
    ]
    return (
        aggregate_mentions(entries, *group, entry)
        .select(*group, "mentions", inline(array(*tokens_by_rule)))
        .select(*group, "mentions", label, explode("cut").alias("piece"))
        .groupBy(*group, coalesce(*names).alias("name"))
        .agg(*totals)
        .filter(col("name").isNotNull())
    )


def filter_after_aggregation(counts: DataFrame, condition: Column) -> DataFrame:
    """Filter counts by an expensive predicate on their key, evaluated once per aggregated row.

    Blocks predicate pushdown: Spark would otherwise move a key-only filter ahead of the
    aggregation, where it runs once per mention.
    """
    return counts.filter(condition | (col("mentions") < 0))


def counts_by_day_key(articles: DataFrame) -> DataFrame:
    """Return ``(day, name, mentions)`` by string day key, including malformed and null keys."""
    return name_counts(with_day_key(articles), "day")


def counts_by_date(articles: DataFrame) -> DataFrame:
    """Return ``(day, name, mentions)`` by calendar date for articles with a valid timestamp."""
    return name_counts(with_calendar_day(articles), "day")
