"""Feed quality metrics: field completeness, the cleaning funnel and outage detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    floor,
    get,
    inline_outer,
    lag,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from presstally.functions.dates import QUARTER_HOUR, slot_number, slot_start
from presstally.functions.names import (
    entry_head,
    is_valid_name,
    is_unmarked,
    split_keep_trailing,
)
from presstally.operators.mentions import with_calendar_day, with_day_key
from presstally.sources.schema import ARTICLE_FIELDS

# Nearly a year of 15-minute slots. All four-digit years fit in fewer than 11,000 blocks.
_SLOTS_PER_BLOCK = 2**15


def profile_fields(articles: DataFrame) -> DataFrame:
    """Compute null, empty and populated row counts and byte sizes for each article field."""
    sizes = articles.select(
        *(octet_length(col(name).cast("string")).alias(name) for name in ARTICLE_FIELDS)
    )

    def build_profile(position: int, name: str) -> Column:
        size = col(name)
        filled_count = count_if(size > 0)
        return struct(
            lit(name).alias("field_name"),
            lit(position).cast("long").alias("field_no"),
            (count("*") - count(size)).alias("null_rows"),
            (count(size) - filled_count).alias("empty_rows"),
            filled_count.alias("filled_rows"),
            zeroifnull(F.sum(size)).alias("total_bytes"),
            zeroifnull(F.max(size)).cast("long").alias("max_bytes"),
        )

    profiles = array(*(build_profile(*field) for field in enumerate(ARTICLE_FIELDS)))
    return sizes.agg(profiles.alias("profiles")).select(inline_outer("profiles"))


def compute_cleaning_funnel(articles: DataFrame) -> DataFrame:
    """Compute daily counts at each cleaning stage: articles, list entries and valid mentions."""
    name, index = col("name"), col("index")
    entries = posexplode_outer(split_keep_trailing(col("allnames"))).alias(
        "index", "entry"
    )
    # Count each article once: by its first entry, or by the null row emitted if it has no list.
    entry_counts = (
        with_day_key(articles)
        .select("day", entries)
        .groupBy("day", entry_head(col("entry")).alias("name"))
        .agg(count("*").alias("rows"), count_if(index == 0).alias("lists"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return entry_counts.groupBy("day").agg(
        (F.sum("lists") + count_rows_where(name.isNull())).alias("article_rows"),
        F.sum("lists").alias("rows_with_names"),
        count_rows_where(name.isNotNull()).alias("entries"),
        count_rows_where(name == "").alias("empty_names"),
        count_rows_where(~is_unmarked(name)).alias("category_names"),
        count_rows_where(is_valid_name(name)).alias("mentions"),
        count_if(is_valid_name(name)).alias("distinct_names"),
    )


def find_gaps(articles: DataFrame, slot_length: timedelta = QUARTER_HOUR) -> DataFrame:
    """Find each run of empty time slots between two slots that contain articles.

    Gaps are detected within blocks of slots in parallel, then across block boundaries.
    """
    slot = col("slot")
    covered_slots = col("covered")
    blocks = (
        with_calendar_day(articles)
        .select(slot_number(col("published_at"), slot_length).alias("slot"))
        .groupBy(floor(slot / _SLOTS_PER_BLOCK).alias("block"))
        .agg(sort_array(collect_set(slot)).alias("covered"))
    )
    intra_block_pairs = blocks.select(
        covered_slots, posexplode_outer(covered_slots).alias("index", "slot")
    ).select(get(covered_slots, col("index") - 1).alias("previous"), slot)
    bounds = blocks.select(
        array_min(covered_slots).alias("slot"), array_max(covered_slots).alias("last")
    )
    cross_block_pairs = bounds.select(
        lag("last").over(Window.orderBy(slot)).alias("previous"), slot
    )
    first_empty_slot = col("previous") + 1
    return (
        intra_block_pairs.union(cross_block_pairs)
        .filter(slot > first_empty_slot)
        .select(
            slot_start(first_empty_slot, slot_length).alias("gap_start"),
            slot_start(slot, slot_length).alias("gap_end"),
            (slot - first_empty_slot).alias("slots"),
        )
    )
