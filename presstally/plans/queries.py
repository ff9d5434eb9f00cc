"""Daily ranking jobs that run against a data directory.

``output`` is the path for a job's report or table. It defaults to a new workspace directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, desc

from presstally.functions.names import NAME_RULES
from presstally.operators.mentions import counts_by_day_key
from presstally.operators.ranking import (
    as_entries,
    flatten_ranking,
    nest_ranking,
    rank_all,
)
from presstally.operators.sequences import number_rows
from presstally.plans import daily
from presstally.sources.day_tables import OverwriteMode, write_day_table
from presstally.sources.tables import read_articles, unpack_segment_files
from presstally.workspace import materialize, new_folder


def daily_top_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each day's ten most mentioned names in the segment files, keeping ties."""
    return _publish(daily.STANDARD_PLAN, spark, data_dir, output)


def daily_top_names_head(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the daily top ten with ties, truncating each name at its first comma."""
    return _publish(daily.HEAD_PLAN, spark, data_dir, output)


def daily_top_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the top ten name tokens per date as a sorted array and return the flattened rows."""
    plan = daily.TOKEN_PLAN
    nested = nest_ranking(
        plan.rank(plan.read(spark, unpack_segment_files(spark, data_dir))), ["day"]
    )
    return flatten_ranking(materialize(nested, output), ["day"])


def daily_top_names_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report a sorted list of at most ten names per day, using only lines with all fields."""
    return _publish(daily.STRICT_PLAN, spark, data_dir, output)


def _publish(
    plan: daily.DailyPlan, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    report_path = output or new_folder(spark, "report")
    return plan.publish(spark, unpack_segment_files(spark, data_dir), report_path)


def top_names_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archive's daily top ten under every name rule and both tie rules."""
    return daily.rank_by_rules(
        read_articles(spark, data_dir), list(NAME_RULES.values())
    )


def reshape_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the daily counts by day only, packing name and mentions into a struct."""
    return as_entries(counts_by_day_key(read_articles(spark, data_dir)), ["day"])


def rank_in_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every name's daily count and rank, to support lookups beyond the top ten."""
    ranked = rank_all(counts_by_day_key(read_articles(spark, data_dir)), ["day"])
    return write_day_table(
        ranked, output or new_folder(spark, "ranks"), OverwriteMode.FAILS
    )


def sort_by_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all daily counts with row numbers, sorted in descending order across output files."""
    counts = counts_by_day_key(read_articles(spark, data_dir))
    numbered = number_rows(
        counts, [desc("mentions"), asc_nulls_first("day"), "name"], "place"
    )
    return materialize(numbered, output)
