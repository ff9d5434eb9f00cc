"""Rank the most mentioned names in the news for each day.

Every plan runs the same steps: read, derive the day, extract names, count, take the top k and
write a report. This takes one scan of two fields and two shuffles, the first of partial counts
and the second of per-task top-k rows. A :class:`DailyPlan` holds the options for these steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from presstally.functions.dates import iso_day
from presstally.functions.names import (
    CLEAN,
    INVALID_NAME_MARKER,
    HEAD,
    STRIP,
    TOKENS,
    NameRule,
)
from presstally.operators.mentions import (
    counts_by_rule,
    name_counts,
    with_calendar_day,
    with_day_key,
)
from presstally.operators.ranking import TOP_TEN, top_exact, top_with_ties
from presstally.sources.reports import REPORT_STYLES, write_report
from presstally.sources.segments import read_lines, read_segments, parse_strict_records
from presstally.workspace import materialize

PARSE_MODES = ("lenient", "timed", "strict")


@dataclass(frozen=True)
class DailyPlan:
    """Configuration for a daily ranking.

    Attributes:
        reading: the parse mode. ``lenient`` accepts any number of fields and keys records by the
            first eight characters of their date. ``timed`` parses the date, keys by ``yyyy-MM-dd``
            and drops records without a valid date. ``strict`` keys like ``lenient`` but accepts
            only lines with the full number of fields.
        rule: how names are extracted from the delimited list.
        keep_ties: whether to keep all names tied at the cutoff instead of breaking ties by name.
        style: the layout of the report.
        k: the number of top names per day.
        mark: text that marks an invalid name, or ``None`` to exclude nothing.
        quoting: whether double quotes enclose fields. Strict mode never honours them.
    """

    reading: str = "lenient"
    rule: NameRule = STRIP
    keep_ties: bool = True
    style: str = "rows"
    k: int = TOP_TEN
    mark: str | None = INVALID_NAME_MARKER
    quoting: bool = True

    def __post_init__(self) -> None:
        if self.reading not in PARSE_MODES:
            raise ValueError(f"unknown reading {self.reading!r}")
        if self.style not in REPORT_STYLES:
            raise ValueError(f"unknown report style {self.style!r}")
        if self.k < 1:
            raise ValueError(f"the list length must be at least 1, not {self.k}")
        if self.style == "lists" and self.keep_ties:
            raise ValueError("a list must be cut at k names, since ties have no bound")

    def read(self, spark: SparkSession, pattern: str) -> DataFrame:
        """Read the segment files matching ``pattern`` and add a ``day`` column."""
        if self.reading == "strict":
            return with_day_key(parse_strict_records(read_lines(spark, pattern)))
        if self.reading == "lenient":
            return with_day_key(read_segments(spark, pattern, quoting=self.quoting))
        records = read_segments(spark, pattern, parse_time=True, quoting=self.quoting)
        return records.dropna(subset="pubdate").withColumn(
            "day", iso_day(col("pubdate"))
        )

    def with_day(self, articles: DataFrame) -> DataFrame:
        """Add ``day`` to stored articles, parsing and filtering dates as :meth:`read` does."""
        if self.reading != "timed":
            return with_day_key(articles)
        return with_calendar_day(articles).withColumn(
            "day", iso_day(col("published_at"))
        )

    def rank(self, records: DataFrame) -> DataFrame:
        """Compute ``(day, name, mentions, rnk)`` from any table with ``day`` and ``allnames``."""
        counts = name_counts(records, "day", rule=self.rule, mark=self.mark)
        select_top_k = top_with_ties if self.keep_ties else top_exact
        return select_top_k(counts, ["day"], self.k)

    def publish(self, spark: SparkSession, pattern: str, output_dir: str) -> DataFrame:
        """Rank the matching files, write the report to a new directory and return the ranking."""
        ranking = materialize(self.rank(self.read(spark, pattern)))
        write_report(ranking, output_dir, self.style)
        return ranking


STANDARD_PLAN = DailyPlan()
HEAD_PLAN = DailyPlan(rule=HEAD, style="keyed-rows")
TOKEN_PLAN = DailyPlan(reading="timed", rule=TOKENS, keep_ties=False, style="lists")
STRICT_PLAN = DailyPlan(reading="strict", rule=CLEAN, keep_ties=False, style="lists")

PLANS = {
    "standard": STANDARD_PLAN,
    "head": HEAD_PLAN,
    "tokens": TOKEN_PLAN,
    "strict": STRICT_PLAN,
}


def rank_by_rules(
    articles: DataFrame, rules: Sequence[NameRule], k: int = TOP_TEN
) -> DataFrame:
    """Compute each day's top ``k`` names under several name rules in a single scan.

    Ties at the cutoff are kept; ``in_exact_ten`` flags the rows that an exact top ``k`` includes.
    """
    group = ["name_rule", "day"]
    wide_counts = counts_by_rule(with_day_key(articles), "day", rules=rules)
    counts = wide_counts.unpivot(["day", "name"], None, "name_rule", "mentions")
    ranking = top_with_ties(counts.filter(col("mentions") > 0), group, k)
    position = row_number().over(
        Window.partitionBy(*group).orderBy(desc("mentions"), "name")
    )
    return ranking.select(
        *group, "name", "mentions", "rnk", (position <= k).alias("in_exact_ten")
    )
