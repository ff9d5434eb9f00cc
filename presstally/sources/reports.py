"""Format daily rankings as text reports. A null day is written as ``null``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, format_string, transform

from presstally.operators.ranking import nest_ranking

# Format strings for report lines.
ROW_LAYOUT = "[%s,%s,%d,%d]"
KEYED_ROW_LAYOUT = "[[%s,%s],%d,%d]"
LIST_LAYOUT = "(%s,List(%s))"
LIST_ITEM_LAYOUT = "(%s,%d)"


def row_lines(ranking: DataFrame, layout: str = ROW_LAYOUT) -> DataFrame:
    """Format one ``line`` per ranked name: ``[day,name,mentions,rank]``."""
    return ranking.select(
        format_string(layout, "day", "name", "mentions", "rnk").alias("line")
    )


def keyed_row_lines(ranking: DataFrame) -> DataFrame:
    """Format one ``line`` per ranked name: ``[[day,name],mentions,rank]``."""
    return row_lines(ranking, KEYED_ROW_LAYOUT)


def list_lines(ranking: DataFrame) -> DataFrame:
    """Format one ``line`` per day of an exact top-k: ``(day,List((name,mentions), ...))``."""
    items = transform(
        "top",
        lambda entry: format_string(LIST_ITEM_LAYOUT, entry["name"], entry["mentions"]),
    )
    line = format_string(LIST_LAYOUT, "day", array_join(items, ", "))
    return nest_ranking(ranking, ["day"]).select(line.alias("line"))


REPORT_STYLES = {"rows": row_lines, "keyed-rows": keyed_row_lines, "lists": list_lines}


def write_report(ranking: DataFrame, output_dir: str, style: str) -> None:
    """Write a ranking as text files to a new directory, in one of the :data:`REPORT_STYLES`."""
    REPORT_STYLES[style](ranking).write.text(output_dir)
