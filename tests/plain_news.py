"""Pure Python archive parser for brute-force checks of jobs that cannot be expressed in SQL."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache

import pyarrow.parquet as pq


@dataclass(frozen=True)
class ParsedArticle:
    row: dict
    day_key: str | None
    day: date | None
    names: list[str]
    themes: set[str]


@cache
def read_news(data_dir: str) -> list[ParsedArticle]:
    """Read and parse every row of the article archive."""
    return [
        _parse(row) for row in pq.read_table(f"{data_dir}/articles.parquet").to_pylist()
    ]


def _parse(row: dict) -> ParsedArticle:
    pubdate = row["pubdate"]
    raw_names = [entry.split(",")[0] for entry in (row["allnames"] or "").split(";")]
    names = [name for name in raw_names if name and "Category" not in name]
    themes = set((row["themes"] or "").split(";")) - {""}
    return ParsedArticle(
        row, pubdate and pubdate[:8], _date(pubdate or ""), names, themes
    )


def _date(pubdate: str) -> date | None:
    match = re.fullmatch("([0-9]{4})" + "([0-9]{2})" * 5, pubdate)
    try:
        return match and datetime(*map(int, match.groups())).date()
    except ValueError:
        return None
