"""Parsers for a record's delimited tone, theme, location and language fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    get,
    regexp_extract,
    split,
    transform,
    when,
)

from presstally.functions.names import entry_head, split_keep_trailing


def tone(v2tone: Column) -> Column:
    """Parse the overall tone from the field's first value; null unless it is a plain decimal."""
    raw_tone = entry_head(v2tone)
    return when(raw_tone.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), raw_tone.cast("double"))


def distinct_themes(themes: Column) -> Column:
    """Return the distinct non-empty themes in a ``THEME;THEME;`` list."""
    return array_remove(array_distinct(split_keep_trailing(themes)), "")


def place_name(entry: Column) -> Column:
    """Extract the name from a ``type#name#country#...`` entry; null if that field is missing."""
    return get(split(entry, "#", 3), 1)


def distinct_countries(locations: Column) -> Column:
    """Return the distinct country codes in a list of ``type#name#country#...`` entries."""
    entries = split_keep_trailing(locations)
    codes = transform(entries, lambda entry: get(split(entry, "#", 4), 2))
    return array_distinct(F.filter(codes, lambda code: code != ""))


def source_language(translationinfo: Column) -> Column:
    """Extract the language code from ``srclc:code;...``.

    Returns ``untranslated`` if the field is null or empty, and ``unknown`` if it has no code.
    """
    code = regexp_extract(translationinfo, r"\Asrclc:([^;]*)", 1)
    return (
        when(translationinfo.isNull() | (translationinfo == ""), "untranslated")
        .when(code == "", "unknown")
        .otherwise(code)
    )
