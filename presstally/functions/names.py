"""Parse names from a delimited list of the form ``Name,offset;Name,offset``.

An *entry* is one item of the list. Its trailing number is a character offset into the article
text, not a weight. Names may themselves contain commas. The four name rules differ in how they
handle embedded commas, empty entries and digit-only names.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    flatten,
    lit,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

# Substring that identifies page labels the feed has misclassified as names.
INVALID_NAME_MARKER = "Category"


def split_keep_trailing(text: Column, separator: str = ";") -> Column:
    """Split ``text``, keeping all empty elements, including trailing ones."""
    return split(text, separator, -1)


def split_drop_trailing(text: Column, separator: str = ";") -> Column:
    """Split ``text``, dropping trailing empty elements. An empty string yields ``[""]``."""
    trimmed = rtrim(text, lit(separator))
    only_separators = (trimmed == "") & (text != "")
    return when(only_separators, array()).otherwise(split(trimmed, separator, -1))


def strip_offsets(text: Column) -> Column:
    """Remove every ``,<digits>`` sequence, even inside a name."""
    return regexp_replace(text, ",[0-9]+", "")


def split_into_fragments(raw_names: Column) -> Column:
    """Split a name list into single-entry lists that yield the same mentions under every rule.

    The last fragment keeps any trailing semicolons. Offsets are set to 0 so that mentions of the
    same name produce identical fragments.
    """
    return split(
        regexp_replace(raw_names, r",[0-9]+(?![^;])", ",0"), r";(?=;*+[^;])", -1
    )


def entry_head(entry: Column) -> Column:
    """Return the text before the first comma, or the whole entry if it has no comma."""
    return substring_index(entry, ",", 1)


def entry_offset(entry: Column) -> Column:
    """Parse the offset after the entry's last comma; null unless it is one to nine digits."""
    return when(
        entry.rlike(r",[0-9]{1,9}\z"), substring_index(entry, ",", -1).cast("long")
    )


def entry_parts(entries: Column) -> Column:
    """Split each entry on commas, returning an array of token arrays."""
    return transform(entries, lambda entry: split_drop_trailing(entry, ","))


def is_number(token: Column) -> Column:
    """Return whether the token consists solely of one or more ASCII digits."""
    return token.rlike(r"\A[0-9]+\z")


def is_unmarked(text: Column, mark: str | None = INVALID_NAME_MARKER) -> Column:
    """Return true if ``text`` does not contain ``mark``, or if ``mark`` is None or empty."""
    return ~text.contains(mark) if mark else lit(True)


def unmarked_entries(
    raw_names: Column, mark: str | None = INVALID_NAME_MARKER
) -> Column:
    """Return the entries of a name list that do not contain ``mark``."""
    return F.filter(
        split_drop_trailing(raw_names), lambda entry: is_unmarked(entry, mark)
    )


def is_valid_name(text: Column, mark: str | None = INVALID_NAME_MARKER) -> Column:
    """Return whether ``text`` is non-empty and does not contain the invalid-name marker."""
    return (text != "") & is_unmarked(text, mark)


def extract_names(raw_names: Column) -> Column:
    """Extract names from a delimited list using the ``clean`` rule, keeping duplicates."""
    names = transform(split_keep_trailing(raw_names), entry_head)
    return F.filter(names, lambda name: is_valid_name(name))


def name_set(raw_names: Column) -> Column:
    """Return the distinct names from :func:`extract_names`, in ascending order."""
    return sort_array(array_distinct(extract_names(raw_names)))


@dataclass(frozen=True)
class NameRule:
    """A rule for parsing a delimited name list into mentions.

    ``pieces`` splits the list, ``accepts`` checks whether an element is a mention, and ``name_of``
    extracts its name. The first two also take the invalid-name marker. The steps are separate
    so that the last two can run after the explode and benefit from code generation.
    """

    label: str
    pieces: Callable[[Column, str | None], Column]
    accepts: Callable[[Column, str | None], Column]
    name_of: Callable[[Column], Column]


# Parses "Paris, Texas,45" as "Paris, Texas". Every empty entry counts as an empty name.
STRIP = NameRule(
    "strip",
    pieces=lambda raw_names, mark: split_keep_trailing(strip_offsets(raw_names)),
    accepts=is_unmarked,
    name_of=lambda entry: entry,
)

# Parses "Paris, Texas,45" as "Paris". Empty entries are counted, except trailing ones.
HEAD = NameRule(
    "head",
    pieces=lambda raw_names, mark: split_drop_trailing(raw_names),
    accepts=is_unmarked,
    name_of=entry_head,
)

# Parses "Paris, Texas,45" as "Paris" and " Texas". Digit-only tokens are dropped.
TOKENS = NameRule(
    "tokens",
    pieces=lambda raw_names, mark: flatten(
        entry_parts(unmarked_entries(raw_names, mark))
    ),
    accepts=lambda token, mark: ~is_number(token),
    name_of=lambda token: token,
)

# Parses "Paris, Texas,45" as "Paris". Checks only that part for the marker and drops empty names.
CLEAN = NameRule(
    "clean",
    pieces=lambda raw_names, mark: split_keep_trailing(raw_names),
    accepts=lambda entry, mark: is_valid_name(entry_head(entry), mark),
    name_of=entry_head,
)

NAME_RULES = {rule.label: rule for rule in (STRIP, HEAD, TOKENS, CLEAN)}
