"""Date and timestamp expressions for ``yyyyMMddHHmmss`` strings.

All timestamps are UTC and stored as ``timestamp_ntz``. No time-zone-aware timestamps are used, so
results do not depend on the session time zone. Malformed input parses to null regardless of ANSI
mode.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    floor,
    lit,
    struct,
    substring,
    trunc,
    try_make_timestamp_ntz,
    when,
)

TIME_FORMAT = "yyyyMMddHHmmss"
QUARTER_HOUR = timedelta(minutes=15)

# Each daily report is published at 02:00 the next day.
DAY_CLOSE_DELAY = timedelta(hours=26)

_EPOCH = datetime(1970, 1, 1)


def day_key(pubdate: Column) -> Column:
    """Return the first eight characters without validation, which is cheap and drops no rows."""
    return substring(pubdate, 1, 8)


def published_at(pubdate: Column) -> Column:
    """Parse a string of exactly 14 digits as a timestamp, returning null if it is invalid."""
    spans = [(1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2)]
    parts = [substring(pubdate, start, width).try_cast("int") for start, width in spans]
    # The regex also rejects year 0 and second 60, which Spark would accept.
    is_well_formed = pubdate.rlike(r"\A(?!0000)[0-9]{12}[0-5][0-9]\z")
    return when(is_well_formed, try_make_timestamp_ntz(*parts))


def published_on(pubdate: Column) -> Column:
    """Return the date part of :func:`published_at`."""
    return published_at(pubdate).cast("date")


def iso_day(timestamp: Column) -> Column:
    """Format a timestamp as a ``yyyy-MM-dd`` string."""
    return timestamp.cast("date").cast("string")


def enclosing_periods(day: Column, grains: Sequence[str]) -> Column:
    """Return an array of ``(grain, period_start)`` structs for the periods containing ``day``.

    Supported grains are ``day``, ``week`` (starting Monday), ``month``, ``quarter``, ``year``
    and ``all``, whose start is null.
    """
    starts = {
        grain: trunc(day, grain) for grain in ("week", "month", "quarter", "year")
    }
    starts |= {"day": day, "all": lit(None).cast("date")}
    return array(
        *(
            struct(lit(grain).alias("grain"), starts[grain].alias("period_start"))
            for grain in grains
        )
    )


def late_arrival_cutoff(day: Column) -> Column:
    """Return the timestamp at or after which an article dated ``day`` counts as late."""
    return day.cast("timestamp_ntz") + lit(DAY_CLOSE_DELAY)


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a column; plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, rounded down."""
    return floor((end - start).cast("decimal(20,6)")).cast("long")


def slot_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing ``timestamp``, from the Unix epoch."""
    return floor(
        seconds_between(time_literal(_EPOCH), timestamp) / duration.total_seconds()
    )


def slot_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp for a window index from :func:`slot_number`."""
    return time_literal(_EPOCH) + lit(duration) * index
