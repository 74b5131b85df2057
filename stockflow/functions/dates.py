"""Date parsing, truncation and range filters. Timestamps are bucketed in UTC regardless of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    regexp_replace,
    timestamp_seconds,
    trim,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
    year,
)

from stockflow.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
_EPOCH = date(1970, 1, 1)

# Supported date formats. A plain Spark cast would also accept "2025" and "2025-10-28 junk".
_YEAR = "(?!0000)[0-9]{4}"
_PART = "[0-9]{1,2}"
_DATE_TIME = _YEAR + r"-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_ISO_DATE_OR_MONTH = rf"\A{_YEAR}-{_PART}(-{_PART})?\z"
_YEAR_FIRST = rf"\A({_YEAR})/({_PART})/({_PART})\z"
_MONTH_FIRST = rf"\A({_PART})/({_PART})/({_YEAR})\z"
_COMPACT = rf"\A({_YEAR})([0-9]{{2}})([0-9]{{2}})\z"
_LOCAL_TIME = rf"\A{_DATE_TIME}\z"
_ZONED_TIME = rf"\A{_DATE_TIME}(Z|[+-][0-9]{{2}}:[0-9]{{2}})\z"


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_of(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return month_of(utc_day(timestamp))


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def within_days(
    day: ColumnOrName, since: date | None = None, through: date | None = None
) -> Column:
    """Check that a date is non-null and within an inclusive range. Both bounds are optional."""
    day = as_column(day)
    condition = day.isNotNull()
    if since is not None:
        condition &= day >= since
    if through is not None:
        condition &= day <= through
    return condition


def within_utc_days(
    timestamp: ColumnOrName, since: date | None = None, through: date | None = None
) -> Column:
    """Like ``within_days``, for a timestamp's UTC date. Compares the raw value to allow Parquet predicate pushdown."""
    timestamp = as_column(timestamp)
    condition = timestamp.isNotNull()
    if since is not None:
        condition &= timestamp >= timestamp_seconds(
            lit((since - _EPOCH).days * SECONDS_PER_DAY)
        )
    if through is not None:
        condition &= timestamp < timestamp_seconds(
            lit(((through - _EPOCH).days + 1) * SECONDS_PER_DAY)
        )
    return condition


def parse_day(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a string as a date. Invalid input returns null instead of raising, and rows are parsed independently.

    Surrounding spaces are ignored. Supported formats are ``2025-10``, ``2025-1-5``, ``2025/10/28``, ``10/28/2025``,
    ``20251028`` and ISO timestamps. Timestamps with an offset are converted to UTC first. ``formats`` lists
    fallback Spark datetime patterns, tried in order.
    """
    text = trim(text)
    iso_date = (
        when(text.rlike(_ISO_DATE_OR_MONTH), text)
        .when(text.rlike(_YEAR_FIRST), regexp_replace(text, _YEAR_FIRST, "$1-$2-$3"))
        .when(text.rlike(_COMPACT), regexp_replace(text, _COMPACT, "$1-$2-$3"))
        .when(text.rlike(_MONTH_FIRST), regexp_replace(text, _MONTH_FIRST, "$3-$1-$2"))
    )
    iso_timestamp = when(text.rlike(_ZONED_TIME), text).when(
        text.rlike(_LOCAL_TIME), concat(text, lit("Z"))
    )
    return coalesce(
        iso_date.try_cast("date"),
        utc_day(iso_timestamp.try_cast("timestamp_ltz")),
        *(_parse_with_pattern(text, pattern) for pattern in formats),
    )


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    timestamp = try_to_timestamp(text, lit(pattern))
    has_timezone = re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern))
    return utc_day(timestamp) if has_timezone else timestamp.cast("date")


def parse_month(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a date string and return the first day of its month, or null if invalid. See ``parse_day``."""
    return month_of(parse_day(text, formats))
