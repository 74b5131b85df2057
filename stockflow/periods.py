"""Date arithmetic for deriving reporting periods from an as-of date."""

from __future__ import annotations

from datetime import date, timedelta

# Default as-of date for the standard reports, fixed so that reruns are reproducible.
REPORT_DATE = date(2025, 10, 28)


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def last_month_end(as_of: date) -> date:
    """Return the latest month-end date on or before ``as_of``."""
    return first_of_month(as_of + timedelta(days=1)) - timedelta(days=1)


def complete_months(as_of: date, num_months: int) -> tuple[date, date]:
    """Return the inclusive date range of the latest ``num_months`` complete months."""
    end = last_month_end(as_of)
    return first_of_month(end, 1 - num_months), end


def trailing_days(as_of: date, num_days: int) -> tuple[date, date]:
    """Return the inclusive date range of the ``num_days`` days ending on ``as_of``."""
    return as_of - timedelta(days=num_days - 1), as_of


def year_to_date(as_of: date, years_back: int = 0) -> tuple[date, date]:
    """Return the inclusive date range from January through the latest complete month, ``years_back`` years earlier."""
    end = first_of_month(last_month_end(as_of), 1 - 12 * years_back) - timedelta(days=1)
    return date(end.year, 1, 1), end


def same_day_each_month(as_of: date, num_months: int) -> list[date]:
    """Return ``num_months`` monthly dates ending with ``as_of``, clamped to the last day of shorter months."""
    month_ends = (
        first_of_month(as_of, offset) - timedelta(days=1)
        for offset in range(2 - num_months, 2)
    )
    return [end.replace(day=min(as_of.day, end.day)) for end in month_ends]
