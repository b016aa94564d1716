"""Date parsing and formatting helpers."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from plumbline.functions.literals import array_literal, literal
from plumbline.functions.text import full_match

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_YEAR = "(?!0000)[0-9]{4}"


def us_date(text: str) -> str:
    """Parse ``text`` as an M/d/yyyy date, returning null unless the entire string matches."""
    return f"IF({full_match(text, '[0-9]{1,2}/[0-9]{1,2}/' + _YEAR)}, try_to_date({text}, 'M/d/yyyy'), NULL)"


def iso_date(text: str) -> str:
    """Parse ``text`` as a yyyy-MM-dd date, returning null unless the entire string matches."""
    return f"IF({full_match(text, _YEAR + '-[0-9]{2}-[0-9]{2}')}, try_cast({text} AS DATE), NULL)"


def month_number(month_name: str) -> str:
    """Map a full English month name to 1-12, ignoring case and surrounding spaces. Other values map to null."""
    month_names = array_literal(month.lower() for month in MONTH_NAMES)
    return f"int(nullif(array_position({month_names}, lower(trim({month_name}))), 0))"


def year_month(date_expr: str) -> str:
    """Format a date as yyyy-MM, e.g. ``2023-07``."""
    return f"date_format({date_expr}, 'yyyy-MM')"


def is_between(date_expr: str, start_date: date, end_date: date) -> str:
    """Check whether ``date_expr`` is between ``start_date`` and ``end_date``, inclusive."""
    return (
        f"({date_expr} >= {literal(start_date)} AND {date_expr} <= {literal(end_date)})"
    )


def month_starts(start_date: date, end_date: date) -> str:
    """Build an array of the first day of each month, from the month of ``start_date`` through that of ``end_date``."""
    return f"sequence({literal(start_date.replace(day=1))}, {literal(end_date)}, INTERVAL 1 MONTH)"


def previous_full_years(today: date, years: int) -> tuple[date, date]:
    """Return the start and end dates of the last ``years`` full calendar years before ``today``."""
    return date(today.year - years, 1, 1), date(today.year - 1, 12, 31)


def start_of_day_utc(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, timezone.utc)
