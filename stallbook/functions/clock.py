"""Wall-clock date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, month, to_date, trunc, year


def timestamp_ntz_literal(value: date) -> Column:
    """Return a TIMESTAMP_NTZ literal. A plain date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(timestamp), "month")


def year_month(timestamp: Column | str) -> Column:
    """Return the year and month as a yyyyMM integer, such as 202311."""
    return year(timestamp) * 100 + month(timestamp)


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))
