"""Calendar helpers for dates and TIMESTAMP_NTZ values. All are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from custometry.functions.numeric import as_column


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the calendar date."""
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the week."""
    return F.trunc(truncate_to_day(timestamp), "week")


def validate_mondays(*days: date) -> None:
    """Raise ValueError unless every date is a Monday. Any other date would silently match no week."""
    for day in days:
        if day.weekday():
            raise ValueError(f"Weeks start on Monday, and {day} is a {day:%A}.")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Return the start of the hour, for rows with a non-null timestamp.

    `date_trunc` would convert through the session time zone and shift an hour that falls in a DST gap.
    """
    return F.window(timestamp_col, "1 hour")["start"]


def in_period(day: Column | str, start: date, end: date) -> Column:
    """Check whether `day` is in the half-open interval [`start`, `end`)."""
    return (as_column(day) >= start) & (as_column(day) < end)


def is_valid_on(day: date) -> Column:
    """Check whether a row's validity period covers `day`. `valid_to` is exclusive, and null if open-ended."""
    return (F.col("valid_from") <= day) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > day)
    )
