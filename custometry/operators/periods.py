"""Time-range filters that allow partition pruning and predicate pushdown."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.functions.dates import truncate_to_day, timestamp_ntz_literal

TimeRange = tuple[date | datetime | None, date | datetime | None]


def _in_any_range(
    value: Column, data_type: str, time_ranges: Iterable[TimeRange]
) -> Column:
    predicate = F.lit(False)
    for start, end in time_ranges:
        in_range = value.isNotNull()
        if start:
            in_range &= value >= timestamp_ntz_literal(start).cast(data_type)
        if end:
            in_range &= value <= (
                timestamp_ntz_literal(end) - F.expr("interval 1 microsecond")
            ).cast(data_type)
        predicate |= in_range
    return predicate


def _find_date_column(df: DataFrame, timestamp_col: str) -> str | None:
    date_col = f"{timestamp_col.removesuffix('_ts')}_date"
    return date_col if (date_col, "date") in df.dtypes else None


def filter_by_time_ranges(
    df: DataFrame, timestamp_col: str, *time_ranges: TimeRange
) -> DataFrame:
    """Return rows whose `timestamp_col` falls in any half-open range [start, end). None means unbounded.

    Spark cannot skip Parquet row groups on a `timestamp_ntz` column. If the table also stores the date
    of `<name>_ts` as `<name>_date`, ideally as its partition column, that column is filtered too.
    """
    if date_col := _find_date_column(df, timestamp_col):
        df = df.filter(_in_any_range(F.col(date_col), "date", time_ranges))
    return df.filter(_in_any_range(F.col(timestamp_col), "timestamp_ntz", time_ranges))


def filter_by_dates(
    df: DataFrame, timestamp_col: str, dates: Iterable[date]
) -> DataFrame:
    """Return rows whose `timestamp_col` falls on one of any number of dates. Prunes like `filter_by_time_ranges`."""
    dates = list(dates)
    if date_col := _find_date_column(df, timestamp_col):
        df = df.filter(F.col(date_col).isin(dates))
    return df.filter(truncate_to_day(timestamp_col).isin(dates))


def get_ranges_excluding_weeks(
    week_starts: Iterable[date], until: date
) -> list[TimeRange]:
    """Return the time ranges before `until`, excluding the weeks that start on the given Mondays."""
    starts = {week_start for week_start in week_starts if week_start < until}
    ends = {week_start + timedelta(days=7) for week_start in starts}
    return list(zip([None, *sorted(ends - starts)], [*sorted(starts - ends), until]))
