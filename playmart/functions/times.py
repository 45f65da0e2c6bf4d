"""Column expressions for `timestamp_ntz` values that are independent of the session time zone.

Spark's `date_trunc`, `timestamp_diff` and `timestamp_millis` convert through the session time zone
and give incorrect results around DST transitions, so they are avoided here.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    hour,
    lit,
    month,
    timestamp_add,
    weekofyear,
    year,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Calendar dates. None represents rows with a null timestamp.
Days = Collection[date | None]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(value: date) -> Column:
    """Create a `timestamp_ntz` literal from a naive datetime or a date (at midnight)."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create an interval literal from a duration."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def from_epoch_ms(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC `timestamp_ntz`."""
    return timestamp_add("MILLISECOND", millis, timestamp_literal(date(1970, 1, 1)))


def to_date(time: Column | str) -> Column:
    return _to_column(time).cast("date")


def is_on_dates(col_name: str, days: Days) -> Column:
    """Return true where the column's date is in `days`.

    Consecutive dates are merged into range predicates so scans can skip files and row groups.
    """
    sorted_days, predicates = sorted(filter(None, days)), [
        f"(`{col_name}` IS NULL AND {None in days})"
    ]
    for _, group in groupby(
        enumerate(sorted_days), lambda entry: entry[1].toordinal() - entry[0]
    ):
        dates = [day for _, day in group]
        predicates.append(
            f"`{col_name}` BETWEEN '{dates[0]}' AND '{dates[-1]} 23:59:59.999999'"
        )
    while len(predicates) > 1:
        predicates = [
            f"({' OR '.join(predicates[i : i + 2])})"
            for i in range(0, len(predicates), 2)
        ]
    return expr(predicates[0])


def days_of(rows: DataFrame, time: Column | str) -> set[date | None]:
    """Collect the distinct dates in `rows`. The result size is bounded by the date range."""
    return {day for (day,) in rows.select(to_date(time)).distinct().collect()}


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add("HOUR", hour(time), to_date(time).cast("timestamp_ntz"))


def week_start(time: Column | str) -> Column:
    """Return the Monday of the week containing `time`."""
    day = to_date(time)
    return date_sub(day, F.weekday(day))


def weekday(time: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(time) - 1


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds as an exact decimal, including fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing `time`."""
    seconds = (_to_column(time) - timestamp_literal(date.min)).cast("bigint")
    return floor(seconds / int(width.total_seconds()))


def calendar_fields(time: Column | str) -> dict[str, Column]:
    """Return the time dimension columns. `week` is the ISO week, but `year` is the calendar year."""
    return {
        "hour": hour(time),
        "day": dayofmonth(time),
        "week": weekofyear(time),
        "month": month(time),
        "year": year(time),
        "weekday": weekday(time),
    }
