"""Date and time expressions. Timestamps are wall-clock values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    hour,
    lit,
    month,
    quarter,
    rpad,
    split_part,
    substring_index,
    timestamp_add,
    trunc,
    weekday,
    year,
)

from martwright.functions import ColumnOrName, as_column


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def as_date(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def month_start(moment: ColumnOrName) -> Column:
    return trunc(as_date(moment), "month")


def quarter_start(moment: ColumnOrName) -> Column:
    return trunc(as_date(moment), "quarter")


def hour_start(moment: ColumnOrName) -> Column:
    return timestamp_add("HOUR", hour(moment), as_date(moment).cast("timestamp_ntz"))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from `start` to `end`."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return seconds.cast("double") / 3600


def date_key(moment: ColumnOrName) -> Column:
    """Convert a date or timestamp to a `yyyyMMdd` integer key."""
    day = as_date(moment)
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def to_date_key(day: date) -> int:
    """Convert a Python date to a `yyyyMMdd` integer key, matching `date_key`."""
    return day.year * 10000 + day.month * 100 + day.day


def from_date_key(key: int) -> date:
    return date(key // 10000, key // 100 % 100, key % 100)


def is_weekend(moment: ColumnOrName) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(moment) >= 5


def fiscal_period(moment: ColumnOrName) -> Column:
    """Return a fiscal quarter label such as `FY2026-Q3`. The fiscal year is the calendar year."""
    return concat(
        lit("FY"),
        year(moment).cast("string"),
        lit("-Q"),
        quarter(moment).cast("string"),
    )


def timestamp_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.SSSSSS`.

    `date_format` uses the session time zone and would shift timestamps that fall in a
    daylight-saving gap, changing any key hashed from the formatted string.
    """
    text = as_column(moment).cast("string")
    fraction = split_part(text, lit("."), lit(2))
    return concat(substring_index(text, ".", 1), lit("."), rpad(fraction, 6, "0"))
