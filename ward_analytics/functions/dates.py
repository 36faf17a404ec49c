"""Date arithmetic of the hospital reports as built-in column expressions.

All timestamps are ``timestamp_ntz`` (wall-clock time without zone).  The month
gap is computed from calendar fields, so its value does not depend on the
session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the month the fractional month gap divides by: 31 days in seconds.
SECONDS_PER_GAP_MONTH = 31 * 86400
MICROS_PER_DAY = 86400 * 1_000_000

DEFAULT_AS_OF = "2025-01-01 00:00:00"


def _as_datetime(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def ts_lit(value: str | datetime) -> Column:
    """A ``timestamp_ntz`` literal from text or a naive ``datetime``."""
    text = _as_datetime(value).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def as_of_plus_days(as_of: str | datetime, days: int) -> Column:
    """The as-of time plus whole days of 24 hours, time of day kept."""
    return ts_lit(_as_datetime(as_of) + timedelta(days=days))


def _seconds_into_month(ts: Column) -> Column:
    return ((F.dayofmonth(ts) - 1) * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.extract(F.lit("SECOND"), ts)).cast("double")


def _is_month_end(ts: Column) -> Column:
    return F.dayofmonth(ts) == F.dayofmonth(F.last_day(ts))


def month_gap(a: Column, b: Column) -> Column:
    """Signed months from ``b`` to ``a`` as a double.

    Whole months when both fall on the same day of month or both on a month's
    last day; otherwise the difference of the times into each month is added in
    units of 31 days.  Null when either side is null.
    """
    whole = (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))
    aligned = (F.dayofmonth(a) == F.dayofmonth(b)) | (_is_month_end(a) & _is_month_end(b))
    frac = F.when(aligned, F.lit(0.0)).otherwise(
        (_seconds_into_month(a) - _seconds_into_month(b)) / F.lit(float(SECONDS_PER_GAP_MONTH)))
    return whole.cast("double") + frac


def months_back_start(as_of: str | datetime, months: int) -> Column:
    """Midnight on the first day of the calendar month ``months`` before the as-of month.

    The fractional part of :func:`month_gap` lies strictly between -1 and 1, so
    ``month_gap(as_of, t) < months + 1`` implies ``t`` is on or after this
    time: a literal lower bound that the Parquet reader can use to skip row
    groups before the exact gap is evaluated.
    """
    a = _as_datetime(as_of)
    index = a.year * 12 + (a.month - 1) - months
    return ts_lit(datetime(index // 12, index % 12 + 1, 1))


def truncate_number(x: Column) -> Column:
    """Drop the fraction toward zero, as a long."""
    return x.cast("long")


def age_years(dob: Column, as_of: str | datetime) -> Column:
    """Completed years from ``dob`` to the as-of time; null for a null birth date."""
    return truncate_number(month_gap(ts_lit(as_of), dob) / 12)


def calendar_day_gap(a: Column, b: Column) -> Column:
    """Days from ``b`` to ``a`` after dropping the time of day."""
    return F.datediff(a.cast("date"), b.cast("date"))


def elapsed_micros(a: Column, b: Column) -> Column:
    """Microseconds from ``b`` to ``a``, times of day included."""
    return F.timestamp_diff("MICROSECOND", b, a)


def elapsed_days(a: Column, b: Column) -> Column:
    """Days from ``b`` to ``a`` as a double, times of day included."""
    return elapsed_micros(a, b) / float(MICROS_PER_DAY)


def year_text(ts: Column) -> Column:
    """Four-digit year as text (built from the year field, so no time zone is involved)."""
    return F.lpad(F.year(ts).cast("string"), 4, "0")


def year_range(year: int) -> tuple[Column, Column]:
    """Half-open ``[year-01-01, year+1-01-01)`` bounds; a range filter reaches the scan."""
    return ts_lit(f"{year:04d}-01-01 00:00:00"), ts_lit(f"{year + 1:04d}-01-01 00:00:00")

_EPOCH_NTZ = "1970-01-01 00:00:00"


def event_time(ts: Column) -> Column:
    """A ``timestamp`` with the same epoch microseconds as a ``timestamp_ntz`` value.

    Streaming watermarks and event-time windows need ``timestamp``; keeping the
    microseconds (rather than casting through the session time zone) makes a
    one-day window a wall-clock calendar day whatever the session zone is.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ts_lit(_EPOCH_NTZ), ts))


def from_event_time(ts: Column) -> Column:
    """Inverse of :func:`event_time`: back to ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), ts_lit(_EPOCH_NTZ))
