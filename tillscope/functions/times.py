"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

import re
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.model import TIME

SECONDS_PER_DAY = 86_400

TimeLike = datetime | date | str | None

_DAY_FIRST = re.compile(r"^(\d{1,2})\.(\d{1,2})\.(\d{4})")
_ONE_DIGIT_HOUR = re.compile(r" (\d):")


def to_datetime(value: TimeLike) -> datetime | None:
    """Convert to a naive datetime. Strings may be day or year first; dates map to midnight."""
    if isinstance(value, str):
        text = _DAY_FIRST.sub(lambda m: f"{m[3]}-{m[2]:0>2}-{m[1]:0>2}", value.strip())
        value = datetime.fromisoformat(_ONE_DIGIT_HOUR.sub(r" 0\1:", text))
    if isinstance(value, datetime) and value.tzinfo is not None:
        raise ValueError(f"purchase times have no zone, but {value} has one")
    if value is None or isinstance(value, datetime):
        return value
    return datetime.combine(value, time.min)


def timestamp_lit(value: TimeLike) -> Column:
    """Create a timestamp literal from a time parameter."""
    timestamp = to_datetime(value)
    return F.lit(timestamp and timestamp.isoformat(sep=" ")).cast(TIME)


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return F.make_dt_interval(days=F.lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the complete 24-hour days from ``start`` to ``end``, truncated toward zero."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def epoch_day(ts: Column) -> Column:
    """Return the number of calendar days since the Unix epoch."""
    return F.unix_date(ts.cast("date"))


def epoch_quarter_hour(ts: Column) -> Column:
    """Return the 15-minute bucket since the Unix epoch. Three years span about 100,000 buckets."""
    return epoch_day(ts) * 96 + F.hour(ts) * 4 + (F.minute(ts) / 15).cast("int")


def month_start(ts: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(ts.cast("date"), "month")


def week_start(ts: Column) -> Column:
    """Return the Monday of the calendar week."""
    return F.trunc(ts.cast("date"), "week")
