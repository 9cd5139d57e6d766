"""Event time, event age and recency weights.

Event time is the device time in ``original_timestamp``: the first two space-separated tokens
(date and time, with an optional fraction of 1 to 6 digits), taken as written and with the zone
word ignored. Anything else, including impossible dates such as ``2025-02-30``, is NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of the date-time part of an event time: 'YYYY-MM-DD HH:MM:SS' plus an optional fraction.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Device event time as TIMESTAMP_NTZ, or NULL when missing or unreadable."""
    head = F.substring_index(_col(text), " ", 2)
    return F.when(head.rlike(EVENT_TIME_SHAPE), head.try_cast("timestamp_ntz"))


def as_of_literal(as_of: str | dt.datetime | dt.date) -> Column:
    """A reference time as a TIMESTAMP_NTZ literal; jobs take it as an argument, never the clock."""
    if isinstance(as_of, dt.datetime):
        text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, dt.date):
        text = as_of.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(as_of)
    parsed = dt.datetime.fromisoformat(text)
    return F.lit(parsed.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def event_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def in_trailing_days(ts: Column | str, as_of, days: int) -> Column:
    """True when the event date is after ``date(as_of) - days``; no upper bound, NULL times out."""
    return F.coalesce(event_date(ts) > F.date_sub(F.to_date(as_of_literal(as_of)), days), F.lit(False))


def in_trailing_months(ts: Column | str, as_of, months: int) -> Column:
    """True when the event date is after ``date(as_of)`` minus calendar months (day clamped)."""
    return F.coalesce(event_date(ts) > F.add_months(F.to_date(as_of_literal(as_of)), -months), F.lit(False))


def _to_date(as_of) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.datetime.fromisoformat(str(as_of)).date()


def window_start_date(as_of, days: int | None = None, months: int | None = None) -> dt.date:
    """First calendar date inside a trailing window (the day after the cut-off date)."""
    day = _to_date(as_of)
    if days is not None:
        return day - dt.timedelta(days=days - 1)
    index = day.year * 12 + (day.month - 1) - months
    year, month = index // 12, index % 12 + 1
    following = dt.date(year + (month == 12), month % 12 + 1, 1)
    cutoff = dt.date(year, month, min(day.day, (following - dt.timedelta(days=1)).day))
    return cutoff + dt.timedelta(days=1)


def may_be_after(text: Column | str, first_date: dt.date) -> Column:
    """A cheap superset test on the stored text: a readable event time on or after
    ``first_date`` starts with a date string that sorts at or after it."""
    return _col(text) >= F.lit(first_date.isoformat())


def age_days(ts: Column | str, as_of) -> Column:
    """Whole 24-hour periods from the event to ``as_of``, rounded down; negative for future events."""
    micros = F.timestamp_diff("MICROSECOND", _col(ts), as_of_literal(as_of))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def check_rate(rate: float) -> float:
    if rate <= 0.5:
        raise ValueError(f"inverse decay rate must be above 0.5, got {rate}")
    return float(rate)


def recency_weight(ts: Column | str, as_of, rate: float = 1.3) -> Column:
    """1 at age 0, else ``1 / ln(rate * age)``; NULL for a NULL or future event time."""
    rate = check_rate(rate)
    age = age_days(ts, as_of)
    return (
        F.when(age == 0, F.lit(1.0))
        .when(age > 0, F.try_divide(F.lit(1.0), F.ln(F.lit(rate) * age)))
    )
