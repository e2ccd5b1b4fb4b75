"""Event-time parsing and day stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time texts: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss'.
EVENT_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
DAY_FORMAT = "yyyyMMdd"


def parse_event_time(text: str | Column) -> Column:
    """Wall-clock timestamp (no zone) of an event-time text, NULL if unreadable.

    The shape is checked with a regular expression and the calendar with
    ``try_make_timestamp_ntz``, so bad dates give NULL instead of an error.
    """
    t = F.col(text) if isinstance(text, str) else text
    part = [F.regexp_extract(t, EVENT_TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    return F.when(
        t.rlike(EVENT_TIME_PATTERN) & (part[5] < 60),
        F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5]),
    )


def day_stamp(ts_or_date: str | Column) -> Column:
    """``yyyyMMdd`` text of a date or timestamp."""
    c = F.col(ts_or_date) if isinstance(ts_or_date, str) else ts_or_date
    return F.date_format(c, DAY_FORMAT)


def day_to_date(day: str | Column) -> Column:
    """Date of a ``yyyyMMdd`` text."""
    c = F.col(day) if isinstance(day, str) else day
    return F.try_to_date(c, DAY_FORMAT)
