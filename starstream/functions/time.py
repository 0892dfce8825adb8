"""Time conversions as native column expressions.

Epoch values are turned into calendar parts by arithmetic on a UTC wall-clock
``timestamp_ntz``, so the answers never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to an instant (``timestamp``), millisecond fraction kept."""
    return F.timestamp_millis(_col(ms))


def epoch_millis_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds to an instant cut down to the whole second."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(1000)))


def utc_wall_clock(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch_ntz())


def utc_wall_clock_seconds(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz`` in whole seconds."""
    return F.timestamp_add("SECOND", F.floor(_col(ms) / F.lit(1000)), _epoch_ntz())


def instant_to_utc_wall_clock(ts: Column | str) -> Column:
    """An instant (``timestamp``) as its UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def weekday_number(ts: Column | str, convention: str = "sun1") -> Column:
    """Day of week: ``sun1`` Sunday=1..Saturday=7, ``mon0`` Monday=0..Sunday=6,
    ``sun0`` Sunday=0..Saturday=6."""
    c = _col(ts)
    if convention == "sun1":
        return F.dayofweek(c)
    if convention == "mon0":
        return F.weekday(c)
    if convention == "sun0":
        return F.dayofweek(c) - 1
    raise ValueError(f"unknown weekday convention {convention!r}")


def calendar_parts(ts: Column | str, convention: str = "sun1") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday of a wall-clock time.

    The year is the calendar year, so 2018-12-31 is week 1 of year 2018.
    """
    c = _col(ts)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
        "weekday": weekday_number(c, convention),
    }


def date_key(ts: Column | str) -> Column:
    """Timestamp to the calendar date used as a foreign key."""
    return F.to_date(_col(ts))


def compact_date(yyyymmdd: Column | str) -> Column:
    """Integer ``yyyyMMdd`` to a date; impossible dates such as 20200230 give null."""
    return F.try_to_date(_col(yyyymmdd).cast("string"), "yyyyMMdd")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed seconds from ``start`` to ``end`` (microsecond precision, as a double)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)
