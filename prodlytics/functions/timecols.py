"""Dates and times from epoch seconds and timestamps, independent of the session time zone.

Reports are defined on UTC or a fixed UTC offset (UTC+8 for the subscription
system). Deriving days through ``from_unixtime`` would follow the session
zone, so these helpers use integer day arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(epoch_seconds: str | Column, offset_hours: int = 0) -> Column:
    """Calendar date of epoch seconds at UTC plus ``offset_hours``."""
    secs = _c(epoch_seconds).cast("long") + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def timestamp_utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return epoch_day(F.unix_seconds(_c(ts)))


def _two_digits(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def epoch_text(epoch_seconds: str | Column, offset_hours: int = 0) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of epoch seconds at UTC plus ``offset_hours``."""
    secs = _c(epoch_seconds).cast("long") + F.lit(offset_hours * 3600)
    day = F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))
    sod = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return F.concat(day.cast("string"), F.lit(" "),
                    _two_digits(F.floor(sod / 3600)), F.lit(":"),
                    _two_digits(F.floor(F.pmod(sod, 3600) / 60)), F.lit(":"),
                    _two_digits(F.pmod(sod, 60)))


def day_to_epoch(day) -> int:
    """Epoch seconds of a Python date's UTC midnight."""
    from datetime import date
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def epoch_bounds(start, end, offset_hours: int = 0) -> tuple[int, int]:
    """Half-open epoch range ``[lo, hi)`` covering local days ``start..end``.

    Filtering the raw epoch column with these bounds lets the scan push the
    predicate down, which a filter on a derived date cannot.
    """
    lo = day_to_epoch(start) - offset_hours * 3600
    hi = day_to_epoch(end) + SECONDS_PER_DAY - offset_hours * 3600
    return lo, hi
