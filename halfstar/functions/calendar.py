"""Calendar arithmetic on epoch seconds, independent of the session time zone.

All parts are computed from integer day numbers, so a session set to any
time zone gives the same UTC answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
HALF_DAY = 43200


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of the UTC date containing epoch second ``ts``."""
    return F.floor(_col(ts) / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(ts) -> Column:
    """The UTC calendar date of epoch second ``ts`` (truncated, not rounded)."""
    return F.date_from_unix_date(utc_day_number(ts))


def rounded_day(ts) -> Column:
    """Date of the nearest UTC midnight; noon rounds up to the next day."""
    return F.date_from_unix_date(
        F.floor((_col(ts) + F.lit(HALF_DAY)) / F.lit(SECONDS_PER_DAY)).cast("int"))


def day_epoch(day) -> Column:
    """Epoch second of the midnight that starts ``day``."""
    return F.unix_date(_col(day)).cast("bigint") * F.lit(SECONDS_PER_DAY)


def utc_year(ts) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts) -> Column:
    return F.month(utc_date(ts))


def utc_day_of_month(ts) -> Column:
    return F.dayofmonth(utc_date(ts))


def utc_weekday(ts) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(utc_date(ts))


def utc_hour(ts) -> Column:
    return F.floor(F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def utc_month_start(ts) -> Column:
    """First day of the UTC calendar month of ``ts``."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour of ``ts`` as a timestamp."""
    return F.timestamp_seconds(_col(ts) - F.pmod(_col(ts), F.lit(3600)))


def cut_right_closed(offset, width: int, n_bins: int) -> Column:
    """Number of the interval ``(a, b]`` holding ``offset``, lowest edge included.

    Bins have ``width`` units and start at 0: offset 0 is in bin 1, offsets
    1..width are in bin 1, width+1..2*width in bin 2.  Offsets below 0 or
    above ``n_bins * width`` give null.
    """
    o = _col(offset)
    return (F.when((o >= 0) & (o <= F.lit(n_bins * width)),
                   F.greatest(F.lit(1), F.ceil(o / F.lit(width)))).cast("int"))
