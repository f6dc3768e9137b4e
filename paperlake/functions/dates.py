"""Date and timestamp parsing that never throws under ANSI mode."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_rfc2822(c) -> Column:
    """RFC 2822 time such as 'Tue, 2 Jan 2024 10:00:00 GMT' to a UTC timestamp.

    The weekday and the seconds are optional; the zone may be GMT, UT, UTC or a numeric offset
    such as -0500, which is converted to UTC. Anything else gives null.
    """
    s = F.regexp_replace(_col(c), r"^\s*[A-Za-z]+,\s*", "")
    s = F.regexp_replace(s, r"\s+(GMT|UTC|UT|Z)\s*$", " +0000")
    return F.coalesce(*[F.try_to_timestamp(F.trim(s), F.lit(f"d MMM yyyy {clock} Z")) for clock in ("HH:mm:ss", "HH:mm")])


def parse_ymd(c) -> Column:
    """'yyyy-MM-dd' to a date; invalid input (month 13, text) gives null."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def midnight(date_col) -> Column:
    """00:00 of a date as a timestamp in the session zone (UTC)."""
    return date_col.cast("timestamp")


def years_before(as_of: dt.datetime, years: int) -> dt.datetime:
    """Same month and day ``years`` earlier; 29 February falls back to 28 February."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def utc(ts: dt.datetime) -> dt.datetime:
    """A naive or aware datetime as a naive UTC datetime, the form Spark literals take here."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def ts_lit(ts: dt.datetime) -> Column:
    """A timestamp literal for a UTC datetime, independent of the Python process zone."""
    return F.to_timestamp(F.lit(utc(ts).strftime("%Y-%m-%d %H:%M:%S.%f")))
