"""Time helpers: whole-second rounding, calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def round_to_second(ts: Column | str) -> Column:
    """Round a timestamp to whole seconds, half up (x.500 s rounds up)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("second", F.timestamp_micros(F.unix_micros(t) + F.lit(_MICROS // 2)))


def day_of(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone
    (computed from epoch seconds, not from a zone-dependent cast)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / F.lit(86_400)).cast("int"))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month, as a date (NULL stays NULL)."""
    return F.trunc(day_of(ts), "month")


def utc_midnight(day: Column | str) -> Column:
    """The instant a UTC calendar day starts, whatever the session time zone."""
    d = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86_400))


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    return ((F.year(later) - F.year(earlier)) * 12
            + (F.month(later) - F.month(earlier))).cast("int")
