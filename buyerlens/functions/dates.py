"""Calendar helpers on date columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def month_start(day: Column) -> Column:
    """First day of the day's month, as a date."""
    return F.trunc(day, "month")


def quarter_end(day: Column) -> Column:
    """Last day of the day's calendar quarter."""
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def months_apart(earlier: Column, later: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def shift_months(day: Column, months: int) -> Column:
    """Calendar shift, clamped to the end of a shorter month (Aug 31 - 6 months = Feb 29)."""
    return F.add_months(day, months)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_midnight_micros(day: Column, plus_days: int = 0) -> Column:
    """Microseconds since the epoch at 00:00 UTC of ``day + plus_days``."""
    return (F.unix_date(day).cast("long") + F.lit(plus_days)) * F.lit(_MICROS_PER_DAY)
