"""Exact money arithmetic on decimal columns.

Revenue is summed as decimals so totals do not depend on partitioning or
addition order.  Spark's decimal division keeps a limited scale and rounds it,
so a quotient that must be rounded half away from zero to ``places`` digits is
computed here from the exact remainder instead: ``x = num * 10**places``,
``r = x % den`` and ``(x - r) / den`` is the truncated quotient; it moves one
step away from zero when ``2|r| >= |den|``.  Every step is a built-in
expression, so the whole calculation stays inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

USD = DecimalType(38, 6)
_WORK = DecimalType(38, 6)


def div_round(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    Both operands must be exact numbers (integral or decimal with at most six
    decimals).  The result is ``decimal(38, places)``; it is null when either
    operand is null, and a zero divisor raises, as division does under ANSI mode.
    """
    x = num.cast(_WORK) * F.lit(Decimal(10) ** places)
    d = den.cast(_WORK)
    rem = x % d
    truncated = (x - rem) / d
    away = F.when((x < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    bump = F.when(F.abs(rem) * 2 >= F.abs(d), away).otherwise(F.lit(0))
    whole = (truncated + bump).cast(DecimalType(38, 0))
    if places == 0:
        return whole
    scaled = whole * F.lit(Decimal(1).scaleb(-places))
    return scaled.cast(DecimalType(38, places))


_FAST_LIMIT = Decimal(10) ** 14


def converted(amount: Column, quantity: Column, rate: Column) -> Column:
    """``quantity x amount / rate`` in US dollars, rounded half away from zero to 6 places.

    ``rate`` (a ``decimal(12,6)``, local currency units per US dollar) divides
    the amount.  Fast exact path: with the local amount as ``decimal(20,6)``
    Spark keeps 18 decimals of the quotient.  The exact quotient is a multiple
    of ``1e-6 / E`` with ``E = rate x 1e6 < 1e12``, so it is never within
    ``1e-18`` of a 6-decimal rounding tie without sitting on it, and a single
    ``round`` gives the exact result.  Amounts of 1e14 or more use the
    remainder method of :func:`div_round`.
    """
    local = quantity.cast(DecimalType(10, 0)) * amount
    fast = F.round(local.cast(DecimalType(20, 6)) / rate.cast(DecimalType(12, 6)), 6).cast(USD)
    return F.when(F.abs(local) < F.lit(_FAST_LIMIT), fast).otherwise(div_round(local, rate, 6))


def round_half_up(value: Column, places: int) -> Column:
    """Round an exact decimal half away from zero; the result keeps ``places`` decimals."""
    return F.round(value, places).cast(DecimalType(38, places))


def as_double(value: Column) -> Column:
    return value.cast("double")


def ratio(num: Column, den: Column) -> Column:
    """Unrounded ratio as a double: both exact operands cast once, divided once.

    Null when the divisor is zero or null.
    """
    return F.try_divide(as_double(num), as_double(den))
