"""Exact rounding of shares and means.

Reports round in two ways: half away from zero (the SQL reports) and half to even
(the frame-based reports). Rounding a floating-point quotient can land on the wrong
side of a tie, so every rounded figure here is computed from whole numbers: counts,
cents or seconds. ``round(n / d)`` is done with an integer remainder test, which is
exact and independent of how rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_UP = "half_up"  # half away from zero, for non-negative values
HALF_EVEN = "half_even"


def cents(money: Column) -> Column:
    """A ``decimal(*, 2)`` amount as a whole number of cents."""
    return (money * 100).cast("long")


def rounded_quotient(num: Column, den: Column, mode: str = HALF_EVEN) -> Column:
    """``round(num / den)`` to a whole number, exactly, for ``den > 0``.

    ``HALF_UP`` rounds away from zero only for ``num >= 0``; ``HALF_EVEN`` takes any ``num``.

    Both columns are whole numbers (``long``, or ``decimal`` without decimals). NULL when ``den`` is 0 or NULL.
    """
    rem = F.pmod(num, den)
    quot = F.call_function("div", num - rem, den)
    twice = rem * 2
    if mode == HALF_EVEN:
        up = (twice > den) | ((twice == den) & (F.pmod(quot, F.lit(2)) == 1))
    elif mode == HALF_UP:
        up = twice >= den
    else:
        raise ValueError(f"unknown rounding mode: {mode}")
    return F.when(den > 0, F.when(up, quot + 1).otherwise(quot))


def rounded_ratio(
    num: Column, den: Column, decimals: int, mode: str = HALF_EVEN, scale: int = 1
) -> Column:
    """``round(scale * num / den, decimals)`` as a double, computed exactly."""
    unit = 10**decimals
    scaled = num.cast("decimal(28,0)") * F.lit(scale * unit).cast("decimal(9,0)")
    whole = rounded_quotient(scaled, den.cast("decimal(28,0)"), mode)
    return (whole / F.lit(unit)).cast("double")


def percent(part: Column, whole: Column, decimals: int, mode: str = HALF_EVEN) -> Column:
    """``100 * part / whole`` rounded to ``decimals`` places."""
    return rounded_ratio(part, whole, decimals, mode, scale=100)


def money_mean(total_cents: Column, count: Column, decimals: int, mode: str) -> Column:
    """Mean amount from a cent total and a count, rounded to ``decimals`` places."""
    if decimals > 2:
        raise ValueError("money means are rounded to at most 2 decimals")
    per_unit = 10 ** (2 - decimals)
    return (rounded_quotient(total_cents, count * per_unit, mode) / F.lit(10**decimals)).cast(
        "double"
    )
