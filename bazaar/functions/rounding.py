"""Exact rounding to a fixed number of places, halves away from zero.

Rounding a double can go the wrong way on a half (1.005 is stored below
1.005). Money therefore stays decimal until it is rounded, and ratios are
rounded with integer arithmetic on exact decimals, never on doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = 10**9  # decimal(38,9) holds values in units of 1e-9


def round_money(c: Column) -> Column:
    """Round an exact decimal to two places, halves away from zero, as a double."""
    return F.round(c.cast("decimal(38,9)"), 2).cast("double")


def _units(c: Column) -> Column:
    # Exact integer count of 1e-9 units of a decimal or integral value.
    scaled = c.cast("decimal(38,9)") * F.lit(_UNITS).cast("decimal(10,0)")
    return scaled.cast("decimal(38,0)")


def _int_lit(v: int) -> Column:
    return F.lit(v).cast(f"decimal({len(str(v))},0)")


def half_up_ratio(num: Column, den: Column, factor: int = 100, places: int = 2) -> Column:
    """factor * num / den rounded to `places`, halves away from zero, as a double.

    num and den are integral or decimal columns with at most nine places. The
    quotient is formed by exact integer division of decimals (remainder, then
    an exact quotient), so no binary rounding creeps in. NULL when den is NULL
    or 0, or when num is NULL.
    """
    n = _units(num)
    d = _units(den)
    scale = factor * 10**places
    # round(scale * |n| / |d|) = floor((2 * scale * |n| + |d|) / (2 * |d|))
    top = (F.abs(n) * _int_lit(2 * scale) + F.abs(d)).cast("decimal(38,0)")
    bottom = (F.abs(d) * _int_lit(2)).cast("decimal(38,0)")
    whole = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.signum(n) * F.signum(d) * whole.cast("double")
    return F.when(d != 0, signed / F.lit(float(10**places)))


def half_up_mean(total: Column, count: Column, places: int = 2) -> Column:
    """total / count rounded to `places`, halves away from zero; NULL for no values."""
    return half_up_ratio(total, count, factor=1, places=places)


def zero_money() -> Column:
    """Exact money zero, for filling sums over no rows."""
    return F.lit(0).cast("decimal(38,9)")
