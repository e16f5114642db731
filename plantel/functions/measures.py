"""Exact rounding of report measures.

Means are computed from integer sums and counts and rounded once, half away
from zero, so that no intermediate decimal rounding can move a value across
a rounding boundary (1.8049998 must print as 1.80, not 1.81).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _round_ratio_half_away(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, on bigint num and positive den."""
    a = F.abs(num) * 2 + den
    b = den * 2
    # a - (a mod b) is an exact multiple of b, so the decimal quotient is exact.
    q = ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")
    return F.when(num < 0, -q).otherwise(q)


def mean_half_away(units_sum: Column, count: Column, scale: int, precision: int) -> Column:
    """Mean of integer ``units_sum`` over ``count``, to ``scale`` decimals.

    ``units_sum`` is a bigint sum of values expressed in units of
    10**-``source_scale``; callers pass it already multiplied so that the
    result in units of 10**-scale is ``units_sum * 10**scale / count``.
    """
    scaled = units_sum * F.lit(10**scale)
    q = _round_ratio_half_away(scaled, count)
    step = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(Decimal(1))
    return (q.cast("decimal(38,0)") * step).cast(f"decimal({precision},{scale})")


def mean_age(sum_age: Column, count: Column) -> Column:
    """Mean age to one decimal, as decimal(5,1)."""
    return mean_half_away(sum_age, count, 1, 5)


def mean_height(sum_height_cm: Column, count: Column) -> Column:
    """Mean height (summed in centimetres) to two decimals in metres, decimal(5,2)."""
    q = _round_ratio_half_away(sum_height_cm, count)
    return (q.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast("decimal(5,2)")


def height_cm(altura: Column) -> Column:
    """decimal(3,2) metres as a bigint count of centimetres (exact)."""
    return (altura * 100).cast("bigint")


def whole_value(valor: Column) -> Column:
    """Market value rounded half away from zero to a whole number, decimal(15,0)."""
    return F.round(valor, 0).cast("decimal(15,0)")
