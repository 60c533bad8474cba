"""Exact money arithmetic on decimal columns.

Averages and shares are computed on integer cents so that rounding happens
once, half away from zero, whatever the engine's own decimal or floating
point rounding would do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cents(total: Column) -> Column:
    # a sum of decimal(p, 2) values as an exact integer number of cents
    return (total * F.lit(100)).cast("decimal(38,0)")


def _half_away_div(numerator: Column, denominator: Column) -> Column:
    """Integer numerator / denominator rounded half away from zero, for denominator > 0.

    floor(a / b) is taken as (a - pmod(a, b)) / b, an exact integer, so no
    intermediate decimal rounding can push a value across a rounding edge.
    """
    a = F.abs(numerator) * F.lit(2) + denominator
    b = denominator * F.lit(2)
    quotient = (a - F.pmod(a, b)) / b
    return F.when(numerator < 0, -quotient).otherwise(quotient)


def avg_money(total: Column, count: Column) -> Column:
    """Mean in decimal(14,2) of amounts whose exact sum is ``total`` over ``count`` values.

    Null when ``count`` is 0 or ``total`` is null.
    """
    cents = _half_away_div(_cents(total), count.cast("decimal(20,0)"))
    return F.when(count > 0, (cents / F.lit(100)).cast("decimal(14,2)"))


def share_tenths(part: Column, whole: Column) -> Column:
    """100 * part / whole as decimal(4,1), rounded half away from zero; null when whole is 0."""
    tenths = _half_away_div(part.cast("decimal(38,0)") * F.lit(1000), whole.cast("decimal(20,0)"))
    return F.when(whole > 0, (tenths / F.lit(10)).cast("decimal(4,1)"))


def money_as_double(total: Column, count: Column | None = None) -> Column:
    """An exact decimal sum (or its mean over ``count``) as a double, divided once."""
    if count is None:
        return total.cast("double")
    return F.when(count > 0, total.cast("double") / count.cast("double"))
