"""Exact rounding of ratios, halves away from zero.

Reports round means and shares to a few decimals. Rounding a binary double, or
a decimal quotient that Spark has already cut to six or twelve places, can
move a value lying on (or within a hair of) a half unit to the wrong side once
counts get large. These helpers reduce the ratio to integers and round with
integer arithmetic, so the result is exact for any row count:

    round(N / D, s) = sign(N / D) * ((2|N'| + |D'|) div (2|D'|)) / 10^s

where ``N'`` and ``D'`` are ``N`` and ``D`` scaled to integers so that the
quotient is in units of ``10^-s``. Everything stays in decimal(38,0) inside
the JVM; the double result is the correctly rounded image of the exact
decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _as_int(col: Column, scale: int) -> Column:
    """An exact integer-valued decimal of ``col * 10^scale``."""
    if scale:
        col = col.cast(f"decimal(38,{scale})") * F.lit(10 ** scale).cast("decimal(20,0)")
    return col.cast(_INT)


def rounded_units(num: Column, den: Column, scale: int = 2, num_scale: int = 0,
                  den_scale: int = 0) -> Column:
    """``round(num / den, scale) * 10^scale`` as an exact long.

    ``num`` and ``den`` must be exact values with at most ``num_scale`` and
    ``den_scale`` decimals. NULL when either is NULL or ``den`` is zero.
    """
    exponent = scale + den_scale - num_scale
    n = _as_int(num, num_scale)
    d = _as_int(den, den_scale)
    if exponent > 0:
        n = (n * F.lit(10 ** exponent).cast("decimal(20,0)")).cast(_INT)
    elif exponent < 0:
        d = (d * F.lit(10 ** (-exponent)).cast("decimal(20,0)")).cast(_INT)
    top = (F.abs(n) * F.lit(2) + F.abs(d)).cast(_INT)
    bottom = (F.abs(d) * F.lit(2)).cast(_INT)
    quotient = ((top - top % bottom) / bottom).cast("long")
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -quotient).otherwise(quotient))


def exact_ratio(num: Column, den: Column, scale: int = 2, num_scale: int = 0,
                den_scale: int = 0) -> Column:
    """``round(num / den, scale)`` with halves away from zero, as a double."""
    units = rounded_units(num, den, scale, num_scale, den_scale)
    return units.cast("double") / F.lit(float(10 ** scale))


def exact_ratio_decimal(num: Column, den: Column, scale: int = 2, num_scale: int = 0,
                        den_scale: int = 0) -> Column:
    """Like :func:`exact_ratio` but as an exact ``decimal(38, scale)``."""
    units = rounded_units(num, den, scale, num_scale, den_scale)
    return (units.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")


def exact_mean(total: Column, count: Column, scale: int = 2,
               total_scale: int = 2) -> Column:
    """Mean of an exact sum over a count, rounded exactly, as a double."""
    return exact_ratio(total, count, scale=scale, num_scale=total_scale)


def percentage(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole`` for counts, rounded exactly; NULL if whole is 0."""
    return exact_ratio(part.cast("decimal(38,0)") * F.lit(100), whole, scale=scale)


def round_decimal(value: Column, scale: int = 2) -> Column:
    """Round an exact decimal value halves away from zero, as a double."""
    return F.round(value, scale).cast("double")


def money(value: Column) -> Column:
    """A money amount rounded to cents, as a double."""
    return round_decimal(value, 2)
