"""Rounding rules used by reports and models.

Python and NumPy round half to even; SQL rounds decimals half up; the
stored integer columns round reported durations half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 0) -> Column:
    """NumPy-style rounding of a double: rint(x * 10^d) / 10^d."""
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column, digits: int, precision: int = 9) -> Column:
    """SQL ROUND of an exact decimal value to ``digits`` places."""
    return F.round(c.cast(f"decimal(38,{max(digits, 10)})"), digits).cast(
        f"decimal({precision},{digits})")


def to_int_half_away(text: Column) -> Column:
    """Integer of numeric text rounded half away from zero; NULL if not numeric or too large."""
    exact = text.try_cast("decimal(38,18)")
    return F.round(exact, 0).try_cast("int")
