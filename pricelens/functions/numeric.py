"""Numeric helpers with the rounding and null rules the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and percentages are stored as doubles that stand for short decimals.
_AS_DECIMAL = "decimal(38,12)"


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round half to even on the decimal value a number stands for; returns a double.

    A double is first read as its shortest decimal text (2.675 stays 2.675,
    not the binary value just below it), so ties are judged on the decimal
    the data means. Exact decimal inputs are rounded as they are.
    """
    return F.bround(col.cast(_AS_DECIMAL), places).cast("double")


def exact_percent(part: Column, whole: Column, places: int) -> Column:
    """``100 * part / whole`` rounded half to even once, on the exact fraction; null if whole is 0.

    The digits come from a whole-number division and the rounding from its
    remainder, since a decimal quotient would be rounded before.
    """
    exact = "decimal(28,6)"
    size = F.abs(part.cast(exact)) * F.lit(10 ** (places + 2)).cast("decimal(6,0)")
    unit = F.nullif(F.abs(whole.cast(exact)), F.lit(0).cast(exact))
    digits = F.call_function("div", size, unit)
    twice_rest = (size - digits.cast("decimal(20,0)") * unit) * 2
    up = (twice_rest > unit) | ((twice_rest == unit) & (digits % 2 == 1))
    sign = F.signum(part.cast("double")) * F.signum(whole.cast("double"))
    return sign * (digits + up.cast("long")) / F.lit(float(10 ** places))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
