"""Rounding and ratio expressions with the same results on every engine.

Ratios are computed once as doubles; rounding goes through a wide decimal so
that the decision is made on the decimal value of the double, half away from
zero (``round``) or half to even (``bround``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_DECIMAL = "decimal(28,10)"


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, returned as a double."""
    return F.round(col.try_cast(WIDE_DECIMAL), places).cast("double")


def round_half_even(col: Column, places: int) -> Column:
    """Round half to even to ``places`` decimals, returned as a double."""
    return F.bround(col.try_cast(WIDE_DECIMAL), places).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def exact_mean(col: Column) -> Column:
    """Mean of the non-NULL values: an exact sum divided once as doubles."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def percent(num: Column, den: Column) -> Column:
    """``100 * num / den`` as a double, NULL when ``den`` is 0."""
    return F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))
