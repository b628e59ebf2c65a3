"""Numeric helpers: NaN handling, ratios and rounding that behave the same everywhere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NULL where the double is NaN; other values unchanged."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def is_usable_number(c) -> Column:
    """True when the value is neither NULL nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def as_text(c) -> Column:
    """Value as text: numbers in decimal, strings unchanged."""
    return _col(c).cast("string")
