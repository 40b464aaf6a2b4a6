"""Ratio expressions with an explicit policy for zero denominators.

Spark runs with ANSI mode on, where ``a / 0`` raises.  Reports either want NULL for a zero
denominator (``try_divide``) or a hard 0.0 (the per-row percentages).  Division happens
before scaling, and rounding is Spark's ``round`` (half away from zero on the decimal value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_ratio(num: Column | str, den: Column | str, scale: float = 1.0,
                 digits: int | None = None) -> Column:
    """``num / den * scale``, NULL when ``den`` is 0 or NULL, optionally rounded."""
    value = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    if scale != 1.0:
        value = value * F.lit(scale)
    return F.round(value, digits) if digits is not None else value


def scaled_ratio_or_zero(num: Column | str, den: Column | str, scale: float = 1.0,
                         digits: int | None = None) -> Column:
    """As :func:`scaled_ratio`, but 0.0 when ``den`` is 0 (per-row percentages)."""
    return (F.when(_col(den) == 0, F.lit(0.0))
            .otherwise(scaled_ratio(num, den, scale, digits)))


def percent(num: Column | str, den: Column | str, digits: int | None = 2) -> Column:
    return scaled_ratio(num, den, 100.0, digits)


def per_thousand(num: Column | str, den: Column | str, digits: int | None = 2) -> Column:
    return scaled_ratio(num, den, 1000.0, digits)


def percent_change(current: Column | str, previous: Column | str, digits: int = 2) -> Column:
    """``(current - previous) / previous * 100``; NULL when either is NULL or previous is 0."""
    return F.round(
        F.try_divide((_col(current) - _col(previous)).cast("double"),
                     _col(previous).cast("double")) * F.lit(100.0),
        digits,
    )
