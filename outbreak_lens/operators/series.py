"""Ordered-series operators over row frames.

"Seven-day" means seven rows in these reports, whatever gaps the dates have.  A series is
either keyed (one per entity, partitioned by the key) or global; a global series is only ever
built from day- or month-level rows, whose number the calendar bounds, because a window
without a key runs in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def ordered(keys: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(*order)


def trailing_mean(value: str, keys: Sequence[str], order: Sequence[Column], rows: int = 7) -> Column:
    """Mean of ``value`` over this row and up to ``rows - 1`` rows before it."""
    return F.avg(value).over(ordered(keys, order).rowsBetween(-(rows - 1), Window.currentRow))


def expanding_mean(value: str, keys: Sequence[str], order: Sequence[Column]) -> Column:
    """Mean of ``value`` from the series' first row through this one."""
    return F.avg(value).over(
        ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def previous(value: Column | str, keys: Sequence[str], order: Sequence[Column]) -> Column:
    """``value`` of the preceding row of the series, NULL on the first row."""
    return F.lag(value, 1).over(ordered(keys, order))


def sample_z_score(value: str, digits: int = 2) -> Column:
    """``(value - mean) / sample stddev`` over the whole (bounded) frame; NULL on zero deviation."""
    whole = Window.partitionBy()
    return F.round(
        F.try_divide(F.col(value) - F.avg(value).over(whole), F.stddev_samp(value).over(whole)),
        digits)
