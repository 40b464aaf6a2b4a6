"""Column expressions shared by the reports."""

from outbreak_lens.functions.calendar import day_number, month_ends, utc_day
from outbreak_lens.functions.ratios import (
    per_thousand,
    percent,
    percent_change,
    scaled_ratio,
    scaled_ratio_or_zero,
)

__all__ = [
    "day_number", "month_ends", "utc_day", "per_thousand", "percent", "percent_change",
    "scaled_ratio", "scaled_ratio_or_zero",
]
