"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int")


def day_number(d: Column | str) -> Column:
    """Days since 1970-01-01 of a date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.unix_date(c)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last day of every month from ``first`` to ``last``, both dates included if they are one."""
    next_months = [dt.date(y + m // 12, m % 12 + 1, 1) for y in range(first.year, last.year + 1) for m in range(1, 13)]
    ends = [day - dt.timedelta(days=1) for day in next_months]
    return [day for day in ends if first <= day <= last]
