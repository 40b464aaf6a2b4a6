"""Complete daily series of counties whose running totals are revised and have gaps.

Each county's reports are first reduced to one per day, so a series that a task curates has at most
one row per calendar day.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from outbreak_lens.operators.merge import COUNTY_PRECEDENCE, latest_rows

# Sent to Python workers with its code, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = ("uid bigint, date date, confirmed double, deaths double, new_cases double, new_deaths double, "
          "reported boolean")


def never_falling(values: np.ndarray) -> np.ndarray:
    """The never-falling series with the least sum of squared differences from ``values``.

    Neighbouring stretches are merged into their mean for as long as an earlier one lies higher.
    """
    means: list[float] = []
    sizes: list[int] = []
    for value in values:
        mean, size = float(value), 1
        while means and means[-1] >= mean:
            mean = (mean * size + means[-1] * sizes[-1]) / (size + sizes[-1])
            size += sizes.pop()
            means.pop()
        means.append(mean)
        sizes.append(size)
    return np.repeat(means, sizes)


def daily_totals(days: np.ndarray, totals: np.ndarray, every_day: np.ndarray) -> np.ndarray:
    """Curated totals of ``every_day`` from those reported on ``days``; NaN before the first and after the last."""
    known = ~np.isnan(totals)
    if not known.any():
        return np.full(len(every_day), np.nan)
    curated = np.interp(every_day, days[known], never_falling(totals[known]), left=np.nan, right=np.nan)
    return np.fmax.accumulate(curated) + np.where(np.isnan(curated), np.nan, 0)


def _curate(reports: pd.DataFrame) -> pd.DataFrame:
    reports = reports.sort_values("date")
    dates = reports["date"].to_numpy("datetime64[D]")
    days = dates.astype(np.int64)
    every_day = np.arange(days[0], days[-1] + 1)
    confirmed, deaths = (daily_totals(days, reports[c].to_numpy(float, na_value=np.nan), every_day) for c in ("confirmed", "deaths"))
    curated = pd.DataFrame({
        "uid": reports["uid"].iloc[0], "date": every_day.astype("datetime64[D]").astype(object),
        "confirmed": confirmed, "deaths": deaths, "new_cases": np.diff(confirmed, prepend=np.nan),
        "new_deaths": np.diff(deaths, prepend=np.nan),
        "reported": np.isin(every_day, days[reports["confirmed"].notna().to_numpy()])})
    numbers = ["confirmed", "deaths", "new_cases", "new_deaths"]
    curated[numbers] = curated[numbers].astype(object).where(curated[numbers].notna(), None)
    return curated


def curated_county_series(county_reports: DataFrame) -> DataFrame:
    """One row per county and calendar day between its first and last report, with totals that never fall.

    On reported days the totals are as close to the reports as such a series can be, days between
    lie on a straight line, and new cases and deaths are the change since the day before.
    """
    current = latest_rows(county_reports.select("uid", "date", *COUNTY_PRECEDENCE)).dropna(subset=["uid", "date"])
    return current.select("uid", "date", "confirmed", "deaths").groupBy("uid").applyInPandas(_curate, SCHEMA)


def curate_county_series(spark: SparkSession, county_reports: DataFrame, root: str) -> DataFrame:
    """Write the curated series under ``root``, replacing the previous copy, and return it as written."""
    curated_county_series(county_reports).write.mode("overwrite").parquet(f"{root}/county_series")
    return spark.read.parquet(f"{root}/county_series")
