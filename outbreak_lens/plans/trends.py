"""Global time-series reports: expanding mean, z-score spikes, peak death dates, monthly growth.

The world series has one row per day (plus the odd repeated date), so the unkeyed windows
here see a calendar-bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outbreak_lens.functions import percent_change
from outbreak_lens.operators.ranking import asc_nulls_first, desc_nulls_last
from outbreak_lens.operators.series import expanding_mean, previous, sample_z_score
from outbreak_lens.plans.recovery import STAGED_GLOBAL_DAILY_SQL


def running_avg_new_cases(global_daily: DataFrame) -> DataFrame:
    """Every row plus the rounded expanding mean of new cases, in (date NULL first, new_cases) order.

    Rows tied on both are further ordered by their other columns, for a deterministic result.
    """
    order = [F.col("date").asc_nulls_first(), F.col("new_cases").asc()] + [
        F.col(c).asc_nulls_first() for c in global_daily.columns if c not in ("date", "new_cases")]
    return global_daily.withColumn(
        "avg_new_cases", F.round(expanding_mean("new_cases", [], order), 2))


def spike_days(global_daily: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Dates whose summed new cases have a rounded z-score strictly above ``threshold``.

    The z-score uses the mean and sample deviation over all per-date sums; with fewer than two
    dates or no spread the deviation is NULL or zero and nothing is kept.
    """
    per_date = global_daily.groupBy("date").agg(F.sum("new_cases").alias("new_cases"))
    scored = per_date.withColumn("z_score", sample_z_score("new_cases"))
    return scored.filter(F.col("z_score") > F.lit(threshold))


def peak_death_dates(global_daily: DataFrame, n: int | None = None) -> DataFrame:
    """New deaths per date (NULLs skipped), deadliest first; the first row is the peak."""
    per_date = (global_daily.groupBy("date").agg(F.sum("new_deaths").alias("new_deaths"))
                .orderBy(desc_nulls_last("new_deaths"), asc_nulls_first("date")))
    return per_date.limit(n) if n is not None else per_date


def monthly_death_growth(global_daily: DataFrame) -> DataFrame:
    """New deaths per calendar month and the percentage change from the previous present month."""
    monthly = (global_daily.filter(F.col("date").isNotNull())
               .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
               .agg(F.sum("new_deaths").alias("monthly_deaths")))
    with_prev = monthly.withColumn(
        "previous_deaths", previous("monthly_deaths", [], [F.col("year"), F.col("month")]))
    return (with_prev
            .withColumn("growth_pct", percent_change("monthly_deaths", "previous_deaths"))
            .orderBy("year", "month"))


RUNNING_AVG_NEW_CASES_SQL = f"""
WITH g AS ({STAGED_GLOBAL_DAILY_SQL})
SELECT *, CAST(round(CAST(CAST(avg(new_cases) OVER (ORDER BY date ASC NULLS FIRST, new_cases ASC,
  confirmed, deaths, recovered, active, new_deaths ASC NULLS FIRST, new_recovered, deaths_per_100_cases,
  recovered_per_100_cases
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_new_cases
FROM g
"""

SPIKE_DAYS_SQL = f"""
WITH g AS ({STAGED_GLOBAL_DAILY_SQL}),
d AS (SELECT date, CAST(sum(new_cases) AS BIGINT) AS new_cases FROM g GROUP BY date),
s AS (SELECT avg(new_cases) AS m, stddev_samp(new_cases) AS sd FROM d),
z AS (SELECT d.date, d.new_cases,
  CAST(round(CAST(CAST((d.new_cases - s.m) / nullif(s.sd, 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS z_score
  FROM d, s)
SELECT * FROM z WHERE z_score > 2
"""

PEAK_DEATH_DATES_SQL = f"""
WITH g AS ({STAGED_GLOBAL_DAILY_SQL})
SELECT date, CAST(sum(new_deaths) AS BIGINT) AS new_deaths FROM g GROUP BY date
ORDER BY new_deaths DESC NULLS LAST, date ASC NULLS FIRST
"""

MONTHLY_DEATH_GROWTH_SQL = f"""
WITH g AS ({STAGED_GLOBAL_DAILY_SQL}),
m AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
        CAST(sum(new_deaths) AS BIGINT) AS monthly_deaths
      FROM g WHERE date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(monthly_deaths) OVER (ORDER BY year, month) AS previous_deaths FROM m)
SELECT year, month, monthly_deaths, previous_deaths,
  CAST(round(CAST(CAST((monthly_deaths - previous_deaths) / nullif(previous_deaths, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS growth_pct
FROM l ORDER BY year, month
"""
