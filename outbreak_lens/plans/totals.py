"""Per-country totals over the panel.

``confirmed`` and ``deaths`` are running totals, so these sums over all dates are case-days
(cumulative 1, 3, 6 sum to 10), which is how the totals report has always been defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outbreak_lens.functions import day_number, percent, scaled_ratio_or_zero
from outbreak_lens.plans.mortality import STAGED_COUNTRY_DAILY_SQL


def country_total_confirmed(country_daily: DataFrame) -> DataFrame:
    return country_daily.groupBy("country").agg(F.sum("confirmed").alias("total_confirmed"))


def country_total_deaths(country_daily: DataFrame) -> DataFrame:
    return country_daily.groupBy("country").agg(F.sum("deaths").alias("total_deaths"))


def country_death_pct(country_daily: DataFrame) -> DataFrame:
    """Summed deaths over summed confirmed per country, unrounded percent, 0.0 when nothing is confirmed.

    One aggregate computes both sums, so the two totals never need a join.
    """
    sums = country_daily.groupBy("country").agg(
        F.sum("deaths").alias("d"), F.sum("confirmed").alias("c"))
    return sums.select("country", scaled_ratio_or_zero("d", "c", 100.0).alias("death_pct"))


COUNTRY_TOTAL_CONFIRMED_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL})
SELECT country, CAST(sum(confirmed) AS BIGINT) AS total_confirmed FROM cd GROUP BY country
"""

COUNTRY_TOTAL_DEATHS_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL})
SELECT country, CAST(sum(deaths) AS BIGINT) AS total_deaths FROM cd GROUP BY country
"""

COUNTRY_DEATH_PCT_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL})
SELECT country, CASE WHEN sum(confirmed) = 0 THEN 0.0 ELSE sum(deaths) / sum(confirmed) * 100 END AS death_pct
FROM cd GROUP BY country
"""


def country_snapshot_history(country_daily: DataFrame, days: int = 7) -> DataFrame:
    """The snapshot of every country as it stood on each day of the panel, with its change over ``days`` days.

    Each count is the largest of the day's reports.  The earlier total is that of exactly ``days``
    calendar days before, so a gap in the panel gives NULL instead of a change over a longer time.
    """
    counts = ("confirmed", "deaths", "recovered", "active", "new_cases", "new_deaths", "new_recovered")
    daily = (country_daily.filter(F.col("date").isNotNull())
             .groupBy("country", "date").agg(*[F.max(c).alias(c) for c in counts]))
    week_ago = Window.partitionBy("country").orderBy(day_number("date")).rangeBetween(-days, -days)
    return (daily.withColumns({
        "deaths_per_100_cases": percent("deaths", "confirmed"),
        "recovered_per_100_cases": percent("recovered", "confirmed"),
        "confirmed_last_week": F.max("confirmed").over(week_ago)})
        .withColumn("one_week_change", F.col("confirmed") - F.col("confirmed_last_week"))
        .withColumn("one_week_pct_increase", percent("one_week_change", "confirmed_last_week")))


COUNTRY_SNAPSHOT_HISTORY_SQL = """
WITH d AS (SELECT country, date, max(confirmed) AS confirmed, max(deaths) AS deaths, max(recovered) AS recovered,
             max(active) AS active, max(new_cases) AS new_cases, max(new_deaths) AS new_deaths,
             max(new_recovered) AS new_recovered FROM country_daily WHERE date IS NOT NULL GROUP BY country, date)
SELECT d.*,
  CAST(round(CAST(CAST(d.deaths / nullif(d.confirmed, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS deaths_per_100_cases,
  CAST(round(CAST(CAST(d.recovered / nullif(d.confirmed, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS recovered_per_100_cases,
  w.confirmed AS confirmed_last_week, d.confirmed - w.confirmed AS one_week_change,
  CAST(round(CAST(CAST((d.confirmed - w.confirmed) / nullif(w.confirmed, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS one_week_pct_increase
FROM d LEFT JOIN d w ON w.country = d.country AND w.date = d.date - 7
"""
