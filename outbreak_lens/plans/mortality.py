"""Mortality reports: death percentages per report, per date, per continent, and per capita.

All inputs are staged tables (NULL counts 0, NULL strings 'Unknown', dates unfilled).
``confirmed`` and ``deaths`` are running totals, so sums over a date are world totals on that
date, not totals over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outbreak_lens.functions import day_number, percent, scaled_ratio, scaled_ratio_or_zero
from outbreak_lens.operators.joins import lookup_join
from outbreak_lens.operators.ranking import asc_nulls_first, desc_nulls_last, top_k


def daily_death_pct(country_daily: DataFrame) -> DataFrame:
    """Every panel row plus ``death_pct``: 0.0 without confirmed cases, else deaths/confirmed in percent, 2 decimals."""
    return country_daily.withColumn(
        "death_pct", scaled_ratio_or_zero("deaths", "confirmed", 100.0, 2))


def global_death_pct(country_daily: DataFrame) -> DataFrame:
    """Per date (NULL date one group): summed deaths over summed confirmed, NULL on a zero total."""
    return (country_daily.groupBy("date")
            .agg(F.sum("deaths").alias("total_deaths"),
                 F.sum("confirmed").alias("total_confirmed"))
            .withColumn("death_pct", percent("total_deaths", "total_confirmed")))


def continent_death_pct(country_daily: DataFrame, country_profile: DataFrame) -> DataFrame:
    """Per (continent, date): summed deaths over summed confirmed.

    Panel countries take the continent of the profile with exactly the same name.  Countries
    without a profile form a NULL continent, a group distinct from 'Unknown'.  With a
    broadcast lookup the only exchange is the one of the final aggregate, which combines
    partial sums map-side.
    """
    continents = country_profile.select("country", "continent")
    joined = lookup_join(country_daily.select("country", "date", "deaths", "confirmed"),
                         continents, "country", "left")
    return (joined.groupBy("continent", "date")
            .agg(F.sum("deaths").alias("total_deaths"),
                 F.sum("confirmed").alias("total_confirmed"))
            .withColumn("death_pct", percent("total_deaths", "total_confirmed")))


def highest_death_pct(country_daily: DataFrame) -> DataFrame:
    """The single country-day with the highest rounded death percentage over all dates.

    Ties go to the smallest country, then the earliest date (NULL first).
    """
    return top_k(daily_death_pct(country_daily),
                 [desc_nulls_last("death_pct"), F.col("country").asc(), asc_nulls_first("date")], 1)


def top_deaths_per_capita(country_profile: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` profiles with most deaths per person (unscaled, unrounded; NULL for zero population)."""
    per_capita = country_profile.select(
        "country", scaled_ratio("total_deaths", "population").alias("deaths_per_capita"))
    return top_k(per_capita, [desc_nulls_last("deaths_per_capita"), F.col("country").asc()], n)


STAGED_COUNTRY_DAILY_SQL = """
    SELECT date, coalesce(country, 'Unknown') AS country,
           coalesce(confirmed, 0) AS confirmed, coalesce(deaths, 0) AS deaths,
           coalesce(recovered, 0) AS recovered, coalesce(active, 0) AS active,
           coalesce(new_cases, 0) AS new_cases, coalesce(new_deaths, 0) AS new_deaths,
           coalesce(new_recovered, 0) AS new_recovered,
           coalesce(who_region, 'Unknown') AS who_region
    FROM country_daily
"""

STAGED_COUNTRY_PROFILE_SQL = """
    SELECT coalesce(country, 'Unknown') AS country, coalesce(continent, 'Unknown') AS continent,
           coalesce(population, 0) AS population, coalesce(total_cases, 0) AS total_cases,
           coalesce(new_cases, 0) AS new_cases, coalesce(total_deaths, 0) AS total_deaths,
           coalesce(new_deaths, 0) AS new_deaths, coalesce(total_recovered, 0) AS total_recovered,
           coalesce(new_recovered, 0) AS new_recovered, coalesce(active_cases, 0) AS active_cases
    FROM country_profile
"""

DAILY_DEATH_PCT_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL})
SELECT *, CASE WHEN confirmed = 0 THEN 0.0 ELSE
  CAST(round(CAST(CAST(deaths / confirmed * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END AS death_pct
FROM cd
"""

GLOBAL_DEATH_PCT_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL})
SELECT date, CAST(sum(deaths) AS BIGINT) AS total_deaths, CAST(sum(confirmed) AS BIGINT) AS total_confirmed,
  CAST(round(CAST(CAST(sum(deaths) / nullif(sum(confirmed), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS death_pct
FROM cd GROUP BY date
"""

CONTINENT_DEATH_PCT_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL}), cp AS ({STAGED_COUNTRY_PROFILE_SQL})
SELECT cp.continent, cd.date, CAST(sum(cd.deaths) AS BIGINT) AS total_deaths,
  CAST(sum(cd.confirmed) AS BIGINT) AS total_confirmed,
  CAST(round(CAST(CAST(sum(cd.deaths) / nullif(sum(cd.confirmed), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS death_pct
FROM cd LEFT JOIN cp ON cd.country = cp.country
GROUP BY cp.continent, cd.date
"""

HIGHEST_DEATH_PCT_SQL = f"""
WITH d AS ({DAILY_DEATH_PCT_SQL})
SELECT * FROM d ORDER BY death_pct DESC NULLS LAST, country ASC, date ASC NULLS FIRST LIMIT 1
"""

TOP_DEATHS_PER_CAPITA_SQL = f"""
WITH cp AS ({STAGED_COUNTRY_PROFILE_SQL})
SELECT country, total_deaths / nullif(population, 0) AS deaths_per_capita
FROM cp ORDER BY deaths_per_capita DESC NULLS LAST, country ASC LIMIT 10
"""


def lagged_case_fatality(country_daily: DataFrame, lag_days: int = 14) -> DataFrame:
    """Per country and day: deaths over the confirmed count of ``lag_days`` days earlier, in percent.

    Deaths follow infections by weeks, so dividing today's deaths by today's cases understates
    fatality while an outbreak grows.  Each (country, date) takes its largest reported totals
    (re-sent rows do not double count); the earlier day is found by calendar date in a window
    over the country's days, so missing days give NULL rather than a shifted row.  NULL
    when the earlier day is absent or had no confirmed cases; rounded to 2 decimals.
    """
    daily = (country_daily.filter(F.col("date").isNotNull()).groupBy("country", "date")
             .agg(F.max("confirmed").alias("confirmed"), F.max("deaths").alias("deaths")))
    earlier = Window.partitionBy("country").orderBy(day_number("date")).rangeBetween(-lag_days, -lag_days)
    return (daily.withColumn("confirmed_earlier", F.max("confirmed").over(earlier))
            .select("country", "date", "deaths", "confirmed", "confirmed_earlier",
                    percent("deaths", "confirmed_earlier").alias("lagged_fatality_pct")))


LAGGED_CASE_FATALITY_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL}),
d AS (SELECT country, date, max(confirmed) AS confirmed, max(deaths) AS deaths
      FROM cd WHERE date IS NOT NULL GROUP BY country, date)
SELECT d.country, d.date, d.deaths, d.confirmed, e.confirmed AS confirmed_earlier,
  CAST(round(CAST(CAST(d.deaths / nullif(e.confirmed, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS lagged_fatality_pct
FROM d LEFT JOIN d e ON e.country = d.country AND e.date = d.date - INTERVAL 14 DAY
"""
