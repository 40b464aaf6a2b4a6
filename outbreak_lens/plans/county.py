"""County current table, per-capita county report and approximate county dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outbreak_lens.functions import day_number, per_thousand
from outbreak_lens.operators import sketches
from outbreak_lens.operators.merge import COUNTY_PRECEDENCE, latest_rows, read_current, upsert_latest
from outbreak_lens.sources.publish import publish, report_path


def county_current_merge(spark: SparkSession, county_reports: DataFrame, table_path: str) -> DataFrame:
    """Upsert county reports into the current table at ``table_path`` and return the table.

    One row per (uid, date): the latest received, ties by larger confirmed, then deaths.
    """
    upsert_latest(spark, county_reports, table_path)
    return read_current(spark, table_path, county_reports.schema)


def approx_distinct_counties_per_state(county_reports: DataFrame) -> DataFrame:
    return sketches.approx_distinct(county_reports, ["state"], "uid", out="approx_counties")


def approx_hot_states(county_reports: DataFrame, min_share: float = 0.05) -> DataFrame:
    return sketches.heavy_hitters(county_reports, "state", min_share)


def approx_state_confirmed_quantiles(county_reports: DataFrame) -> DataFrame:
    """Median and 90th percentile of current county confirmed totals per state on the last date."""
    last = county_reports.select(F.max("date")).scalar()
    current = latest_rows(county_reports.select("uid", "date", "received_at", "confirmed",
                                                "deaths", "state"))
    latest_day = current.filter((F.col("date") == last) & F.col("confirmed").isNotNull())
    return sketches.approx_quantiles(latest_day, ["state"], "confirmed", [0.5, 0.9],
                                     ["median_confirmed", "p90_confirmed"])


def county_incidence(county_reports: DataFrame, county_profile: DataFrame, days: int = 7) -> DataFrame:
    """Confirmed cases and the last week's new cases per 1,000 people, for every county and reported day.

    New cases are counted from the county's latest report at least ``days`` calendar days earlier,
    so a county need not report daily.  Each county-day's latest report counts.
    """
    known = latest_rows(county_reports.select("uid", "date", *COUNTY_PRECEDENCE)).filter(F.col("confirmed").isNotNull())
    earlier = Window.partitionBy("uid").orderBy(day_number("date")).rangeBetween(Window.unboundedPreceding, -days)
    new_cases = F.col("confirmed") - F.last("confirmed").over(earlier)
    return (known.select("uid", "date", "confirmed", new_cases.alias("new_cases_7d"))
            .join(county_profile.select("uid", "state", "population"), "uid", "left")
            .select("uid", "date", "state", "population", "confirmed", "new_cases_7d",
                    per_thousand("confirmed", "population").alias("confirmed_per_1000"),
                    per_thousand("new_cases_7d", "population", digits=None).alias("weekly_per_1000")))


def county_incidence_report(spark: SparkSession, county_reports: DataFrame, county_profile: DataFrame,
                            analytics_root: str) -> DataFrame:
    """Publish :func:`county_incidence`, replacing the previous copy, and return it as published."""
    publish(county_incidence(county_reports, county_profile), analytics_root, "county_incidence_report")
    return spark.read.parquet(report_path(analytics_root, "county_incidence_report"))


COUNTY_INCIDENCE_REPORT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY uid, date ORDER BY received_at DESC,
             confirmed DESC NULLS LAST, deaths DESC NULLS LAST) AS rn FROM county_reports),
k AS (SELECT uid, date, confirmed FROM r WHERE rn = 1 AND confirmed IS NOT NULL),
w AS (SELECT k.uid, k.date, k.confirmed, k.confirmed - e.confirmed AS new_cases_7d
      FROM k ASOF LEFT JOIN k e ON e.uid = k.uid AND e.date <= k.date - 7)
SELECT w.uid, w.date, state, population, w.confirmed, new_cases_7d,
  CAST(round(CAST(CAST(w.confirmed / nullif(population, 0) * 1000 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS confirmed_per_1000,
  new_cases_7d / nullif(population, 0) * 1000 AS weekly_per_1000
FROM w LEFT JOIN county_profile p ON p.uid = w.uid
"""

COUNTY_CURRENT_MERGE_SQL = """
SELECT uid, iso2, iso3, code3, fips, county, state, country, lat, lon, combined_key, date,
       confirmed, deaths, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY uid, date ORDER BY received_at DESC,
        confirmed DESC NULLS LAST, deaths DESC NULLS LAST, iso2 DESC NULLS LAST,
        iso3 DESC NULLS LAST, code3 DESC NULLS LAST, fips DESC NULLS LAST,
        county DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST,
        lat DESC NULLS LAST, lon DESC NULLS LAST, combined_key DESC NULLS LAST) AS rn
      FROM county_reports) AS r
WHERE rn = 1
"""

APPROX_DISTINCT_COUNTIES_PER_STATE_SQL = """
SELECT state, count(DISTINCT uid) AS approx_counties FROM county_reports GROUP BY state
"""
