"""Data-quality audits: repeated reports, flow/stock drift, cross-source reconciliation, name drift.

These run on the raw tables: cleaning would hide exactly what they look for.  Every audit is
built from grouped aggregates and equi-joins on keys made unique by those aggregates, so a key
repeated many times is reduced map-side before any shuffle and no join can fan out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outbreak_lens.functions import day_number, per_thousand, percent, percent_change, utc_day
from outbreak_lens.operators.merge import latest_rows
from outbreak_lens.plans.mortality import STAGED_COUNTRY_DAILY_SQL, STAGED_COUNTRY_PROFILE_SQL


def duplicate_report_audit(country_daily: DataFrame) -> DataFrame:
    """(country, date) keys reported more than once, with the number of distinct copies.

    Identical rows are first collapsed with their multiplicity (NULLs compare equal in a
    grouping), then counted per key.
    """
    copies = country_daily.groupBy(*country_daily.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = copies.groupBy("country", "date").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return (per_key.filter(F.col("n_rows") > 1)
            .withColumn("conflicting", F.col("n_distinct") > 1))


def flow_stock_consistency(country_daily: DataFrame) -> DataFrame:
    """Country-days whose reported new cases differ from the change in confirmed since the previous calendar day."""
    daily = (country_daily
             .dropna(subset=["country", "date", "confirmed", "new_cases"])
             .groupBy("country", "date")
             .agg(F.max("confirmed").alias("confirmed_d"), F.max("new_cases").alias("reported")))
    day_before = Window.partitionBy("country").orderBy(day_number("date")).rangeBetween(-1, -1)
    with_prior = (daily.withColumn("confirmed_prev", F.max("confirmed_d").over(day_before))
                  .filter(F.col("confirmed_prev").isNotNull()))
    return (with_prior.select(
        "country", "date",
        F.col("reported").alias("reported_new_cases"),
        (F.col("confirmed_d") - F.col("confirmed_prev")).alias("confirmed_change"))
        .withColumn("difference", F.col("reported_new_cases") - F.col("confirmed_change"))
        .filter(F.col("difference") != 0))


def panel_global_reconciliation(country_daily: DataFrame, global_daily: DataFrame) -> DataFrame:
    """Per date, the panel's summed daily flows next to the separately reported world series."""
    panel = (country_daily.filter(F.col("date").isNotNull()).groupBy("date")
             .agg(F.sum("new_cases").alias("panel_new_cases"),
                  F.sum("new_deaths").alias("panel_new_deaths")))
    world = (global_daily.filter(F.col("date").isNotNull()).groupBy("date")
             .agg(F.sum("new_cases").alias("global_new_cases"),
                  F.sum("new_deaths").alias("global_new_deaths")))
    return (panel.join(world, "date", "full")
            .select("date", "panel_new_cases", "global_new_cases", "panel_new_deaths",
                    "global_new_deaths",
                    (F.col("panel_new_cases") - F.col("global_new_cases")).alias("gap_new_cases")))


def snapshot_panel_reconciliation(country_latest: DataFrame, country_daily: DataFrame) -> DataFrame:
    """Snapshot countries whose confirmed count is missing from, or differs from, the panel's last day."""
    last_date = country_daily.select(F.max("date")).scalar()
    panel = (country_daily.filter(F.col("date") == last_date).groupBy("country")
             .agg(F.max("confirmed").alias("panel_confirmed")))
    snapshot = country_latest.select("country", F.col("confirmed").alias("snapshot_confirmed"))
    joined = snapshot.join(panel, "country", "left")
    return (joined.filter(F.col("panel_confirmed").isNull()
                          | (F.col("panel_confirmed") != F.col("snapshot_confirmed")))
            .select("country", "snapshot_confirmed", "panel_confirmed",
                    last_date.alias("last_date")))


def unmatched_country_keys(country_daily: DataFrame, country_profile: DataFrame) -> DataFrame:
    """Panel countries with no exact profile, and the profile they match once trimmed and lower-cased."""
    panel = (country_daily.filter(F.col("country").isNotNull()).groupBy("country")
             .agg(F.count(F.lit(1)).alias("panel_rows")))
    unmatched = panel.join(country_profile.select("country"), "country", "left_anti")
    near = (country_profile.select(F.lower(F.trim("country")).alias("__k"),
                                   F.col("country").alias("__p"))
            .groupBy("__k").agg(F.min("__p").alias("near_match")))
    return (unmatched.withColumn("__k", F.lower(F.trim("country")))
            .join(near, "__k", "left")
            .select("country", "panel_rows", "near_match"))


def region_daily_rollup(country_daily: DataFrame) -> DataFrame:
    """Per (WHO region, date): daily flows, running totals and the death percentage, from staged rows."""
    return (country_daily.groupBy("who_region", "date")
            .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
                 F.sum("confirmed").alias("total_confirmed"), F.sum("deaths").alias("total_deaths"))
            .withColumn("death_pct", percent("total_deaths", "total_confirmed")))


def country_report_card(country_profile: DataFrame, country_daily: DataFrame) -> DataFrame:
    """One row per country in both staged tables: profile rates and the panel's peak day of new cases.

    The peak is a ``max`` over (new_cases, has a date, -day number), so the earliest dated row
    wins among equal peaks and the result is NULL only when just undated rows hold the peak.
    """
    peak = F.max(F.struct(F.col("new_cases").alias("v"), F.col("date").isNotNull().alias("dated"),
                          (-day_number("date")).alias("neg_day")))
    panel = country_daily.groupBy("country").agg(
        F.count(F.lit(1)).alias("panel_rows"), peak.alias("__peak"))
    profile = country_profile.select(
        "country", "population",
        per_thousand("total_cases", "population").alias("confirmed_per_1000"),
        percent("total_recovered", "total_cases").alias("recovery_pct"))
    return (profile.join(panel, "country", "inner")
            .select("country", "population", "confirmed_per_1000", "recovery_pct", "panel_rows",
                    F.col("__peak.v").alias("peak_new_cases"),
                    F.when(F.col("__peak.dated"), F.date_from_unix_date(-F.col("__peak.neg_day")))
                    .alias("peak_date")))


def county_late_arrivals(county_reports: DataFrame) -> DataFrame:
    """Per state: how many county reports land more than a day after their report date."""
    lag = (utc_day("received_at") - day_number("date")).alias("lag_days")
    with_lag = county_reports.select("state", lag)
    late = F.count_if(F.col("lag_days") > 1)
    return (with_lag.groupBy("state")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("lag_days") <= 1).alias("on_time"),
                 late.alias("late"),
                 F.max("lag_days").cast("int").alias("max_lag_days"))
            .withColumn("late_share", F.col("late") / F.col("n_rows")))


def state_daily_new_cases(county_reports: DataFrame) -> DataFrame:
    """Daily new cases and deaths per state from county running totals, using each county-day's latest report.

    Current rows are unique per (uid, date), so a window over a county's days holds at most one
    row for the previous day, and each county appears at most once per (state, date): the row
    count is the number of distinct reporting counties.
    """
    current = latest_rows(county_reports.select("uid", "date", "received_at", "confirmed",
                                                "deaths", "state"))
    day_before = Window.partitionBy("uid").orderBy(day_number("date")).rangeBetween(-1, -1)
    changes = (current.dropna(subset=["uid", "date"])
               .withColumn("__before", F.first(F.struct("confirmed", "deaths")).over(day_before))
               .filter(F.col("__before").isNotNull())
               .select("state", "date",
                       (F.col("confirmed") - F.col("__before.confirmed")).alias("new_cases"),
                       (F.col("deaths") - F.col("__before.deaths")).alias("new_deaths")))
    return changes.groupBy("state", "date").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("reporting_counties"))


def province_country_reconciliation(province_daily: DataFrame, country_daily: DataFrame) -> DataFrame:
    """(country, date) keys where summed province confirmed differs from the panel's own figure."""
    provinces = (province_daily.filter(F.col("date").isNotNull()).groupBy("country", "date")
                 .agg(F.sum("confirmed").alias("province_confirmed")))
    panel = (country_daily.filter(F.col("date").isNotNull()).groupBy("country", "date")
             .agg(F.max("confirmed").alias("panel_confirmed")))
    joined = provinces.join(panel, ["country", "date"], "left")
    return (joined.filter(~F.col("province_confirmed").eqNullSafe(F.col("panel_confirmed")))
            .withColumn("gap", F.col("province_confirmed") - F.col("panel_confirmed")))


DUPLICATE_REPORT_AUDIT_SQL = """
WITH k AS (
  SELECT country, date, count(*) AS n_rows,
         count(DISTINCT (date, country, confirmed, deaths, recovered, active, new_cases, new_deaths,
                         new_recovered, who_region)) AS n_distinct
  FROM country_daily GROUP BY country, date)
SELECT country, date, n_rows, n_distinct, n_distinct > 1 AS conflicting FROM k WHERE n_rows > 1
"""

FLOW_STOCK_CONSISTENCY_SQL = """
WITH d AS (
  SELECT country, date, max(confirmed) AS c, max(new_cases) AS r FROM country_daily
  WHERE date IS NOT NULL AND confirmed IS NOT NULL AND new_cases IS NOT NULL
  GROUP BY country, date)
SELECT cur.country, cur.date, cur.r AS reported_new_cases, cur.c - prev.c AS confirmed_change,
       cur.r - (cur.c - prev.c) AS difference
FROM d cur JOIN d prev ON cur.country = prev.country AND prev.date = cur.date - INTERVAL 1 DAY
WHERE cur.r <> cur.c - prev.c
"""

PANEL_GLOBAL_RECONCILIATION_SQL = """
WITH p AS (SELECT date, CAST(sum(new_cases) AS BIGINT) AS pc, CAST(sum(new_deaths) AS BIGINT) AS pd
           FROM country_daily WHERE date IS NOT NULL GROUP BY date),
g AS (SELECT date, CAST(sum(new_cases) AS BIGINT) AS gc, CAST(sum(new_deaths) AS BIGINT) AS gd
      FROM global_daily WHERE date IS NOT NULL GROUP BY date)
SELECT coalesce(p.date, g.date) AS date, p.pc AS panel_new_cases, g.gc AS global_new_cases,
       p.pd AS panel_new_deaths, g.gd AS global_new_deaths, p.pc - g.gc AS gap_new_cases
FROM p FULL OUTER JOIN g ON p.date = g.date
"""

SNAPSHOT_PANEL_RECONCILIATION_SQL = """
WITH l AS (SELECT max(date) AS last_date FROM country_daily),
p AS (SELECT country, max(confirmed) AS panel_confirmed FROM country_daily, l
      WHERE date = l.last_date GROUP BY country)
SELECT s.country, s.confirmed AS snapshot_confirmed, p.panel_confirmed, l.last_date
FROM country_latest s CROSS JOIN l LEFT JOIN p ON s.country = p.country
WHERE p.panel_confirmed IS NULL OR p.panel_confirmed <> s.confirmed
"""

UNMATCHED_COUNTRY_KEYS_SQL = """
WITH p AS (SELECT country, count(*) AS panel_rows FROM country_daily WHERE country IS NOT NULL GROUP BY country),
u AS (SELECT * FROM p WHERE country NOT IN (SELECT country FROM country_profile WHERE country IS NOT NULL)),
n AS (SELECT lower(trim(country)) AS k, min(country) AS near_match FROM country_profile GROUP BY 1)
SELECT u.country, u.panel_rows, n.near_match FROM u LEFT JOIN n ON lower(trim(u.country)) = n.k
"""

REGION_DAILY_ROLLUP_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL})
SELECT who_region, date, CAST(sum(new_cases) AS BIGINT) AS new_cases,
  CAST(sum(new_deaths) AS BIGINT) AS new_deaths, CAST(sum(confirmed) AS BIGINT) AS total_confirmed,
  CAST(sum(deaths) AS BIGINT) AS total_deaths,
  CAST(round(CAST(CAST(sum(deaths) / nullif(sum(confirmed), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS death_pct
FROM cd GROUP BY who_region, date
"""

COUNTRY_REPORT_CARD_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL}), cp AS ({STAGED_COUNTRY_PROFILE_SQL}),
pk AS (SELECT country, count(*) AS panel_rows, max(new_cases) AS peak_new_cases FROM cd GROUP BY country),
pd AS (SELECT cd.country, min(cd.date) AS peak_date FROM cd JOIN pk ON cd.country = pk.country
       AND cd.new_cases = pk.peak_new_cases GROUP BY cd.country)
SELECT cp.country, cp.population,
  CAST(round(CAST(CAST(cp.total_cases / nullif(cp.population, 0) * 1000 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS confirmed_per_1000,
  CAST(round(CAST(CAST(cp.total_recovered / nullif(cp.total_cases, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS recovery_pct,
  pk.panel_rows, pk.peak_new_cases, pd.peak_date
FROM cp JOIN pk ON cp.country = pk.country JOIN pd ON pd.country = pk.country
"""

COUNTY_LATE_ARRIVALS_SQL = """
WITH l AS (SELECT state, CAST(CAST(received_at AT TIME ZONE 'UTC' AS DATE) - date AS INTEGER) AS lag_days
           FROM county_reports)
SELECT state, count(*) AS n_rows, count(*) FILTER (WHERE lag_days <= 1) AS on_time,
  count(*) FILTER (WHERE lag_days > 1) AS late, max(lag_days) AS max_lag_days,
  (count(*) FILTER (WHERE lag_days > 1)) / count(*) AS late_share
FROM l GROUP BY state
"""

STATE_DAILY_NEW_CASES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY uid, date ORDER BY received_at DESC,
         confirmed DESC NULLS LAST, deaths DESC NULLS LAST, state DESC) AS rn FROM county_reports),
c AS (SELECT uid, date, state, confirmed, deaths FROM r WHERE rn = 1)
SELECT cur.state, cur.date, CAST(sum(cur.confirmed - prev.confirmed) AS BIGINT) AS new_cases,
  CAST(sum(cur.deaths - prev.deaths) AS BIGINT) AS new_deaths, count(DISTINCT cur.uid) AS reporting_counties
FROM c cur JOIN c prev ON cur.uid = prev.uid AND prev.date = cur.date - INTERVAL 1 DAY
GROUP BY cur.state, cur.date
"""

PROVINCE_COUNTRY_RECONCILIATION_SQL = """
WITH p AS (SELECT country, date, CAST(sum(confirmed) AS BIGINT) AS province_confirmed FROM province_daily
           WHERE date IS NOT NULL GROUP BY country, date),
c AS (SELECT country, date, max(confirmed) AS panel_confirmed FROM country_daily
      WHERE date IS NOT NULL GROUP BY country, date)
SELECT p.country, p.date, p.province_confirmed, c.panel_confirmed,
       p.province_confirmed - c.panel_confirmed AS gap
FROM p LEFT JOIN c ON p.country = c.country AND p.date = c.date
WHERE p.province_confirmed IS DISTINCT FROM c.panel_confirmed
"""


def county_reporting_gaps(county_reports: DataFrame) -> DataFrame:
    """Runs of calendar days with no report between a county's first and last report date.

    One row per gap: the county, its state on the first day after the gap (latest report of
    that day), the first and last missing day and the number of missing days.  Built from the
    distinct (uid, date) pairs, so each county's series has at most one row per calendar day.
    """
    days = latest_rows(county_reports.select("uid", "date", "received_at", "confirmed", "deaths",
                                             "state")).select("uid", "date", "state")
    prior = F.lag("date").over(Window.partitionBy("uid").orderBy("date"))
    with_prior = days.withColumn("__prior", prior)
    gaps = with_prior.filter(F.datediff("date", "__prior") > 1)
    return gaps.select(
        "uid", "state", F.date_add("__prior", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "__prior") - 1).alias("missing_days"))


COUNTY_REPORTING_GAPS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY uid, date ORDER BY received_at DESC,
         confirmed DESC NULLS LAST, deaths DESC NULLS LAST, state DESC) AS rn FROM county_reports),
c AS (SELECT uid, date, state FROM r WHERE rn = 1),
l AS (SELECT uid, date, state, lag(date) OVER (PARTITION BY uid ORDER BY date) AS prior FROM c)
SELECT uid, state, CAST(prior + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(date - INTERVAL 1 DAY AS DATE) AS gap_end, CAST(date - prior - 1 AS INTEGER) AS missing_days
FROM l WHERE date - prior > 1
"""


def state_weekly_growth(county_reports: DataFrame, origin: dt.date | None = None,
                        days: int = 7) -> DataFrame:
    """Per state and seven-day window: new cases from current county rows and growth over the previous window.

    Windows are aligned to ``origin`` (default 2021-03-01).  The previous window is found by an
    equi-join on (state, window start - 7 days), so a window without a predecessor gets NULL;
    ``days_covered`` counts the days with new cases known.  Growth is NULL when either value is
    NULL, either window is only partly covered, or the previous window had 0 new cases.
    """
    origin = origin or dt.date(2021, 3, 1)
    daily = state_daily_new_cases(county_reports)
    offset = F.floor(F.datediff("date", F.lit(origin)) / F.lit(days)) * F.lit(days)
    weekly = (daily.withColumn("window_start", F.date_add(F.lit(origin), offset.cast("int")))
              .groupBy("state", "window_start")
              .agg(F.sum("new_cases").alias("new_cases"), F.count(F.lit(1)).cast("int").alias("days_covered")))
    previous = weekly.select("state", F.date_add("window_start", days).alias("window_start"),
                             F.col("new_cases").alias("previous_new_cases"),
                             F.col("days_covered").alias("__before"))
    whole = F.least("days_covered", F.coalesce("__before", F.lit(0))) == days
    return (weekly.join(previous, ["state", "window_start"], "left")
            .withColumn("growth_pct", F.when(whole, percent_change("new_cases", "previous_new_cases")))
            .drop("__before"))


def province_coordinate_conflicts(province_daily: DataFrame) -> DataFrame:
    """Places (country, province; NULL province is the whole country) reported at more than one position.

    Rows without both coordinates are ignored.  Distinct positions are counted after a
    map-side-combined distinct over (country, province, lat, lon).
    """
    positions = (province_daily.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                 .select("country", "province", "lat", "lon").distinct())
    return (positions.groupBy("country", "province")
            .agg(F.count(F.lit(1)).alias("n_positions"),
                 F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                 F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"))
            .filter(F.col("n_positions") > 1))


STATE_WEEKLY_GROWTH_SQL = f"""
WITH d AS ({STATE_DAILY_NEW_CASES_SQL}),
w AS (SELECT state, DATE '2021-03-01' + CAST(floor((date - DATE '2021-03-01') / 7) * 7 AS INTEGER) AS window_start,
             CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(count(*) AS INTEGER) AS days_covered
      FROM d GROUP BY 1, 2)
SELECT cur.state, cur.window_start, cur.new_cases, cur.days_covered, prev.new_cases AS previous_new_cases,
  CASE WHEN cur.days_covered = 7 AND prev.days_covered = 7 THEN CAST(round(CAST(CAST((cur.new_cases - prev.new_cases) / nullif(prev.new_cases, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END AS growth_pct
FROM w cur LEFT JOIN w prev ON prev.state = cur.state AND prev.window_start = cur.window_start - 7
"""

PROVINCE_COORDINATE_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT country, province, lat, lon FROM province_daily
           WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT country, province, count(*) AS n_positions, min(lat) AS min_lat, max(lat) AS max_lat,
       min(lon) AS min_lon, max(lon) AS max_lon
FROM p GROUP BY country, province HAVING count(*) > 1
"""


def county_case_doubling_time(county_reports: DataFrame) -> DataFrame:
    """Per county: days since its running confirmed total was last at most half of its latest value.

    Uses each county-day's latest report.  The latest value is the county's last dated report
    with a confirmed count; counties whose latest count is 0 are left out, and the doubling time
    is NULL when no earlier report was at or below half.  One row per county (uid).
    """
    current = latest_rows(county_reports.select("uid", "date", "received_at", "confirmed",
                                                "deaths", "state")).filter(F.col("confirmed").isNotNull())
    latest = F.max(F.struct("date", "confirmed", "state")).over(Window.partitionBy("uid"))
    days = (current.withColumn("__last", latest)
            .select("uid", "date", "confirmed", F.col("__last.state").alias("state"),
                    F.col("__last.date").alias("last_date"),
                    F.col("__last.confirmed").alias("last_confirmed"))
            .filter(F.col("last_confirmed") > 0))
    at_half = (F.col("date") < F.col("last_date")) & (F.col("confirmed") * 2 <= F.col("last_confirmed"))
    return (days.groupBy("uid", "state", "last_date", "last_confirmed")
            .agg(F.max(F.when(at_half, F.col("date"))).alias("half_date"))
            .select("uid", "state", "last_date", "last_confirmed", "half_date",
                    F.datediff("last_date", "half_date").alias("doubling_days")))


COUNTY_CASE_DOUBLING_TIME_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY uid, date ORDER BY received_at DESC,
         confirmed DESC NULLS LAST, deaths DESC NULLS LAST, state DESC) AS rn FROM county_reports),
c AS (SELECT uid, date, state, confirmed FROM r WHERE rn = 1 AND confirmed IS NOT NULL),
l AS (SELECT uid, arg_max(state, date) AS state, max(date) AS last_date,
             arg_max(confirmed, date) AS last_confirmed FROM c GROUP BY uid),
h AS (SELECT c.uid, max(c.date) AS half_date FROM c JOIN l ON c.uid = l.uid
      WHERE c.date < l.last_date AND c.confirmed * 2 <= l.last_confirmed GROUP BY c.uid)
SELECT l.uid, l.state, l.last_date, l.last_confirmed, h.half_date,
       CAST(l.last_date - h.half_date AS INTEGER) AS doubling_days
FROM l LEFT JOIN h ON l.uid = h.uid
WHERE l.last_confirmed > 0
"""
