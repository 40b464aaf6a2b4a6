"""Tests and hospital beds per state, from counties that report irregularly.

A county-day can be re-sent; its latest-received report counts, chosen by an aggregate that Spark
combines map-side.  Every later step works on at most one row per county and calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outbreak_lens.functions import day_number, percent
from outbreak_lens.operators.merge import latest_rows

BED_COUNTS = ("staffed_beds", "occupied_beds", "outbreak_patients")
TEST_COUNTS = ("tests_performed", "tests_positive")


def complete_county_days(county_care_daily: DataFrame, counts: tuple[str, ...]) -> DataFrame:
    """(uid, date, ``counts``) of each county-day's latest report, where that report has all the counts."""
    reports = county_care_daily.select("uid", "date", "received_at", *counts)
    return latest_rows(reports, precedence=("received_at", *counts)).drop("received_at").dropna()


def _with_state(county_days: DataFrame, county_profile: DataFrame) -> DataFrame:
    return county_days.join(county_profile.select("uid", "state"), "uid", "left").drop("uid")


def state_hospital_load(county_care_daily: DataFrame, county_profile: DataFrame, valid_days: int = 7) -> DataFrame:
    """Beds staffed, occupied and taken by outbreak patients per state, on every date of the care table.

    A county's report holds until its next one, for at most ``valid_days`` calendar days, the
    report's own included.  Each report thus becomes an interval that adds its counts to the
    state's totals on its first day and takes them off after its last; running sums over a
    state's days give the totals, so no report is copied to the days it covers.
    """
    reports = complete_county_days(county_care_daily, BED_COUNTS)
    following = F.lead("date").over(Window.partitionBy("uid").orderBy("date"))
    held = _with_state(
        reports.withColumn("until", F.least(following, F.date_add("date", valid_days))), county_profile)
    totals = ("counties", *BED_COUNTS)
    ends = F.explode(F.array(F.struct(F.col("date"), F.lit(1).alias("sign")),
                             F.struct(F.col("until").alias("date"), F.lit(-1).alias("sign")))).alias("end")
    changes = (held.select("state", F.lit(1).alias("counties"), *BED_COUNTS, ends)
               .groupBy("state", F.col("end.date").alias("since"))
               .agg(*[F.sum(F.col(c) * F.col("end.sign")).alias(c) for c in totals]))
    by_day = Window.partitionBy("state").orderBy("since")
    levels = changes.select("state", "since", F.lead("since").over(by_day).alias("until"),
                            *[F.sum(c).over(by_day).alias(c) for c in totals])
    days = F.sequence("since", F.date_sub("until", 1))
    return (levels.where("counties > 0")
            .select("state", F.explode(days).alias("date"), *totals)
            .join(county_care_daily.select("date").distinct(), "date", "left_semi")
            .select("state", "date", *totals,
                    percent("occupied_beds", "staffed_beds").alias("occupancy_pct"),
                    percent("outbreak_patients", "staffed_beds").alias("outbreak_pct")))


def state_test_positivity(county_care_daily: DataFrame, county_profile: DataFrame, days: int = 7) -> DataFrame:
    """Share of tests that were positive per state, over the ``days`` calendar days up to each reported date.

    It is a ratio of sums: a county counts with its tests, not with its own share.  Days on which
    a state has no report add nothing and get no row.
    """
    reports = _with_state(complete_county_days(county_care_daily, TEST_COUNTS), county_profile)
    daily = reports.groupBy("state", "date").agg(*[F.sum(c).alias(c) for c in TEST_COUNTS])
    recent = Window.partitionBy("state").orderBy(day_number("date")).rangeBetween(-(days - 1), 0)
    return (daily.select("state", "date", F.sum("tests_performed").over(recent).alias("tests_7d"),
                         F.sum("tests_positive").over(recent).alias("positives_7d"))
            .withColumn("positivity_pct", percent("positives_7d", "tests_7d")))


STATE_HOSPITAL_LOAD_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY uid, date ORDER BY received_at DESC, staffed_beds DESC NULLS LAST,
         occupied_beds DESC NULLS LAST, outbreak_patients DESC NULLS LAST) AS rn FROM county_care_daily),
k AS (SELECT uid, date, staffed_beds, occupied_beds, outbreak_patients FROM r
      WHERE rn = 1 AND staffed_beds IS NOT NULL AND occupied_beds IS NOT NULL AND outbreak_patients IS NOT NULL),
d AS (SELECT DISTINCT date FROM county_care_daily),
c AS (
  SELECT d.date, k.uid, arg_max(k.staffed_beds, k.date) AS s, arg_max(k.occupied_beds, k.date) AS o,
         arg_max(k.outbreak_patients, k.date) AS p
  FROM d JOIN k ON k.date BETWEEN d.date - 6 AND d.date GROUP BY d.date, k.uid)
SELECT state, date, count(*) AS counties, CAST(sum(s) AS BIGINT) AS staffed_beds,
  CAST(sum(o) AS BIGINT) AS occupied_beds, CAST(sum(p) AS BIGINT) AS outbreak_patients,
  CAST(round(CAST(CAST(sum(o) / nullif(sum(s), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS occupancy_pct,
  CAST(round(CAST(CAST(sum(p) / nullif(sum(s), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS outbreak_pct
FROM c LEFT JOIN county_profile USING (uid) GROUP BY state, date
"""

STATE_TEST_POSITIVITY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY uid, date ORDER BY received_at DESC, tests_performed DESC NULLS LAST,
         tests_positive DESC NULLS LAST) AS rn FROM county_care_daily),
k AS (SELECT state, date, tests_performed AS t, tests_positive AS p FROM r LEFT JOIN county_profile USING (uid)
      WHERE rn = 1 AND tests_performed IS NOT NULL AND tests_positive IS NOT NULL),
d AS (SELECT DISTINCT state, date FROM k),
s AS (SELECT d.state, d.date, CAST(sum(t) AS BIGINT) AS tests_7d, CAST(sum(p) AS BIGINT) AS positives_7d
      FROM d JOIN k ON k.state IS NOT DISTINCT FROM d.state AND k.date BETWEEN d.date - 6 AND d.date
      GROUP BY d.state, d.date)
SELECT *, CAST(round(CAST(CAST(positives_7d / nullif(tests_7d, 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2)
               AS DOUBLE) AS positivity_pct FROM s
"""
