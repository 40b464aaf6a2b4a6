"""Hand-built inputs for the semantics that are easy to get wrong."""

import datetime as dt

import pytest

from outbreak_lens.plans import enrich, infection, mortality, regional, sql_reports
from outbreak_lens.plans import totals, trends
from outbreak_lens.operators.skew import salted_sum
from outbreak_lens.sources.tables import GLOBAL_DAILY, stage

PANEL = ("date date, country string, confirmed bigint, deaths bigint, recovered bigint, "
         "active bigint, new_cases bigint, new_deaths bigint, new_recovered bigint, who_region string")
PROFILE = ("country string, continent string, population bigint, total_cases bigint, "
           "new_cases bigint, total_deaths bigint, new_deaths bigint, total_recovered bigint, "
           "new_recovered bigint, active_cases bigint")
GLOBAL = ("date date, confirmed bigint, deaths bigint, recovered bigint, active bigint, "
          "new_cases bigint, new_deaths bigint, new_recovered bigint, "
          "deaths_per_100_cases double, recovered_per_100_cases double")
D = dt.date


def panel(spark, rows):
    """rows: (date, country, confirmed, deaths, recovered, new_cases)"""
    return spark.createDataFrame(
        [(d, c, conf, dead, rec, conf - dead - rec, nc, 0, 0, "R") for d, c, conf, dead, rec, nc in rows],
        PANEL)


def profile(spark, rows):
    """rows: (country, continent, population, total_cases, total_deaths, total_recovered)"""
    return spark.createDataFrame(
        [(c, cont, pop, cases, 0, dead, 0, rec, 0, cases - dead - rec)
         for c, cont, pop, cases, dead, rec in rows], PROFILE)


def world(spark, rows):
    """rows: (date, recovered, new_cases, new_deaths)"""
    return spark.createDataFrame(
        [(d, 0, 0, rec, 0, nc, nd, 0, 0.0, 0.0) for d, rec, nc, nd in rows], GLOBAL)


def test_region_mapping_does_not_fan_out(spark):
    prof = profile(spark, [("A", "X", 1000, 10, 0, 0), ("B", "X", 1000, 30, 0, 0),
                           ("C", "Y", 1000, 1, 0, 0)])
    prov = spark.createDataFrame(
        [("p1", "A", 0.0, 0.0, D(2021, 3, 1), 0, 0, 0, 0, "R1"),
         ("p2", "A", 0.0, 0.0, D(2021, 3, 1), 0, 0, 0, 0, "R1"),
         ("p1", "A", 0.0, 0.0, D(2021, 3, 2), 0, 0, 0, 0, "R1"),
         ("q", "B", 0.0, 0.0, D(2021, 3, 1), 0, 0, 0, 0, "R1"),
         ("q", "C", 0.0, 0.0, D(2021, 3, 1), 0, 0, 0, 0, "R2")],
        "province string, country string, lat double, lon double, date date, confirmed bigint, "
        "deaths bigint, recovered bigint, active bigint, who_region string")
    out = [tuple(r) for r in infection.region_infection_ranking(prof, prov).collect()]
    assert out == [("R1", 40, 2000, 20.0), ("R2", 1, 1000, 1.0)]


def test_state_rollup_counts_rows_not_counties(spark):
    rows = [(1, "S", "c1", 10, 1), (1, "S", "c1", 20, 2), (2, "S", "Unknown", 5, None)]
    df = spark.createDataFrame(rows, "uid long, state string, county string, confirmed long, deaths long")
    df = df.selectExpr("*", "'L' AS country", "1.0 AS lat", "2.0 AS lon")
    (r,) = regional.state_rollup(df).collect()
    assert (r["county_records"], r["total_confirmed"], r["total_deaths"]) == (3, 35, 3)


def test_monthly_growth_across_a_year_boundary(spark):
    g = world(spark, [(D(2020, 12, 5), 0, 0, 10), (D(2021, 1, 5), 0, 0, 20),
                      (D(2021, 2, 5), 0, 0, 0), (D(2021, 3, 5), 0, 0, 5), (None, 0, 0, 99)])
    out = [(r["year"], r["month"], r["monthly_deaths"], r["growth_pct"])
           for r in trends.monthly_death_growth(g).collect()]
    assert out == [(2020, 12, 10, None), (2021, 1, 20, 100.0), (2021, 2, 0, -100.0), (2021, 3, 5, None)]


def test_totals_sum_running_counts(spark):
    p = panel(spark, [(D(2021, 3, i + 1), "A", c, 0, 0, 0) for i, c in enumerate([1, 3, 6])])
    assert totals.country_total_confirmed(p).collect()[0]["total_confirmed"] == 10


def test_zero_denominators(spark):
    p = panel(spark, [(D(2021, 3, 1), "Z", 0, 0, 0, 0)])
    assert mortality.daily_death_pct(p).collect()[0]["death_pct"] == 0.0
    assert totals.country_death_pct(p).collect()[0]["death_pct"] == 0.0
    assert mortality.global_death_pct(p).collect()[0]["death_pct"] is None
    sql_reports.register_views({"country_daily": p})
    assert sql_reports.sql_death_ranking(spark).collect()[0]["death_pct"] is None


@pytest.mark.parametrize("new_cases", [[5, 5, 5, 5], [7]])
def test_spike_days_without_spread_is_empty(spark, new_cases):
    g = world(spark, [(D(2021, 3, i + 1), 0, n, 0) for i, n in enumerate(new_cases)])
    assert trends.spike_days(g).collect() == []


def test_spike_threshold_is_on_the_rounded_score(spark):
    values = [0] * 30 + [100]
    g = world(spark, [(D(2021, 3, 1) + dt.timedelta(days=i), 0, n, 0) for i, n in enumerate(values)])
    (r,) = trends.spike_days(g).collect()
    assert r["date"] == D(2021, 3, 31) and r["z_score"] == 5.39


def test_highest_death_pct_breaks_ties_by_country_then_date(spark):
    p = panel(spark, [(D(2021, 3, 5), "B", 1, 1, 0, 0), (D(2021, 3, 2), "B", 1, 1, 0, 0),
                      (D(2021, 3, 9), "A", 1, 1, 0, 0), (D(2021, 3, 4), "A", 1, 1, 0, 0),
                      (D(2021, 3, 10), "A", 10, 1, 0, 0)])
    (r,) = mortality.highest_death_pct(p).collect()
    assert (r["country"], r["date"], r["death_pct"]) == ("A", D(2021, 3, 4), 100.0)


def test_peak_death_dates_returns_every_date_deadliest_first(spark):
    g = world(spark, [(D(2021, 3, 1), 0, 0, 5), (D(2021, 3, 2), 0, 0, 9), (D(2021, 3, 3), 0, 0, 7)])
    assert [r["new_deaths"] for r in trends.peak_death_dates(g).collect()] == [9, 7, 5]


def test_sql_rolling_frames_restart_at_the_cut_off(spark):
    p = panel(spark, [(D(2021, 4, 1), "A", 0, 0, 0, 100), (D(2021, 4, 2), "A", 0, 0, 0, 10),
                      (D(2021, 4, 3), "A", 0, 0, 0, 20)])
    sql_reports.register_views({"country_daily": p})
    out = [r["rolling_avg"] for r in sql_reports.sql_rolling_new_cases(spark).collect()]
    assert out == [10.0, 15.0]


def test_staging_keeps_dates_and_new_deaths_null(spark):
    raw = spark.createDataFrame([(None, 1, 1, 1, 1, None, None, 1, 1.0, 1.0)], GLOBAL)
    (r,) = stage(raw, GLOBAL_DAILY).collect()
    assert (r["date"], r["new_cases"], r["new_deaths"]) == (None, 0, None)


def test_exact_names_only(spark):
    p = panel(spark, [(D(2021, 3, 1), "A", 10, 1, 0, 0)])
    prof = profile(spark, [("A ", "X", 100, 10, 1, 0)])
    (r,) = mortality.continent_death_pct(p, prof).collect()
    assert r["continent"] is None and r["total_deaths"] == 1
    assert enrich.with_population(p, prof).count() == 0
    assert enrich.large_outbreaks_with_population(p, prof).count() == 0
    joined = enrich.with_profile(p, prof)
    assert joined.count() == 0 and joined.columns.count("country") == 1


@pytest.mark.parametrize("buckets", [1, 5, 64])
def test_salted_sum_equals_plain_sum_under_skew(spark, buckets):
    rows = [("hot", i % 7) for i in range(900)] + [(f"k{i % 9}", i) for i in range(90)]
    rows += [(None, 3), (None, None), ("all_null", None)]
    df = spark.createDataFrame(rows, "state string, confirmed long")
    got = {r["state"]: r["total"] for r in salted_sum(df, ["state"], "confirmed", buckets).collect()}
    want = {r["state"]: r["t"] for r in df.groupBy("state").agg({"confirmed": "sum"})
            .withColumnRenamed("sum(confirmed)", "t").collect()}
    assert got == want and got["all_null"] is None


def test_skew_summary(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), ("c",), ("c",)], "state string")
    (r,) = regional.state_skew_summary(df).collect()
    assert tuple(r) == (3, "a", "c", 2.0, 1.0, 1, 3)


def test_rankings_are_ordered(spark):
    prof = profile(spark, [(f"C{i:02d}", "X", 1000, i * 3 % 17, i, 0) for i in range(15)]
                   + [("Zero", "X", 0, 5, 5, 0)])
    top = [r["confirmed_per_1000"] for r in infection.top_infection_rate(prof).collect()]
    assert top == sorted(top, reverse=True) and len(top) == 10
    per_capita = [r["deaths_per_capita"] for r in mortality.top_deaths_per_capita(prof).collect()]
    assert per_capita == sorted(per_capita, reverse=True) and None not in per_capita


def test_province_coordinate_conflicts(spark):
    from outbreak_lens.plans import quality
    rows = [("p", "A", 1.0, 2.0), ("p", "A", 1.0, 2.0), ("p", "A", 1.5, 2.0), ("p", "A", None, 9.0),
            (None, "B", 3.0, 3.0), (None, "B", 3.0, 4.0), ("q", "A", 5.0, 5.0)]
    df = spark.createDataFrame(rows, "province string, country string, lat double, lon double")
    out = {(r["country"], r["province"]): tuple(r)[2:] for r in quality.province_coordinate_conflicts(df).collect()}
    assert out == {("A", "p"): (2, 1.0, 1.5, 2.0, 2.0), ("B", None): (2, 3.0, 3.0, 3.0, 4.0)}
