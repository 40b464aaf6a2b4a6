"""Runnable reports: each function takes a SparkSession and the folder of raw tables.

``raw_root`` holds one Parquet dataset per raw table (``country_daily.parquet`` and so on).
Batch reports stage their inputs on the fly (a single projection over the scan, so filters
and column pruning still reach Parquet) and return a lazy DataFrame.  Jobs that must leave
files behind write under :func:`outbreak_lens.session.run_root`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_lens.plans import enrich, infection, mortality, recovery, regional, totals, trends
from outbreak_lens.plans import care, county, county_series, curation, epidemic, ingest, jobs, nearby, quality, quality_gate, revisions, sql_reports
from outbreak_lens.session import run_root
from outbreak_lens.sources import layout
from outbreak_lens.sources.tables import COUNTRY_DAILY, STAGED_TABLES, read_raw, read_staged, stage


def _staged(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_staged(spark, root, name)


# Mortality

def daily_death_pct(spark: SparkSession, raw_root: str) -> DataFrame:
    return mortality.daily_death_pct(_staged(spark, raw_root, "country_daily"))


def global_death_pct(spark: SparkSession, raw_root: str) -> DataFrame:
    return mortality.global_death_pct(_staged(spark, raw_root, "country_daily"))


def continent_death_pct(spark: SparkSession, raw_root: str) -> DataFrame:
    return mortality.continent_death_pct(_staged(spark, raw_root, "country_daily"),
                                         _staged(spark, raw_root, "country_profile"))


def highest_death_pct(spark: SparkSession, raw_root: str) -> DataFrame:
    return mortality.highest_death_pct(_staged(spark, raw_root, "country_daily"))


def top_deaths_per_capita(spark: SparkSession, raw_root: str) -> DataFrame:
    return mortality.top_deaths_per_capita(_staged(spark, raw_root, "country_profile"))


def lagged_case_fatality(spark: SparkSession, raw_root: str) -> DataFrame:
    return mortality.lagged_case_fatality(_staged(spark, raw_root, "country_daily"))


# Infection

def cases_per_1000(spark: SparkSession, raw_root: str) -> DataFrame:
    return infection.cases_per_1000(_staged(spark, raw_root, "country_profile"))


def top_infection_rate(spark: SparkSession, raw_root: str) -> DataFrame:
    return infection.top_infection_rate(_staged(spark, raw_root, "country_profile"))


def region_infection_ranking(spark: SparkSession, raw_root: str) -> DataFrame:
    return infection.region_infection_ranking(_staged(spark, raw_root, "country_profile"),
                                              _staged(spark, raw_root, "province_daily"))


# Recovery

def recovery_pct(spark: SparkSession, raw_root: str) -> DataFrame:
    return recovery.recovery_pct(_staged(spark, raw_root, "country_profile"))


def global_rolling_recovered(spark: SparkSession, raw_root: str) -> DataFrame:
    return recovery.global_rolling_recovered(_staged(spark, raw_root, "global_daily"))


def recovery_growth(spark: SparkSession, raw_root: str) -> DataFrame:
    return recovery.recovery_growth(_staged(spark, raw_root, "country_daily"))


def peak_recovery_day(spark: SparkSession, raw_root: str) -> DataFrame:
    return recovery.peak_recovery_day(_staged(spark, raw_root, "country_daily"))


def country_rolling_recovered(spark: SparkSession, raw_root: str) -> DataFrame:
    return recovery.country_rolling_recovered(_staged(spark, raw_root, "country_daily"))


# Global trends

def running_avg_new_cases(spark: SparkSession, raw_root: str) -> DataFrame:
    return trends.running_avg_new_cases(_staged(spark, raw_root, "global_daily"))


def spike_days(spark: SparkSession, raw_root: str) -> DataFrame:
    return trends.spike_days(_staged(spark, raw_root, "global_daily"))


def peak_death_dates(spark: SparkSession, raw_root: str) -> DataFrame:
    return trends.peak_death_dates(_staged(spark, raw_root, "global_daily"))


def monthly_death_growth(spark: SparkSession, raw_root: str) -> DataFrame:
    return trends.monthly_death_growth(_staged(spark, raw_root, "global_daily"))


# County drill-down

def state_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    return regional.state_rollup(_staged(spark, raw_root, "county_reports"))


def top_affected_states(spark: SparkSession, raw_root: str) -> DataFrame:
    return regional.top_affected_states(_staged(spark, raw_root, "county_reports"))


def state_skew_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    return regional.state_skew_summary(_staged(spark, raw_root, "county_reports"))


def key_frequencies(spark: SparkSession, raw_root: str) -> DataFrame:
    return regional.key_frequencies(_staged(spark, raw_root, "county_reports"))


def salted_sum(spark: SparkSession, raw_root: str) -> DataFrame:
    return regional.salted_state_confirmed(_staged(spark, raw_root, "county_reports"))


# Per-country totals

def country_total_confirmed(spark: SparkSession, raw_root: str) -> DataFrame:
    return totals.country_total_confirmed(_staged(spark, raw_root, "country_daily"))


def country_total_deaths(spark: SparkSession, raw_root: str) -> DataFrame:
    return totals.country_total_deaths(_staged(spark, raw_root, "country_daily"))


def country_death_pct(spark: SparkSession, raw_root: str) -> DataFrame:
    return totals.country_death_pct(_staged(spark, raw_root, "country_daily"))


# SQL surface

def _register_staged_views(spark: SparkSession, raw_root: str) -> None:
    sql_reports.register_views({s.name: _staged(spark, raw_root, s.name) for s in STAGED_TABLES})


def sql_top_confirmed(spark: SparkSession, raw_root: str) -> DataFrame:
    _register_staged_views(spark, raw_root)
    return sql_reports.sql_top_confirmed(spark)


def sql_death_ranking(spark: SparkSession, raw_root: str) -> DataFrame:
    _register_staged_views(spark, raw_root)
    return sql_reports.sql_death_ranking(spark)


def sql_rolling_new_cases(spark: SparkSession, raw_root: str) -> DataFrame:
    _register_staged_views(spark, raw_root)
    return sql_reports.sql_rolling_new_cases(spark)


# Enrichment

def with_population(spark: SparkSession, raw_root: str) -> DataFrame:
    return enrich.with_population(_staged(spark, raw_root, "country_daily"),
                                  _staged(spark, raw_root, "country_profile"))


def large_outbreaks_with_population(spark: SparkSession, raw_root: str) -> DataFrame:
    # A NULL count stages as 0, which is never above the threshold, so the threshold can be
    # applied to the raw column, where Parquet can use it to skip row groups.
    panel = stage(read_raw(spark, raw_root, "country_daily").filter(F.col("confirmed") > 1000),
                  COUNTRY_DAILY)
    return enrich.large_outbreaks_with_population(panel, _staged(spark, raw_root, "country_profile"))


def with_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    return enrich.with_profile(_staged(spark, raw_root, "country_daily"),
                               _staged(spark, raw_root, "country_profile"))


# Data quality (raw tables, except where a staged input is part of the definition)

def duplicate_report_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.duplicate_report_audit(read_raw(spark, raw_root, "country_daily"))


def flow_stock_consistency(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.flow_stock_consistency(read_raw(spark, raw_root, "country_daily"))


def panel_global_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.panel_global_reconciliation(read_raw(spark, raw_root, "country_daily"),
                                               read_raw(spark, raw_root, "global_daily"))


def snapshot_panel_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.snapshot_panel_reconciliation(read_raw(spark, raw_root, "country_latest"),
                                                 read_raw(spark, raw_root, "country_daily"))


def unmatched_country_keys(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.unmatched_country_keys(read_raw(spark, raw_root, "country_daily"),
                                          read_raw(spark, raw_root, "country_profile"))


def region_daily_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.region_daily_rollup(_staged(spark, raw_root, "country_daily"))


def country_report_card(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.country_report_card(_staged(spark, raw_root, "country_profile"),
                                       _staged(spark, raw_root, "country_daily"))


def county_late_arrivals(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.county_late_arrivals(read_raw(spark, raw_root, "county_reports"))


def state_daily_new_cases(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.state_daily_new_cases(read_raw(spark, raw_root, "county_reports"))


def county_reporting_gaps(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.county_reporting_gaps(read_raw(spark, raw_root, "county_reports"))


def county_case_doubling_time(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.county_case_doubling_time(read_raw(spark, raw_root, "county_reports"))


def state_weekly_growth(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.state_weekly_growth(read_raw(spark, raw_root, "county_reports"))


def province_coordinate_conflicts(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.province_coordinate_conflicts(read_raw(spark, raw_root, "province_daily"))


def province_country_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.province_country_reconciliation(read_raw(spark, raw_root, "province_daily"),
                                                   read_raw(spark, raw_root, "country_daily"))


def state_totals_as_known(spark: SparkSession, raw_root: str) -> DataFrame:
    return revisions.state_totals_as_known(read_raw(spark, raw_root, "county_reports"))


def county_report_history(spark: SparkSession, raw_root: str) -> DataFrame:
    return revisions.county_report_history(spark, read_raw(spark, raw_root, "county_reports"),
                                           f"{run_root(spark, raw_root)}/history/county_reports")


def surveillance_cube(spark: SparkSession, raw_root: str) -> DataFrame:
    return curation.publish_surveillance_cube(spark, read_raw(spark, raw_root, "country_daily"),
                                              read_raw(spark, raw_root, "country_profile"),
                                              jobs.analytics_root(run_root(spark, raw_root)))


def country_snapshot_history(spark: SparkSession, raw_root: str) -> DataFrame:
    return totals.country_snapshot_history(read_raw(spark, raw_root, "country_daily"))


def surveillance_quality_gate(spark: SparkSession, raw_root: str) -> DataFrame:
    tables = {name: read_raw(spark, raw_root, name) for name in quality_gate.PLACES}
    return quality_gate.surveillance_quality_gate(spark, tables, f"{run_root(spark, raw_root)}/gate")


def curate_country_panel(spark: SparkSession, raw_root: str) -> DataFrame:
    return curation.curate_country_panel(spark, read_raw(spark, raw_root, "country_daily"),
                                         read_raw(spark, raw_root, "country_profile"),
                                         f"{run_root(spark, raw_root)}/curated")


def curate_county_series(spark: SparkSession, raw_root: str) -> DataFrame:
    return county_series.curate_county_series(spark, read_raw(spark, raw_root, "county_reports"),
                                              f"{run_root(spark, raw_root)}/curated")


# Tests and hospital beds

def state_hospital_load(spark: SparkSession, raw_root: str) -> DataFrame:
    return care.state_hospital_load(read_raw(spark, raw_root, "county_care_daily"),
                                    read_raw(spark, raw_root, "county_profile"))


def state_test_positivity(spark: SparkSession, raw_root: str) -> DataFrame:
    return care.state_test_positivity(read_raw(spark, raw_root, "county_care_daily"),
                                      read_raw(spark, raw_root, "county_profile"))


# Jobs that publish: they write under the session's shared work folder and return their
# headline report as read back from what they wrote.

def stage_surveillance_tables(spark: SparkSession, raw_root: str) -> DataFrame:
    return jobs.stage_surveillance_tables(spark, raw_root, run_root(spark, raw_root))


def death_analysis_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return jobs.death_analysis_job(spark, raw_root, run_root(spark, raw_root))


def infection_rate_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return jobs.infection_rate_job(spark, raw_root, run_root(spark, raw_root))


def recovery_efficiency_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return jobs.recovery_efficiency_job(spark, raw_root, run_root(spark, raw_root))


def global_trend_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return jobs.global_trend_job(spark, raw_root, run_root(spark, raw_root))


def county_drilldown_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return jobs.county_drilldown_job(spark, raw_root, run_root(spark, raw_root))


def sql_reports_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return jobs.sql_reports_job(spark, raw_root, run_root(spark, raw_root))


def partitioned_layout_job(spark: SparkSession, raw_root: str) -> DataFrame:
    return jobs.partitioned_layout_job(spark, raw_root, run_root(spark, raw_root))


def publish_all_reports(spark: SparkSession, raw_root: str) -> DataFrame:
    return jobs.publish_all_reports(spark, raw_root, run_root(spark, raw_root))


def partition_by_date(spark: SparkSession, raw_root: str) -> DataFrame:
    path = f"{jobs.layout_root(run_root(spark, raw_root))}/country_daily_by_date"
    return layout.partition_by_date(spark, _staged(spark, raw_root, "country_daily"), path)


def partition_by_country(spark: SparkSession, raw_root: str) -> DataFrame:
    path = f"{jobs.layout_root(run_root(spark, raw_root))}/country_profile_by_country"
    return layout.partition_by_country(spark, _staged(spark, raw_root, "country_profile"), path)


# Feed files

def feed_file_ingest(spark: SparkSession, raw_root: str) -> DataFrame:
    return ingest.feed_file_ingest_job(spark, raw_root, run_root(spark, raw_root))


def delimited_line_fields(spark: SparkSession, raw_root: str) -> DataFrame:
    return ingest.delimited_line_fields_job(spark, raw_root, run_root(spark, raw_root))


def raw_line_country_totals(spark: SparkSession, raw_root: str) -> DataFrame:
    return ingest.raw_line_country_totals_job(spark, raw_root, run_root(spark, raw_root))


def country_panel_from_feeds(spark: SparkSession, raw_root: str) -> DataFrame:
    return ingest.country_panel_job(spark, raw_root, run_root(spark, raw_root))


def inferred_feed_read(spark: SparkSession, raw_root: str) -> DataFrame:
    return ingest.inferred_feed_read(spark, raw_root)


# County current table and approximate dashboards

def county_current_merge(spark: SparkSession, raw_root: str) -> DataFrame:
    path = f"{run_root(spark, raw_root)}/current/county_reports"
    return county.county_current_merge(spark, read_raw(spark, raw_root, "county_reports"), path)


def county_incidence_report(spark: SparkSession, raw_root: str) -> DataFrame:
    return county.county_incidence_report(spark, read_raw(spark, raw_root, "county_reports"),
                                          read_raw(spark, raw_root, "county_profile"),
                                          jobs.analytics_root(run_root(spark, raw_root)))


def county_nearby_cases(spark: SparkSession, raw_root: str) -> DataFrame:
    return nearby.county_nearby_cases(read_raw(spark, raw_root, "county_reports"), read_raw(spark, raw_root, "county_profile"))


def approx_distinct_counties_per_state(spark: SparkSession, raw_root: str) -> DataFrame:
    return county.approx_distinct_counties_per_state(read_raw(spark, raw_root, "county_reports"))


def approx_hot_states(spark: SparkSession, raw_root: str) -> DataFrame:
    return county.approx_hot_states(read_raw(spark, raw_root, "county_reports"))


def approx_state_confirmed_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    return county.approx_state_confirmed_quantiles(read_raw(spark, raw_root, "county_reports"))


# Epidemic signals

def country_trend_slope(spark: SparkSession, raw_root: str) -> DataFrame:
    return epidemic.country_trend_slope(_staged(spark, raw_root, "country_daily"))


def smoothed_new_cases(spark: SparkSession, raw_root: str) -> DataFrame:
    return epidemic.smoothed_new_cases(_staged(spark, raw_root, "country_daily"))


def reproduction_number_estimate(spark: SparkSession, raw_root: str) -> DataFrame:
    return epidemic.reproduction_number_estimate(_staged(spark, raw_root, "country_daily"))


def logistic_curve_fit(spark: SparkSession, raw_root: str) -> DataFrame:
    return epidemic.logistic_curve_fit(read_raw(spark, raw_root, "country_daily"))


def new_case_forecast(spark: SparkSession, raw_root: str) -> DataFrame:
    return epidemic.new_case_forecast(read_raw(spark, raw_root, "country_daily"))


def forecast_backtest(spark: SparkSession, raw_root: str) -> DataFrame:
    return epidemic.forecast_backtest(read_raw(spark, raw_root, "country_daily"))


def outbreak_age_benchmark(spark: SparkSession, raw_root: str) -> DataFrame:
    return epidemic.outbreak_age_benchmark(read_raw(spark, raw_root, "country_daily"))


def country_wave_peaks(spark: SparkSession, raw_root: str) -> DataFrame:
    return epidemic.country_wave_peaks(_staged(spark, raw_root, "country_daily"))


def county_hotspot_clusters(spark: SparkSession, raw_root: str) -> DataFrame:
    return epidemic.county_hotspot_clusters(read_raw(spark, raw_root, "county_reports"))
