"""Batch jobs: stage the raw tables, compute a subject's reports, publish each as Parquet.

A job writes under ``out_root``: staged tables in ``staging/``, reports in ``analytics/``,
partitioned layouts in ``layout/``.  ``stage_surveillance_tables`` and ``publish_all_reports``
stage the raw tables anew; the jobs of one subject read what is staged and stage only tables
that are missing or whose raw files have changed.  Reports replace their previous copies.  A job
returns its headline report as read back from what it published.  ``refresh_reports`` brings all
standard reports up to date in a folder of the caller's choice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_lens.plans import infection, mortality, recovery, regional, sql_reports, totals, trends
from outbreak_lens.plans import enrich
from outbreak_lens.sources import layout
from outbreak_lens.sources.publish import publish, report_path
from outbreak_lens.sources.staging import files_state, is_staged, read_staged_table, read_state, stage_tables, write_state
from outbreak_lens.sources.tables import STAGED_TABLES, raw_path


def staging_root(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/staging"


def analytics_root(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/analytics"


def layout_root(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/layout"


def _staged(spark: SparkSession, raw_root: str, out_root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """The named staged tables; those that are missing or older than their raw files are staged first."""
    root, names = staging_root(out_root), list(names)
    missing = [n for n in names if not is_staged(spark, raw_root, root, n)]
    if missing:
        stage_tables(spark, raw_root, root, missing)
    return {n: read_staged_table(spark, root, n) for n in names}


def _publish_all(spark: SparkSession, out_root: str,
                 reports: list[tuple[str, Callable[[], DataFrame]]]) -> list[tuple[str, int]]:
    return [(name, publish(build(), analytics_root(out_root), name)) for name, build in reports]


def _read_report(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    return spark.read.parquet(report_path(analytics_root(out_root), name))


def stage_surveillance_tables(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Stage all six raw tables; one row per table with its row count and the NULL cells filled."""
    return stage_tables(spark, raw_root, staging_root(out_root))


def death_analysis_job(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    t = _staged(spark, raw_root, out_root, ["country_daily", "country_profile"])
    cd, cp = t["country_daily"], t["country_profile"]
    _publish_all(spark, out_root, [
        ("daily_death_pct", lambda: mortality.daily_death_pct(cd)),
        ("global_death_pct", lambda: mortality.global_death_pct(cd)),
        ("continent_death_pct", lambda: mortality.continent_death_pct(cd, cp)),
        ("highest_death_pct", lambda: mortality.highest_death_pct(cd)),
        ("top_deaths_per_capita", lambda: mortality.top_deaths_per_capita(cp)),
    ])
    return _read_report(spark, out_root, "continent_death_pct")


def infection_rate_job(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    t = _staged(spark, raw_root, out_root, ["country_profile", "province_daily"])
    cp, pd_ = t["country_profile"], t["province_daily"]
    _publish_all(spark, out_root, [
        ("cases_per_1000", lambda: infection.cases_per_1000(cp)),
        ("top_infection_rate", lambda: infection.top_infection_rate(cp)),
        ("region_infection_ranking", lambda: infection.region_infection_ranking(cp, pd_)),
    ])
    return (_read_report(spark, out_root, "region_infection_ranking")
            .orderBy(F.col("confirmed_per_1000").desc_nulls_last(), "who_region"))


def recovery_efficiency_job(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    t = _staged(spark, raw_root, out_root, ["country_profile", "global_daily", "country_daily"])
    cp, gd, cd = t["country_profile"], t["global_daily"], t["country_daily"]
    _publish_all(spark, out_root, [
        ("recovery_pct", lambda: recovery.recovery_pct(cp)),
        ("global_rolling_recovered", lambda: recovery.global_rolling_recovered(gd)),
        ("recovery_growth", lambda: recovery.recovery_growth(cd)),
        ("peak_recovery_day", lambda: recovery.peak_recovery_day(cd)),
    ])
    return _read_report(spark, out_root, "peak_recovery_day")


def global_trend_job(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    gd = _staged(spark, raw_root, out_root, ["global_daily"])["global_daily"]
    _publish_all(spark, out_root, [
        ("running_avg_new_cases", lambda: trends.running_avg_new_cases(gd)),
        ("spike_days", lambda: trends.spike_days(gd)),
        ("peak_death_dates", lambda: trends.peak_death_dates(gd)),
        ("monthly_death_growth", lambda: trends.monthly_death_growth(gd)),
    ])
    return _read_report(spark, out_root, "monthly_death_growth").orderBy("year", "month")


def county_drilldown_job(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    cr = _staged(spark, raw_root, out_root, ["county_reports"])["county_reports"]
    _publish_all(spark, out_root, [
        ("state_rollup", lambda: regional.state_rollup(cr)),
        ("top_affected_states", lambda: regional.top_affected_states(cr)),
        ("state_skew_summary", lambda: regional.state_skew_summary(cr)),
    ])
    return _read_report(spark, out_root, "state_rollup")


def sql_reports_job(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Register every staged table as a view, publish the three SQL reports, return the death ranking."""
    tables = _staged(spark, raw_root, out_root, [s.name for s in STAGED_TABLES])
    sql_reports.register_views(tables)
    _publish_all(spark, out_root, [
        ("sql_top_confirmed", lambda: sql_reports.sql_top_confirmed(spark)),
        ("sql_rolling_new_cases", lambda: sql_reports.sql_rolling_new_cases(spark)),
        ("sql_death_ranking", lambda: sql_reports.sql_death_ranking(spark)),
    ])
    ranking = _read_report(spark, out_root, "sql_death_ranking")
    return ranking.orderBy(F.col("death_pct").desc_nulls_last(), F.col("country").asc())


def partitioned_layout_job(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Lay the panel out by date and the profiles by country, then return large outbreaks with population."""
    t = _staged(spark, raw_root, out_root, ["country_daily", "country_profile"])
    cd, cp = t["country_daily"], t["country_profile"]
    root = layout_root(out_root)
    panel = layout.partition_by_date(spark, cd, f"{root}/country_daily_by_date")
    profiles = layout.partition_by_country(spark, cp, f"{root}/country_profile_by_country")
    return enrich.large_outbreaks_with_population(panel, profiles)


#: Every standard report with the staged tables it is made from.
STANDARD_REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "daily_death_pct": (mortality.daily_death_pct, ("country_daily",)),
    "global_death_pct": (mortality.global_death_pct, ("country_daily",)),
    "continent_death_pct": (mortality.continent_death_pct, ("country_daily", "country_profile")),
    "highest_death_pct": (mortality.highest_death_pct, ("country_daily",)),
    "top_deaths_per_capita": (mortality.top_deaths_per_capita, ("country_profile",)),
    "cases_per_1000": (infection.cases_per_1000, ("country_profile",)),
    "top_infection_rate": (infection.top_infection_rate, ("country_profile",)),
    "region_infection_ranking": (infection.region_infection_ranking, ("country_profile", "province_daily")),
    "recovery_pct": (recovery.recovery_pct, ("country_profile",)),
    "global_rolling_recovered": (recovery.global_rolling_recovered, ("global_daily",)),
    "recovery_growth": (recovery.recovery_growth, ("country_daily",)),
    "peak_recovery_day": (recovery.peak_recovery_day, ("country_daily",)),
    "running_avg_new_cases": (trends.running_avg_new_cases, ("global_daily",)),
    "spike_days": (trends.spike_days, ("global_daily",)),
    "peak_death_dates": (trends.peak_death_dates, ("global_daily",)),
    "monthly_death_growth": (trends.monthly_death_growth, ("global_daily",)),
    "state_rollup": (regional.state_rollup, ("county_reports",)),
    "top_affected_states": (regional.top_affected_states, ("county_reports",)),
    "state_skew_summary": (regional.state_skew_summary, ("county_reports",)),
    "country_death_pct": (totals.country_death_pct, ("country_daily",)),
}


def _publish_standard(tables: dict[str, DataFrame], names: Iterable[str], folder: str) -> dict[str, int]:
    """Publish the named standard reports; returns their row counts.

    Tables are persisted for the run, so each is read from storage once however many reports use it.
    """
    for df in tables.values():
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = {name: STANDARD_REPORTS[name] for name in names}
        return {name: publish(build(*[tables[t] for t in inputs]), folder, name) for name, (build, inputs) in reports.items()}
    finally:
        for df in tables.values():
            df.unpersist()


def publish_all_reports(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Stage all tables, publish the twenty standard reports, return (report_name, row_count)."""
    stage_surveillance_tables(spark, raw_root, out_root)
    tables = {s.name: read_staged_table(spark, staging_root(out_root), s.name) for s in STAGED_TABLES}
    written = _publish_standard(tables, STANDARD_REPORTS, analytics_root(out_root))
    return spark.createDataFrame(list(written.items()), "report_name string, row_count bigint")


def refresh_reports(spark: SparkSession, raw_root: str, out_root: str, folder: str) -> DataFrame:
    """Bring the standard reports in ``folder`` up to date with the raw tables.

    Tables whose raw files changed are staged anew, and only reports that use one of them, or were
    never published in ``folder``, are computed.  What each report was made from is kept there once
    all are written, so a run that stops half-way is made up for by the next.  One row per report:
    report_name, recomputed and row_count.
    """
    states = {s.name: files_state(spark, raw_path(raw_root, s.name)) for s in STAGED_TABLES}
    wanted = {name: " ".join(states[t] for t in inputs) for name, (_, inputs) in STANDARD_REPORTS.items()}
    known = read_state(spark, f"{folder}/_made_from")
    due = [name for name in STANDARD_REPORTS if known.get(name) != wanted[name]]
    if due:
        inputs = sorted({t for name in due for t in STANDARD_REPORTS[name][1]})
        _publish_standard(_staged(spark, raw_root, out_root, inputs), due, folder)
        write_state(spark, f"{folder}/_made_from", wanted)
    rows = [(name, name in due, spark.read.parquet(report_path(folder, name)).count()) for name in STANDARD_REPORTS]
    return spark.createDataFrame(rows, "report_name string, recomputed boolean, row_count bigint")


def _count_sql(parts: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) AS r"
        for name, sql in parts)


PUBLISH_ALL_REPORTS_SQL = _count_sql([
    ("daily_death_pct", mortality.DAILY_DEATH_PCT_SQL),
    ("global_death_pct", mortality.GLOBAL_DEATH_PCT_SQL),
    ("continent_death_pct", mortality.CONTINENT_DEATH_PCT_SQL),
    ("highest_death_pct", mortality.HIGHEST_DEATH_PCT_SQL),
    ("top_deaths_per_capita", mortality.TOP_DEATHS_PER_CAPITA_SQL),
    ("cases_per_1000", infection.CASES_PER_1000_SQL),
    ("top_infection_rate", infection.TOP_INFECTION_RATE_SQL),
    ("region_infection_ranking", infection.REGION_INFECTION_RANKING_SQL),
    ("recovery_pct", recovery.RECOVERY_PCT_SQL),
    ("global_rolling_recovered", recovery.GLOBAL_ROLLING_RECOVERED_SQL),
    ("recovery_growth", recovery.RECOVERY_GROWTH_SQL),
    ("peak_recovery_day", recovery.PEAK_RECOVERY_DAY_SQL),
    ("running_avg_new_cases", trends.RUNNING_AVG_NEW_CASES_SQL),
    ("spike_days", trends.SPIKE_DAYS_SQL),
    ("peak_death_dates", trends.PEAK_DEATH_DATES_SQL),
    ("monthly_death_growth", trends.MONTHLY_DEATH_GROWTH_SQL),
    ("state_rollup", regional.STATE_ROLLUP_SQL),
    ("top_affected_states", regional.TOP_AFFECTED_STATES_SQL),
    ("state_skew_summary", regional.STATE_SKEW_SUMMARY_SQL),
    ("country_death_pct", totals.COUNTRY_DEATH_PCT_SQL),
])

PARTITION_BY_DATE_SQL = f"SELECT * FROM ({mortality.STAGED_COUNTRY_DAILY_SQL})"
PARTITION_BY_COUNTRY_SQL = f"SELECT * FROM ({mortality.STAGED_COUNTRY_PROFILE_SQL})"
