"""Publishing jobs: their returned reports, written files and reruns."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from outbreak_lens.plans import  jobs
from outbreak_lens.sources.tables import raw_path, read_raw
from tests.conftest import sf_dir


def test_staged_tables_hold_only_declared_columns_and_expected_nulls(spark, scratch):
    root = sf_dir("odd")
    jobs.stage_surveillance_tables(spark, root, scratch)
    staged = os.path.join(scratch, "staging")
    allowed_nulls = {"global_daily": {"date", "new_deaths"},
                     "county_reports": {"confirmed", "deaths"}}
    for name in ["country_daily", "global_daily", "country_profile", "province_daily",
                 "county_reports", "country_latest"]:
        df = spark.read.parquet(os.path.join(staged, f"{name}.parquet"))
        assert all(c == c.lower() and " " not in c for c in df.columns)
        for c in df.columns:
            if c in allowed_nulls.get(name, {"date"}) or c == "date":
                continue
            assert df.filter(F.col(c).isNull()).count() == 0, (name, c)


def test_rerun_replaces_outputs(spark, scratch):
    root = sf_dir("sf0.001")
    first = jobs.publish_all_reports(spark, root, scratch).collect()
    files_before = sorted(glob.glob(os.path.join(scratch, "analytics", "*")))
    second = jobs.publish_all_reports(spark, root, scratch).collect()
    files_after = sorted(glob.glob(os.path.join(scratch, "analytics", "*")))
    assert sorted(first) == sorted(second)
    assert files_before == files_after and len(files_after) == 20


def test_subject_jobs_read_what_is_staged_and_stage_what_is_missing(spark, scratch):
    root = sf_dir("sf0.001")
    jobs.death_analysis_job(spark, root, scratch)
    staged = os.path.join(scratch, "staging", "*", "*.parquet")
    before = {f: os.path.getmtime(f) for f in glob.glob(staged)}
    ranking = jobs.infection_rate_job(spark, root, scratch).collect()
    after = {f: os.path.getmtime(f) for f in glob.glob(staged)}
    assert before.items() < after.items()
    assert {os.path.basename(os.path.dirname(f)) for f in after.keys() - before.keys()} == {"province_daily.parquet"}
    rates = [(r["confirmed_per_1000"] is None, -(r["confirmed_per_1000"] or 0), r["who_region"]) for r in ranking]
    assert rates == sorted(rates)


def test_partition_by_date_round_trip_and_pruning(spark, scratch):
    from outbreak_lens.sources import layout
    from outbreak_lens.sources.tables import read_staged
    root = sf_dir("odd")
    panel = read_staged(spark, root, "country_daily")
    back = layout.partition_by_date(spark, panel, os.path.join(scratch, "by_date"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, panel.collect()), key=str)
    one_day = back.filter(F.col("date") == "2021-06-01")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2021-06-01" in plan
    assert one_day.count() == panel.filter(F.col("date") == "2021-06-01").count()
    dirs = glob.glob(os.path.join(scratch, "by_date", "date=*"))
    assert len(dirs) == panel.select("date").distinct().count()
    for d in dirs:
        assert len(glob.glob(os.path.join(d, "*.parquet"))) == 1


def test_partition_by_country_keeps_odd_names(spark, scratch):
    from outbreak_lens.sources import layout
    # Made-up place names with characters that need escaping in directory names.
    rows = [("A ", "C1", 10), ("a*b", "C2", 20), ("Côte, d'Ivoire", "C3", 30),
            ("x/y=z", "C4", 40), ("  lead", "C5", 50), ("UPPER", "C6", 60)]
    df = spark.createDataFrame(rows, "country string, continent string, population bigint")
    back = layout.partition_by_country(spark, df, os.path.join(scratch, "by_country"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_a_job_restages_only_tables_whose_raw_files_changed(spark, scratch):
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    for name in ("country_profile", "province_daily"):
        read_raw(spark, sf_dir("sf0.001"), name).write.parquet(raw_path(raw, name))
    before = jobs.infection_rate_job(spark, raw, out).collect()
    staged = {name: set(glob.glob(f"{out}/staging/{name}.parquet/*")) for name in ("country_profile", "province_daily")}
    profiles = read_raw(spark, sf_dir("sf0.001"), "country_profile").withColumn("total_cases", F.col("total_cases") * 2)
    profiles.write.mode("overwrite").parquet(raw_path(raw, "country_profile"))
    after = jobs.infection_rate_job(spark, raw, out).collect()
    assert before != after
    assert staged["province_daily"] == set(glob.glob(f"{out}/staging/province_daily.parquet/*"))
    assert staged["country_profile"] != set(glob.glob(f"{out}/staging/country_profile.parquet/*"))
