"""County current table (upsert) and the approximate county dashboards."""

import datetime as dt
import functools
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from outbreak_lens.operators import merge
from outbreak_lens.plans import county
from outbreak_lens.sources.tables import read_raw
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_current_merge_matches_duckdb(spark, scratch, sf):
    root = sf_dir(sf)
    raw = read_raw(spark, root, "county_reports")
    result = county.county_current_merge(spark, raw, os.path.join(scratch, "current"))
    assert_same_rows(result, county.COUNTY_CURRENT_MERGE_SQL, root)


def test_current_merge_is_batch_order_independent_and_idempotent(spark, scratch):
    root = sf_dir("odd")
    raw = read_raw(spark, root, "county_reports")
    whole = sorted(county.county_current_merge(spark, raw, os.path.join(scratch, "a")).collect(), key=repr)
    # Merge the newest arrivals first, then the rest, then the first batch again.
    cut = raw.select(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    late, early = raw.filter(F.col("received_at") >= cut), raw.filter(F.col("received_at") < cut)
    path = os.path.join(scratch, "b")
    county.county_current_merge(spark, late, path)
    county.county_current_merge(spark, early, path)
    again = county.county_current_merge(spark, late, path)
    assert sorted(again.collect(), key=repr) == whole


def _made_up_reports(spark, uid, days):
    return spark.createDataFrame([(uid, dt.date(2021, 3, 1) + dt.timedelta(d), uid * 100 + d, 0, dt.datetime(2022, 1, 1)) for d in days],
                                 "uid long, date date, confirmed long, deaths long, received_at timestamp")


def _uid_days(df):
    return sorted((r["uid"], (r["date"] - dt.date(2021, 3, 1)).days) for r in df.collect())


def test_many_small_merges_are_compacted(spark, scratch):
    for uid in range(7):
        reports = _made_up_reports(spark, uid, [uid, uid + 1])
        merge.upsert_latest(spark, reports, scratch, most_generations=5)
    table = merge.read_current(spark, scratch, reports.schema)
    assert _uid_days(table) == [(uid, day) for uid in range(7) for day in (uid, uid + 1)]
    assert len({path.split("generation=")[1][:32] for path in table.inputFiles()}) <= 5
    merge.compact(spark, scratch, reports.schema)
    compacted = merge.read_current(spark, scratch, reports.schema)
    assert len({path.split("generation=")[1][:32] for path in compacted.inputFiles()}) == 1
    assert sorted(compacted.collect()) == sorted(table.collect())


def test_merges_at_the_same_time_lose_no_row(spark, scratch, monkeypatch):
    merge.upsert_latest(spark, _made_up_reports(spark, 1, [0, 1, 2]), scratch)
    others = [_made_up_reports(spark, 2, [1]), _made_up_reports(spark, 3, [9])]
    write = merge._write_generation

    def write_while_others_merge(*args):
        generation = write(*args)
        if others:
            merge.upsert_latest(spark, others.pop(0), scratch)
        return generation

    monkeypatch.setattr(merge, "_write_generation", write_while_others_merge)
    reports = _made_up_reports(spark, 4, [1, 2])
    merge.upsert_latest(spark, reports, scratch)
    got = _uid_days(merge.read_current(spark, scratch, reports.schema))
    assert got == [(1, 0), (1, 1), (1, 2), (2, 1), (3, 9), (4, 1), (4, 2)]


def test_a_merge_shuffles_its_rows_once(spark):
    reports = _made_up_reports(spark, 1, range(5))
    merged = merge._merged(spark, reports, dict.fromkeys(range(5), 1), merge.COUNTY_KEYS, merge.COUNTY_PRECEDENCE, "date")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_days_of_a_large_merge_are_dealt_over_many_tasks(spark):
    reports = _made_up_reports(spark, 1, range(40))
    merged = merge._merged(spark, reports, dict.fromkeys(range(40), 300_000), merge.COUNTY_KEYS, merge.COUNTY_PRECEDENCE, "date")
    assert "hashpartitioning(date, __piece, 40)" in re.sub(r"#\d+", "", merged._jdf.queryExecution().executedPlan().toString())


def test_days_too_large_for_one_task_are_spread_and_merged_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 4)
    reports = [_made_up_reports(spark, uid, [0, 0, 1] if uid < 9 else [0]) for uid in range(12)]
    reports = functools.reduce(lambda a, b: a.union(b), reports)
    undated = reports.limit(9).withColumn("date", F.lit(None).cast("date"))
    reports = reports.union(undated)
    for _ in range(2):
        merge.upsert_latest(spark, reports, scratch)
        table = merge.read_current(spark, scratch, reports.schema)
        assert sorted(table.collect(), key=repr) == sorted(merge.latest_rows(reports).collect(), key=repr)
        assert len([path for path in table.inputFiles() if "date=2021-03-01" in path]) > 1


def test_approx_distinct_within_tolerance(spark):
    root = sf_dir("sf0.1")
    raw = read_raw(spark, root, "county_reports")
    got = {r["state"]: r["approx_counties"]
           for r in county.approx_distinct_counties_per_state(raw).collect()}
    exact = {r["state"]: r["n"] for r in raw.groupBy("state")
             .agg(F.countDistinct("uid").alias("n")).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        if n <= 100:
            assert got[state] == n, state
        else:
            assert abs(got[state] - n) <= 0.05 * n, state


def test_approx_hot_states_bounds(spark):
    for sf in ["sf0.01", "sf0.1", "odd"]:
        raw = read_raw(spark, sf_dir(sf), "county_reports")
        total = raw.count()
        exact = {r["state"]: r["count"] for r in raw.groupBy("state").count().collect()}
        got = {r["state"]: r["approx_rows"] for r in county.approx_hot_states(raw).collect()}
        for state, n in exact.items():
            if n >= 0.05 * total:
                assert state in got, state
        for state, est in got.items():
            assert exact[state] >= 0.04 * total
            assert abs(est - exact[state]) <= 0.01 * total


def test_heavy_hitters_with_a_dominant_key(spark):
    from outbreak_lens.operators.sketches import heavy_hitters
    rows = [("hot",)] * 3000 + [(f"k{i % 400}",) for i in range(6000)] + [("warm",)] * 600
    df = spark.createDataFrame(rows, "state string").repartition(7)
    got = {r["state"]: r["approx_rows"] for r in heavy_hitters(df, "state").collect()}
    total = len(rows)
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.01 * total


def test_approx_quantiles_rank_tolerance(spark):
    root = sf_dir("sf0.1")
    raw = read_raw(spark, root, "county_reports")
    got = {r["state"]: r for r in county.approx_state_confirmed_quantiles(raw).collect()}
    want = duckdb_result("""
        WITH r AS (SELECT *, row_number() OVER (PARTITION BY uid, date ORDER BY received_at DESC,
                   confirmed DESC NULLS LAST, deaths DESC NULLS LAST) AS rn FROM county_reports),
        c AS (SELECT * FROM r WHERE rn = 1 AND confirmed IS NOT NULL
              AND date = (SELECT max(date) FROM county_reports))
        SELECT state, list(confirmed ORDER BY confirmed) AS v FROM c GROUP BY state""", root)
    assert set(got) == set(want["state"])
    for state, values in zip(want["state"], want["v"]):
        values = list(values)
        n = len(values)
        row = got[state]
        assert row["n"] == n
        tol = max(1, math.floor(0.01 * n))
        for p, col in [(0.5, "median_confirmed"), (0.9, "p90_confirmed")]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (state, col)
