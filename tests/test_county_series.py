"""Curated county series against their definition.  All rows are made up, but for the given tables."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from outbreak_lens.plans.county_series import curate_county_series, curated_county_series, never_falling
from outbreak_lens.sources.tables import read_raw
from tests.conftest import sf_dir

DAY = dt.date(2021, 3, 1)
REPORTS = "uid bigint, date date, received_at timestamp, confirmed bigint, deaths bigint"


def test_fit_is_the_closest_never_falling_series():
    chance = random.Random(4)
    for _ in range(200):
        y = np.array([chance.randrange(12) for _ in range(chance.randrange(1, 12))], float)
        n = len(y)
        # The least-squares fit at i is the largest over starts of the smallest mean over ends.
        want = [max(min(y[a:b + 1].mean() for b in range(i, n)) for a in range(i + 1)) for i in range(n)]
        assert np.allclose(never_falling(y), want)


def test_gaps_falls_and_missing_totals(spark):
    rows = [(1, 0, None, 1), (1, 1, 10, None), (1, 3, 20, 3), (1, 4, 14, 2), (1, 6, 30, None), (1, 7, None, None), (2, 5, None, None)]
    reports = spark.createDataFrame([(u, DAY + dt.timedelta(d), dt.datetime(2021, 5, 1), c, x) for u, d, c, x in rows], REPORTS)
    got = {(r["uid"], (r["date"] - DAY).days): tuple(r)[2:] for r in curated_county_series(reports).collect()}
    confirmed = [None, 10, 13.5, 17, 17, 23.5, 30, None]
    assert [got[1, d][0] for d in range(8)] == confirmed
    assert [got[1, d][1] for d in range(8)] == [1, 1.5, 2, 2.5, 2.5, None, None, None]
    assert [got[1, d][2] for d in range(8)] == [None, None, 3.5, 3.5, 0, 6.5, 6.5, None]
    assert [d for d in range(8) if got[1, d][4]] == [1, 3, 4, 6]
    assert got[2, 5] == (None, None, None, None, False) and len(got) == 9


def test_laws_hold_for_the_given_reports(spark, scratch):
    raw = read_raw(spark, sf_dir("odd"), "county_reports")
    series = curate_county_series(spark, raw, scratch)
    assert series.where("new_cases < 0 OR new_deaths < 0").count() == 0
    sums = series.groupBy("uid").agg(F.sum("new_cases").alias("s"), F.max("confirmed").alias("hi"), F.min("confirmed").alias("lo"),
                                     F.count("*").alias("n"), F.datediff(F.max("date"), F.min("date")).alias("span"))
    assert sums.where("abs(coalesce(s, 0) - (hi - lo)) > 1e-6 OR n <> span + 1").count() == 0
    again = curated_county_series(raw.unionByName(raw).orderBy(F.rand(3)))
    assert again.exceptAll(series).count() == 0 and series.exceptAll(again).count() == 0
