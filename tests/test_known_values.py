"""Values worked out by hand for small inputs (counts as they appear in typical daily feeds)."""

import datetime as dt

from outbreak_lens.plans import infection, mortality, trends
from tests.test_edge_cases import panel, profile, world

D = dt.date


def test_death_percentages(spark):
    p = panel(spark, [(D(2020, 1, 22), "A", 555, 17, 28, 0),
                      (D(2020, 7, 27), "A", 16480485, 654036, 9468087, 0)])
    assert [r["death_pct"] for r in mortality.daily_death_pct(p).orderBy("date").collect()] == [3.06, 3.97]
    assert [r["death_pct"] for r in mortality.global_death_pct(p).orderBy("date").collect()] == [3.06, 3.97]


def test_top_infection_rates_in_order(spark):
    prof = profile(spark, [("Q", "X", 2807805, 112092, 0, 0), ("S", "X", 299385, 8127, 0, 0),
                           ("P", "X", 1706669, 42889, 0, 0), ("L", "X", 1000000, 1000, 0, 0)])
    top = [r["confirmed_per_1000"] for r in infection.top_infection_rate(prof, 3).collect()]
    assert top == [39.92, 27.15, 25.13]


def test_top_deaths_per_capita_in_order(spark):
    prof = profile(spark, [("C", "X", 67922029, 0, 46413, 0), ("B", "X", 11594739, 0, 9859, 0),
                           ("A", "X", 33938, 0, 42, 0)])
    assert [r["country"] for r in mortality.top_deaths_per_capita(prof).collect()] == ["A", "B", "C"]


def test_monthly_growth_value(spark):
    g = world(spark, [(D(2020, 1, 31), 0, 0, 196), (D(2020, 2, 29), 0, 0, 2723)])
    got = [r["growth_pct"] for r in trends.monthly_death_growth(g).collect()]
    assert got == [None, 1289.29]
