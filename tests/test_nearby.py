"""Neighbouring counties at made-up places."""

import datetime as dt
import math
import random

from outbreak_lens.plans import nearby
from outbreak_lens.plans.nearby import EARTH_RADIUS_KM, county_nearby_cases, within_distance


def _km(a, b):
    def point(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.dist(point(*a), point(*b)) / 2))


def test_pairs_match_all_distances_also_at_the_poles_and_the_date_line(spark):
    rng = random.Random(2)
    places = [(rng.uniform(*lat), (rng.uniform(*lon) + 180) % 360 - 180) for lat, lon in
              (((38, 41), (-90, -86)), ((-2, 1), (178.5, 181.5)), ((88, 90), (-180, 180))) for _ in range(60)]
    got = within_distance(spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "uid long, lat double, lon double"), 100)
    near = {(i, j) for i, a in enumerate(places) for j, b in enumerate(places) if _km(a, b) <= 100}
    pairs = list(map(tuple, got.collect()))
    assert len(near) > 1000 and len(pairs) == len(near) and set(pairs) == near


def test_rows_without_people_position_or_last_week(spark):
    day = dt.date(2021, 3, 1)
    nan = float("nan")
    places = {1: (40.0, -90.0), 2: (40.2, -90.0), 3: (40.0, -90.3), 4: (0.0, 0.0), 5: (nan, 1.0), 6: (10.0, 10.0)}
    rows = [(uid, day + dt.timedelta(d), dt.datetime(2021, 4, 1), 10 * uid + d, 0, *place)
            for uid, place in places.items() for d in (0, 7)]
    reports = spark.createDataFrame(rows, "uid long, date date, received_at timestamp, confirmed long, deaths long, lat double, lon double")
    profile = spark.createDataFrame([(1, "A", 1000), (2, "B", 700), (3, "A", 0), (6, "C", 5)], "uid long, state string, population long")
    expected = {(1, 7): (7, 2, 14, 10.0), (2, 7): (7, 2, 14, 7.0), (3, 7): (7, 2, 14, 14 / 1700 * 1000), (6, 7): (7, 0, None, None)}
    expected |= {(uid, 0): (None, 0, None, None) for uid in (1, 2, 3, 6)}
    for r, p in ((reports, profile), (reports.unionByName(reports).repartition(4), profile.unionByName(profile))):
        got = county_nearby_cases(r, p).collect()
        assert {(x.uid, (x.date - day).days): tuple(x)[2:] for x in got} == expected and len(got) == len(expected)


def test_dense_counties_meet_as_series_and_add_up_exactly(spark, monkeypatch):
    # Made-up counties a few hundred metres apart; one reports a total beyond what a double holds exactly.
    day, n, huge = dt.date(2021, 3, 1), 300, 2 ** 60 + 1
    total = {uid: 10 * uid for uid in range(1, n)} | {0: huge}
    rows = [(uid, day + dt.timedelta(d), dt.datetime(2021, 4, 1), total[uid] * (d // 7), 0, 40 + uid / 1000, -90.0)
            for uid in range(n) for d in (0, 7, 14)]
    reports = spark.createDataFrame(rows, "uid long, date date, received_at timestamp, confirmed long, deaths long, lat double, lon double")
    profile = spark.createDataFrame([(uid, "A", 1) for uid in range(n)], "uid long, state string, population long")
    for most in (1_000_000, 600):
        monkeypatch.setattr(nearby, "MOST_VALUES", most)
        found = county_nearby_cases(reports, profile)
        assert "FlatMapGroupsInArrow" in found._jdf.queryExecution().toString()  # no row per pair of counties and day
        got = {(x.uid, (x.date - day).days): (x.neighbours, x.nearby_cases_7d) for x in found.collect()}
        assert got == {(uid, d): (n - 1, sum(total.values()) - total[uid]) if d else (0, None) for uid in range(n) for d in (0, 7, 14)}
