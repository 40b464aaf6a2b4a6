"""New cases in the surroundings of a county, across state borders."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outbreak_lens.functions import day_number
from outbreak_lens.plans.county import COUNTY_INCIDENCE_REPORT_SQL, county_incidence

EARTH_RADIUS_KM = 6371.0
CUBE = ("x", "y", "z")
# Days handled together, and county-days of one neighbourhood that a task holds at once.
MOST_DAYS = 128
MOST_VALUES = 1_000_000


def county_positions(county_reports: DataFrame) -> DataFrame:
    """uid, lat and lon of every county, from its latest report that gives a real position.

    Pseudo-counties such as "out of state" are marked by latitude and longitude 0 and have none.
    """
    def finite(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))

    placed = county_reports.where(finite("lat") & finite("lon") & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    latest = placed.groupBy("uid").agg(F.max(F.struct("date", "received_at", "lat", "lon")).alias("at"))
    return latest.select("uid", "at.lat", "at.lon")


def _neighbourhoods(positions: DataFrame, km: float) -> DataFrame:
    """Each place in every cube of space that holds places at most ``km`` from it; ``home`` marks its own cube.

    Cubes have edges of twice ``km``, where neither the poles nor the date line are special.
    ``px``, ``py`` and ``pz`` are the place in kilometres from the earth's centre.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    places = positions.select("uid", *[(c * EARTH_RADIUS_KM).alias(f"p{axis}") for axis, c in axes.items()])
    home = F.lit(True)
    for axis in axes:
        def cube(shift: float, at: Column = F.col(f"p{axis}")) -> Column:
            return F.floor((at + shift) / (2 * km))
        places = places.withColumn(axis, F.explode(F.sequence(cube(-km), cube(km))))
        home = home & (F.col(axis) == cube(0))
    places = places.withColumn("home", home)
    return places.join(places.where("home").select(*CUBE).distinct(), list(CUBE), "left_semi")


def _square_reach(km: float) -> float:
    """The square of the straight line between two places ``km`` apart along the earth's surface."""
    return (2 * EARTH_RADIUS_KM * math.sin(min(km / (2 * EARTH_RADIUS_KM), math.pi / 2))) ** 2


def within_distance(positions: DataFrame, km: float) -> DataFrame:
    """Pairs (uid, other) at most ``km`` apart along the earth's surface; each uid is its own neighbour too."""
    places = _neighbourhoods(positions, km)
    others = places.select(*CUBE, F.col("uid").alias("other"), *[F.col(f"p{axis}").alias(f"o{axis}") for axis in CUBE])
    gap = sum((F.pow(F.col(f"p{axis}") - F.col(f"o{axis}"), 2) for axis in CUBE), F.lit(0.0))
    return places.where("home").join(others, list(CUBE)).where(gap <= _square_reach(km)).select("uid", "other")


def _surrounding_sums(km: float) -> Callable[[pa.Table], pa.Table]:
    """Sums over the surroundings of the counties at home in one cube, for each of their days."""
    reach = _square_reach(km)

    def sums(counties: pa.Table) -> pa.Table:
        counties = counties.combine_chunks()
        series = counties["series"].chunk(0)
        county = np.repeat(np.arange(len(series)), series.value_lengths().to_numpy())
        dates, cases = series.flatten().flatten()
        coded = dates.dictionary_encode(null_encoding="encode")
        day, known = coded.indices.to_numpy(), cases.is_valid().to_numpy(zero_copy_only=False)
        number = cases.fill_null(0).to_numpy()
        people = np.maximum(counties["population"].chunk(0).fill_null(0).to_numpy(), 0)[county]

        # One row per county: for each day whether its cases are known, the cases, those with people, and the people.
        told = np.zeros((len(series), 4, len(coded.dictionary)), np.int64)
        for i, values in enumerate((known, number, np.where(people > 0, number, 0), np.where(known, people, 0))):
            told[county, i, day] = values
        shape, told = told.shape, told.reshape(len(series), -1)
        real = told.astype(float)
        huge = np.abs(real).sum(axis=0) >= 2 ** 53  # beyond what sums of doubles hold exactly
        places = np.stack([counties[f"p{axis}"].to_numpy() for axis in CUBE])
        home = counties["home"].to_numpy()
        inner = np.flatnonzero(home)
        inner = inner[np.lexsort(places[:, inner] // (km / 2))]
        found = np.zeros_like(told)
        for some in np.split(inner, range(256, len(inner), 256)):
            near = sum((axis[some, None] - axis) ** 2 for axis in places) <= reach
            near[np.arange(len(some)), some] = False
            met = np.flatnonzero(near.any(axis=0))
            near = near[:, met]
            found[some[:, None], ~huge] = near.astype(float) @ real[np.ix_(met, ~huge)]
            if huge.any():
                found[some[:, None], huge] = near.astype(object) @ told[np.ix_(met, huge)].astype(object)
        own = home[county]
        totals = found.reshape(shape)[county[own], :, day[own]]
        return pa.table([counties["uid"].chunk(0).take(pa.array(county[own])), dates.filter(pa.array(own)), cases.filter(pa.array(own)),
                         *map(pa.array, totals.T)], ["uid", "date", "new_cases_7d", "neighbours", "cases", "peopled_cases", "people"])

    return sums


def county_nearby_cases(county_reports: DataFrame, county_profile: DataFrame, km: float = 100.0) -> DataFrame:
    """Last week's new cases in each county and, for the same day, in the counties within ``km`` around it.

    A county whose surroundings rise before it does is warned early.  Every county-day with a
    confirmed total has a row if the county has a position.  ``neighbours`` counts those whose new
    cases are known that day; only neighbours with people in them count for ``nearby_per_1000``.
    Repeated rows change nothing.

    Counties meet as whole series, so no row is made per pair and day.  The denser they lie, the
    fewer days are handled at a time, which bounds what one task holds.
    """
    profile = county_profile.groupBy("uid").agg(F.max("state").alias("state"), F.max("population").alias("population"))
    weekly = county_incidence(county_reports, profile)
    places = _neighbourhoods(county_positions(county_reports), km)
    densest = places.groupBy(*CUBE).count().agg(F.max("count")).first()[0] or 1
    days = min(max(MOST_VALUES // densest, 1), MOST_DAYS)
    series = weekly.groupBy("uid", "population", F.floor(day_number("date") / days).alias("span")).agg(
        F.collect_list(F.struct("date", "new_cases_7d")).alias("series"))
    sums = series.join(places, "uid").groupBy(*CUBE, "span").applyInArrow(
        _surrounding_sums(km), "uid long, date date, new_cases_7d long, neighbours long, cases long, peopled_cases long, people long")
    return sums.select("uid", "date", "new_cases_7d", "neighbours",
                       F.when(F.col("neighbours") > 0, F.col("cases")).alias("nearby_cases_7d"),
                       F.when(F.col("people") > 0, F.col("peopled_cases") / F.col("people") * 1000).alias("nearby_per_1000"))


COUNTY_NEARBY_CASES_SQL = f"""
WITH i AS ({COUNTY_INCIDENCE_REPORT_SQL}),
p AS (SELECT uid, radians(lat) AS lat, radians(lon) AS lon
      FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY date DESC, received_at DESC, lat DESC, lon DESC) AS rn
            FROM county_reports WHERE isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0)) WHERE rn = 1),
n AS (SELECT a.uid, b.uid AS other FROM p a JOIN p b ON a.uid <> b.uid
      AND 2 * 6371 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
          + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 100),
s AS (SELECT n.uid, i.date, count(*) AS neighbours, sum(new_cases_7d) AS cases,
             sum(new_cases_7d) FILTER (population > 0) AS peopled_cases, sum(population) FILTER (population > 0) AS people
      FROM n JOIN i ON i.uid = n.other WHERE new_cases_7d IS NOT NULL GROUP BY ALL)
SELECT i.uid, i.date, i.new_cases_7d, coalesce(s.neighbours, 0) AS neighbours, CAST(s.cases AS BIGINT) AS nearby_cases_7d,
       s.peopled_cases / s.people * 1000 AS nearby_per_1000
FROM i JOIN p ON p.uid = i.uid LEFT JOIN s ON s.uid = i.uid AND s.date = i.date
"""
