"""What late, repeated, missing and reordered reports may and may not change.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outbreak_lens.plans import care, county, curation, quality_gate, revisions
from outbreak_lens.sources.tables import read_raw
from tests.conftest import sf_dir

DAY = dt.date(2021, 3, 1)
REPORTS = "uid bigint, date date, received_at timestamp, confirmed bigint, deaths bigint, state string"
CARE = ("uid bigint, date date, received_at timestamp, staffed_beds bigint, occupied_beds bigint, "
        "outbreak_patients bigint, tests_performed bigint, tests_positive bigint")


def _at(day, hour=0):
    return dt.datetime.combine(day, dt.time(hour), dt.timezone.utc)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _shuffled_twice(df):
    return df.unionByName(df).orderBy(F.rand(5))


def test_later_reports_leave_earlier_knowledge_alone(spark):
    march, april = dt.date(2021, 3, 31), dt.date(2021, 4, 30)
    first = [(1, DAY, _at(DAY, 5), 10, 0, " Ohio"), (1, march, _at(march, 23), 20, 0, "Ohio"),
             (2, march, _at(dt.date(2021, 4, 1)), 7, 0, "Ohio")]
    late = [(1, march, _at(dt.date(2021, 4, 2)), 50, 0, "Ohio"), (3, DAY, _at(dt.date(2021, 5, 9)), 1, 0, "Iowa")]

    def known(rows):
        df = revisions.state_totals_as_known(spark.createDataFrame(rows, REPORTS), march, april)
        return {(r["state"], r["as_of"]): r[2:] for r in df.collect()}

    assert known(first) == {("Ohio", march): (20, 27, 7), ("Ohio", april): (27, 27, 0)}
    assert known(first + late) == {("Ohio", march): (20, 57, 37), ("Ohio", april): (57, 57, 0),
                                   ("Iowa", march): (None, 1, None), ("Iowa", april): (None, 1, None)}


def test_beds_hold_for_seven_days(spark):
    def report(uid, day, beds, received=0):
        return uid, DAY + dt.timedelta(day), _at(DAY + dt.timedelta(day + received)), beds, 1, 1, 0, 0

    rows = [report(1, 0, 10), report(1, 3, 20), report(1, 14, 30), report(1, 14, None, received=1)]
    rows += [report(2, day, 1) for day in range(15)]
    profile = spark.createDataFrame([(1, "Ohio"), (2, None)], "uid bigint, state string")
    df = care.state_hospital_load(spark.createDataFrame(rows, CARE), profile)
    beds = {(r["date"] - DAY).days: r["staffed_beds"] for r in df.where("state = 'Ohio'").collect()}
    # The report of day 14 was replaced by one without a count, so nothing follows day 3's seven days.
    assert beds == {0: 10, 1: 10, 2: 10} | dict.fromkeys(range(3, 10), 20)
    assert df.where("state IS NULL AND counties = 1").count() == 15


def test_positivity_counts_calendar_days(spark):
    rows = [(1, DAY + dt.timedelta(d), _at(DAY), 0, 0, 0, tests, positive)
            for d, tests, positive in [(0, 10, 1), (6, 30, 9), (7, 0, 0), (20, 0, 0)]]
    profile = spark.createDataFrame([(1, "Ohio")], "uid bigint, state string")
    df = spark.createDataFrame(rows, CARE)
    got = _rows(care.state_test_positivity(df, profile))
    assert {(r[1] - DAY).days: r[2:] for r in got} == {0: (10, 1, 10.0), 6: (40, 10, 25.0), 7: (30, 9, 30.0),
                                                       20: (0, 0, None)}
    assert _rows(care.state_test_positivity(_shuffled_twice(df), profile)) == got


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_gate_keeps_every_row(spark, scratch, size):
    tables = {name: read_raw(spark, sf_dir(size), name) for name in quality_gate.PLACES}
    counts = quality_gate.surveillance_quality_gate(spark, tables, scratch).collect()
    assert len(counts) == 27
    for name, table in tables.items():
        path = f"{scratch}/{name}"
        passed = quality_gate.read_outcome(spark, path, table.schema, "passed")
        failed = quality_gate.read_outcome(spark, path, table.schema, "quarantined")
        assert failed.where("size(broken_rules) = 0").count() == 0
        both = passed.unionByName(failed.drop("broken_rules"))
        assert both.exceptAll(table).count() == 0 and table.exceptAll(both).count() == 0


def test_gate_finds_falls_of_a_place_without_a_province(spark, scratch):
    schema = ("province string, country string, date date, confirmed bigint, deaths bigint, recovered bigint, "
              "active bigint")
    rows = [(p, "A", None if d is None else DAY + dt.timedelta(d), c, 0, 0, c)
            for p, d, c in [(None, 0, 9), (None, 0, 5), (None, 2, 8), ("X", 2, 8), (None, 3, 9), (None, None, 1)]]
    table = spark.createDataFrame(rows, schema)
    checked = quality_gate.checked_rows(table, quality_gate.earlier_peaks(table, ("province", "country")))
    got = {(r["province"], r["date"], r["confirmed"]): r["broken_rules"] for r in checked.collect() if r["broken_rules"]}
    assert got == {(None, DAY + dt.timedelta(2), 8): ["falling_total"], (None, None, 1): ["missing_date"]}


def test_an_empty_table_passes_the_gate(spark, scratch):
    table = read_raw(spark, sf_dir("odd"), "country_latest").limit(0)
    quality_gate.gate_table(table, None, f"{scratch}/t")
    assert quality_gate.read_outcome(spark, f"{scratch}/t", table.schema, "passed").count() == 0


def test_curation_ignores_repeats_order_and_outer_spaces(spark, scratch):
    panel = read_raw(spark, sf_dir("odd"), "country_daily")
    profile = read_raw(spark, sf_dir("odd"), "country_profile")
    want = _rows(curation.curate_country_panel(spark, panel, profile, f"{scratch}/a"))
    padded = _shuffled_twice(panel).withColumn("country", F.concat(F.lit("  "), "country", F.lit(" ")))
    assert _rows(curation.curate_country_panel(spark, padded, profile, f"{scratch}/b")) == want
    undated = spark.read.parquet(f"{scratch}/a/country_panel_undated")
    assert _rows(undated) == _rows(panel.where("date IS NULL"))


def test_new_cases_reach_back_to_the_last_report_a_week_ago(spark):
    days = {0: 5, 2: 9, 8: 12, 9: 30, 30: 20}
    rows = [(1, DAY + dt.timedelta(d), _at(DAY), n, 0, "Ohio") for d, n in days.items()]
    profile = spark.createDataFrame([(1, "Ohio", 1000)], "uid bigint, state string, population bigint")
    df = spark.createDataFrame(rows, REPORTS)
    got = {(r["date"] - DAY).days: r["new_cases_7d"] for r in county.county_incidence(df, profile).collect()}
    want = {d: next((n - days[e] for e in sorted(days, reverse=True) if e <= d - 7), None) for d, n in days.items()}
    assert got == want


def test_history_grows_by_batches_in_any_order(spark, scratch):
    rows = [(1, DAY, _at(DAY, h), n, None, "Ohio") for h, n in [(1, 5), (1, 4), (2, 5), (3, 7), (4, None), (5, 7)]]
    want = [(1, DAY, v, n, None) for v, n in enumerate([5, 7, None, 7], start=1)]
    for name, batches in {"whole": [rows], "parts": [rows[3:], rows[:2], rows[1:4]]}.items():
        for batch in batches:
            history = revisions.county_report_history(spark, spark.createDataFrame(batch, REPORTS), f"{scratch}/{name}")
        got = history.orderBy("version").collect()
        assert [tuple(r)[:5] for r in got] == want
        assert [r["known_until"] for r in got] == [r["known_from"] for r in got[1:]] + [None]


def test_places_of_a_cube_add_up_to_the_world(spark):
    panel = curation.curated_panel(read_raw(spark, sf_dir("odd"), "country_daily"), read_raw(spark, sf_dir("odd"), "country_profile"))
    sums = (curation.surveillance_cube(panel).groupBy("period_level", "period_start", "place_level")
            .agg(*[F.sum(c).alias(c) for c in ("countries", "new_cases", "new_deaths", "confirmed", "deaths")]))
    assert sums.drop("place_level").distinct().count() == sums.where("place_level = 'world'").count()
