"""Physical plans: pruning and pushdown reach the scan, joins broadcast, shuffles stay few."""

import contextlib
import io
import re

from outbreak_lens import reports
from tests.conftest import sf_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _read_schemas(plan):
    return re.findall(r"ReadSchema: struct<(.*)>", plan)


def test_threshold_reaches_the_parquet_scan(spark):
    plan = plan_text(reports.large_outbreaks_with_population(spark, sf_dir("sf0.01")))
    assert "GreaterThan(confirmed,1000)" in plan
    assert "BroadcastHashJoin" in plan


def test_columns_are_pruned_at_the_scan(spark):
    plan = plan_text(reports.state_rollup(spark, sf_dir("sf0.01")))
    (schema,) = _read_schemas(plan)
    assert {f.split(":")[0] for f in schema.split(",")} == {"state", "country", "lat", "lon",
                                                           "confirmed", "deaths"}


def test_peak_recovery_day_spreads_countries_over_their_days(spark):
    plan = plan_text(reports.peak_recovery_day(spark, sf_dir("sf0.01")))
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    # Only one row per day, and at most one candidate per task, are brought together by country.
    assert len(dealt) == 4 and sum(keys.count("#") == 2 for keys in dealt) == 2, dealt


def test_dimension_join_is_broadcast(spark):
    plan = plan_text(reports.continent_death_pct(spark, sf_dir("sf0.01")))
    assert "BroadcastHashJoin LeftOuter" in plan
    assert "SortMergeJoin" not in plan


def test_batch_reports_stay_in_the_jvm(spark):
    root = sf_dir("sf0.01")
    for fn in [reports.daily_death_pct, reports.recovery_growth, reports.state_daily_new_cases,
               reports.feed_file_ingest, reports.smoothed_new_cases,
               reports.reproduction_number_estimate, reports.county_late_arrivals]:
        plan = plan_text(fn(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, fn.__name__


def test_salted_sum_aggregates_in_two_stages(spark):
    plan = plan_text(reports.salted_sum(spark, sf_dir("sf0.01")))
    assert plan.count("HashAggregate") >= 4


def test_lookup_join_only_hints_broadcast_under_the_bound(spark):
    from outbreak_lens.operators.joins import lookup_join
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = spark.createDataFrame([(i % 50, i) for i in range(500)], "k int, v int")
        dim = spark.createDataFrame([(i, f"d{i}") for i in range(50)], "k int, name string")
        small = lookup_join(fact, dim, "k", "inner", max_broadcast_rows=100)
        large = lookup_join(fact, dim, "k", "inner", max_broadcast_rows=10)
        assert "BroadcastHashJoin" in plan_text(small)
        assert "BroadcastHashJoin" not in plan_text(large)
        assert sorted(small.collect()) == sorted(large.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
