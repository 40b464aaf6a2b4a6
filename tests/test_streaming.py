"""Streaming jobs on landing folders built by the tests: restarts, replays and late data."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from outbreak_lens.operators import merge
from outbreak_lens.operators.merge import latest_rows
from outbreak_lens.sources import feeds
from outbreak_lens.sources.tables import read_raw
from outbreak_lens.streaming import county_upsert, feed_stream, weekly_states
from tests.conftest import sf_dir

UTC = dt.timezone.utc


def _county_rows(spark, rows):
    cols = county_upsert.COUNTY_SCHEMA.fieldNames()
    full = []
    for uid, state, date, confirmed, received in rows:
        full.append((uid, "XX", "XXX", 1, "0001", f"c{uid}", state, "Land", 1.0, 2.0,
                     f"c{uid}, {state}", date, confirmed, 0, received))
    return spark.createDataFrame(full, county_upsert.COUNTY_SCHEMA).select(*cols)


def test_county_stream_resumes_after_restart(spark, scratch):
    raw = read_raw(spark, sf_dir("odd"), "county_reports")
    cut = raw.select(F.expr("percentile_approx(received_at, 0.6)")).first()[0]
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "current", "ckpt"))
    raw.filter(F.col("received_at") < cut).repartition(3).write.parquet(landing)
    county_upsert.run_county_upsert(spark, landing, table, ckpt, max_files_per_trigger=1)
    raw.filter(F.col("received_at") >= cut).repartition(3).write.mode("append").parquet(landing)
    county_upsert.run_county_upsert(spark, landing, table, ckpt, max_files_per_trigger=2)
    again = county_upsert.run_county_upsert(spark, landing, table, ckpt)
    want = latest_rows(raw)
    assert sorted(again.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_late_rows_still_update_the_current_table(spark, scratch):
    d = dt.date(2021, 3, 10)
    early = _county_rows(spark, [(1, "S", d, 5, dt.datetime(2021, 3, 11, tzinfo=UTC))])
    late = _county_rows(spark, [(1, "S", d, 9, dt.datetime(2021, 5, 30, tzinfo=UTC)),
                                (1, "S", d, 99, dt.datetime(2021, 3, 10, 12, tzinfo=UTC))])
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "current", "ckpt"))
    early.write.parquet(landing)
    county_upsert.run_county_upsert(spark, landing, table, ckpt)
    late.write.mode("append").parquet(landing)
    out = county_upsert.run_county_upsert(spark, landing, table, ckpt).collect()
    assert [(r["uid"], r["confirmed"]) for r in out] == [(1, 9)]


def test_feed_stream_equals_batch_ingest_and_skips_seen_files(spark, scratch):
    lines = read_raw(spark, sf_dir("sf0.01"), "report_lines")
    files = sorted(r["source_file"] for r in lines.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    landing = os.path.join(scratch, "landing")
    paths = [os.path.join(scratch, p) for p in ("rows", "quarantine", "ckpt")]
    lines.filter(F.col("source_file").isin(half)).repartition(4, "source_file").write.parquet(landing)
    feed_stream.run_feed_stream(spark, landing, *paths, max_files_per_trigger=1)
    lines.filter(~F.col("source_file").isin(half)).repartition(4, "source_file").write.mode(
        "append").parquet(landing)
    got = feed_stream.run_feed_stream(spark, landing, *paths, max_files_per_trigger=1)
    feed_stream.run_feed_stream(spark, landing, *paths)
    got = feed_stream.staged_feed_rows(spark, paths[0])
    want = feeds.feed_file_rows(lines)
    assert got.count() == want.count()
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    q = feed_stream.quarantine_list(spark, paths[1])
    assert sorted(map(tuple, q.collect())) == sorted(map(tuple, feeds.quarantined_files(lines).collect()))


def test_weekly_counts_apply_the_allowance(spark, scratch):
    # Made-up reports for one state: window 2021-03-01..2021-03-08, deadline 2021-03-22 00:00 UTC.
    d = dt.date(2021, 3, 3)
    rows = [(1, "S", d, 1, dt.datetime(2021, 3, 4, tzinfo=UTC)),
            (1, "S", d, 1, dt.datetime(2021, 3, 4, tzinfo=UTC)),
            (2, "S", d, 1, dt.datetime(2021, 3, 22, tzinfo=UTC)),
            (3, "S", d, 1, dt.datetime(2021, 3, 22, 0, 0, 0, 500_000, tzinfo=UTC)),
            (4, "T", dt.date(2021, 3, 8), 1, dt.datetime(2021, 4, 30, tzinfo=UTC))]
    landing, result, ckpt = (os.path.join(scratch, p) for p in ("landing", "result", "ckpt"))
    _county_rows(spark, rows[:2]).write.parquet(landing)
    weekly_states.run_weekly_state_reports(spark, landing, result, ckpt)
    _county_rows(spark, rows[2:]).write.mode("append").parquet(landing)
    out = weekly_states.run_weekly_state_reports(spark, landing, result, ckpt).collect()
    assert [(r["state"], r["window_start"], r["window_end"], r["reports"], r["counties"],
             r["dropped_late"]) for r in out] == [
        ("S", dt.date(2021, 3, 1), dt.date(2021, 3, 8), 3, 2, 1)]
    batch = weekly_states.weekly_counts(_county_rows(spark, rows)).collect()
    assert {(r["state"], r["reports"], r["dropped_late"]) for r in batch} == {("S", 3, 1), ("T", 0, 1)}


def test_replayed_weekly_batch_changes_nothing(spark, scratch):
    d, at = dt.date(2021, 3, 3), dt.datetime(2021, 3, 4, tzinfo=UTC)
    batch = weekly_states.county_window_counts(_county_rows(spark, [(1, "S", d, 1, at), (2, "S", d, 1, at)]))
    for batch_id in (0, 1, 1):
        feed_stream.write_batch_partition(batch, os.path.join(scratch, "counts"), batch_id)
    counts = spark.read.schema(weekly_states.COUNTS_SCHEMA).parquet(os.path.join(scratch, "counts"))
    assert [(r["reports"], r["counties"]) for r in weekly_states.weekly_totals(counts).collect()] == [(4, 2)]


def test_merge_stopped_before_the_switch_changes_nothing(spark, scratch, monkeypatch):
    raw = read_raw(spark, sf_dir("odd"), "county_reports")
    days = [r[0] for r in raw.select("date").distinct().orderBy("date").limit(6).collect()]
    first, second = raw.filter(F.col("date").isin(days[:4])), raw.filter(F.col("date").isin(days[3:]))
    table = os.path.join(scratch, "current")
    merge.upsert_latest(spark, first, table)

    class Stopped(Exception):
        pass

    def stop(*_args, **_kwargs):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(merge.uuid, "uuid4", lambda: type("Name", (), {"hex": "stopped"}))
        create = type(spark).createDataFrame
        patch.setattr(type(spark), "createDataFrame", lambda self, data, *a, **k: stop() if data else create(self, data, *a, **k))
        with pytest.raises(Stopped):
            merge.upsert_latest(spark, second, table)
    assert os.path.isdir(f"{table}/data/generation=stopped")
    read = lambda: sorted(merge.read_current(spark, table, raw.schema).collect(), key=repr)
    assert read() == sorted(latest_rows(first).collect(), key=repr)
    merge.upsert_latest(spark, second, table)
    assert read() == sorted(latest_rows(raw.filter(F.col("date").isin(days))).collect(), key=repr)
    merge.upsert_latest(spark, second, table)
    assert read() == sorted(latest_rows(raw.filter(F.col("date").isin(days))).collect(), key=repr)
