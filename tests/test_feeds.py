"""Feed-file readers against brute-force Python parsing and DuckDB."""

import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from outbreak_lens.sources import feeds
from outbreak_lens.sources.tables import raw_path, read_raw
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows

STANDARD = ("Date,Country/Region,Confirmed,Deaths,Recovered,Active,New cases,New deaths,"
            "New recovered,WHO Region")


def _files(lines):
    files = {}
    for r in lines:
        files.setdefault(r["source_file"], []).append(r)
    return {k: sorted(v, key=lambda r: r["line_no"]) for k, v in files.items()}


def _strip_cr(s):
    return s[:-1] if s.endswith("\r") else s


def _count(v):
    if v is not None and re.fullmatch(r"-?[0-9]+", v):
        return int(v)
    return None


def _date(v):
    if v is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None
    return None


def brute_force_ingest(lines):
    rows, quarantined = [], {}
    kinds = {name: kind for name, _, kind in feeds.FEED_FIELDS}
    for name, file_lines in _files(lines).items():
        header = _strip_cr(file_lines[0]["line"])
        names = next(csv.reader([header]))
        missing = [d for d in feeds.DECLARED_COLUMNS if d not in names]
        if missing:
            quarantined[name] = missing
            continue
        for r in file_lines:
            text = _strip_cr(r["line"])
            if text == header or text == "":
                continue
            fields = next(csv.reader([text]))
            out = [name, r["line_no"]]
            for d in feeds.DECLARED_COLUMNS:
                pos = names.index(d)
                v = fields[pos] if pos < len(fields) else None
                kind = kinds[d]
                if kind == "count":
                    out.append(_count(v))
                elif kind == "date":
                    out.append(_date(v))
                else:
                    out.append(v if v not in (None, "") else None)
            rows.append(tuple(out))
    return rows, quarantined


def _lines_from_table(root):
    return pq.read_table(raw_path(root, "report_lines")).to_pylist()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_feed_file_rows_match_brute_force(spark, sf):
    root = sf_dir(sf)
    lines = spark.read.parquet(raw_path(root, "report_lines"))
    want_rows, want_quarantine = brute_force_ingest(_lines_from_table(root))
    got = [tuple(r) for r in feeds.feed_file_rows(lines).collect()]
    assert sorted(got, key=repr) == sorted(want_rows, key=repr)
    got_q = {r["source_file"]: list(r["missing_columns"])
             for r in feeds.quarantined_files(lines).collect()}
    assert got_q == want_quarantine


def test_feed_parsing_edge_cases(spark):
    # Made-up feed lines covering quoting, reordering, repeats and a file missing a column.
    t = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)
    reordered = "Country/Region,Date,New cases,New deaths,New recovered,Confirmed,Deaths,Recovered,Active,WHO Region"
    noted = STANDARD + ',"Notes, free text"'
    short = "Date,Country/Region,Confirmed,Deaths,Active,New cases,New deaths,New recovered,WHO Region"
    data = [
        ("a.csv", 1, STANDARD + "\r", t),
        ("a.csv", 2, '2021-05-01,"Korea, South","1,234",5,1,2,3,4,5,Region X\r', t),
        ("a.csv", 3, STANDARD + "\r", t),
        ("a.csv", 4, "\r", t),
        ("a.csv", 5, '2021/05/01,  Padded ,n/a,-3,,,,,,"Quote ""here"""\r', t),
        ("b.csv", 1, reordered, t),
        ("b.csv", 2, "Elsewhere,2021-05-02,7,0,0,70,1,2,67,R", t),
        ("b.csv", 3, "Elsewhere,2021-05-02,7,0,0,70,1,2,67,R", t),
        ("c.csv", 1, noted, t),
        ("c.csv", 2, '2021-05-03,Noted,1,0,0,1,1,0,0,R,"free, text"', t),
        ("d.csv", 1, short, t),
        ("d.csv", 2, "2021-05-03,Short,1,0,1,1,0,0,R", t),
    ]
    lines = spark.createDataFrame(
        data, "source_file string, line_no int, line string, received_at timestamp")
    got = {(r["source_file"], r["line_no"]): r for r in feeds.feed_file_rows(lines).collect()}
    assert sorted(got) == [("a.csv", 2), ("a.csv", 5), ("b.csv", 2), ("b.csv", 3), ("c.csv", 2)]
    a2 = got[("a.csv", 2)]
    assert a2["country"] == "Korea, South" and a2["confirmed"] is None and a2["deaths"] == 5
    assert a2["date"] == dt.date(2021, 5, 1) and a2["who_region"] == "Region X"
    a5 = got[("a.csv", 5)]
    assert a5["date"] is None and a5["country"] == "  Padded " and a5["deaths"] == -3
    assert a5["recovered"] is None and a5["who_region"] == 'Quote "here"'
    b2 = got[("b.csv", 2)]
    assert (b2["confirmed"], b2["deaths"], b2["new_cases"], b2["active"]) == (70, 1, 7, 67)
    q = {r["source_file"]: list(r["missing_columns"]) for r in feeds.quarantined_files(lines).collect()}
    assert q == {"d.csv": ["Recovered"]}
    split = feeds.delimited_line_fields(lines).collect()
    assert [(r["line_no"], r["country"], r["confirmed"]) for r in split] == []
    assert feeds.rejected_line_count(lines).first()["rejected_lines"] == 2


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_position_readers_match_duckdb(spark, sf):
    root = sf_dir(sf)
    lines = spark.read.parquet(raw_path(root, "report_lines"))
    assert_same_rows(feeds.delimited_line_fields(lines), feeds.DELIMITED_LINE_FIELDS_SQL, root)
    assert_same_rows(feeds.raw_line_country_totals(lines), feeds.RAW_LINE_COUNTRY_TOTALS_SQL, root)


def test_inferred_read_types(spark):
    t = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)
    data = [("a.csv", 1, 'Date,Country/Region,Confirmed,Recovered,Rate,"Rate",', t),
            ("a.csv", 2, "2021-05-01,X,3,0.5,7,8,9", t),
            ("b.csv", 1, "Country/Region,Confirmed", t),
            ("b.csv", 2, "Y,99999999999", t)]
    lines = spark.createDataFrame(
        data, "source_file string, line_no int, line string, received_at timestamp")
    df = feeds.inferred_feed_read(lines)
    types = dict(df.dtypes)
    assert types["Date"] == "date" and types["Confirmed"] == "bigint"
    assert types["Recovered"] == "double" and types["Country/Region"] == types["Deaths"] == "string"
    rows = {r["line_no"] if r["source_file"] == "a.csv" else -1: r for r in df.collect()}
    assert rows[-1]["Date"] is None and rows[-1]["Confirmed"] == 99999999999
    assert rows[2]["other_columns"] == {"Rate": "7"} and rows[-1]["other_columns"] == {}


def test_headers_are_found_without_sorting_text(spark):
    lines = spark.read.parquet(raw_path(sf_dir("sf0.01"), "report_lines"))
    plan = feeds.file_headers(lines)._jdf.queryExecution().toString()
    assert "min(line_no" in plan and "SortAggregate" not in plan and "min_by" not in plan


def test_conditions_on_headers_do_not_parse_other_lines(spark):
    lines = read_raw(spark, sf_dir("sf0.01"), "report_lines")
    plan = feeds.quarantined_files(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" in plan and "regexp_extract_all" not in plan[plan.index("Join"):]
