"""The merged feed panel against a plain line-by-line version, and on damaged lines made up for the test."""

import csv
import datetime as dt
import re
from collections import defaultdict

from pyspark.sql import functions as F

from outbreak_lens.plans.ingest import country_panel_job
from outbreak_lens.sources.feed_panel import MERGED, country_panel, excluded_files, unusable_lines
from outbreak_lens.sources.tables import REPORT_LINES, read_raw
from tests.conftest import sf_dir

LINES = "source_file string, line_no int, line string, received_at timestamp"
HEADER = "Date,Country/Region,Confirmed,Deaths,Recovered,Active,New cases,New deaths,New recovered,WHO Region"
COUNTS = HEADER.split(",")[2:9]


def plain_panel(rows):
    """(panel, unusable lines) by reading one file after the other."""
    files, latest, sources, unusable = defaultdict(dict), {}, defaultdict(set), set()
    for r in rows:
        files[r.source_file][r.line_no] = r
    for name, lines in files.items():
        header = lines[min(lines)].line.removesuffix("\r")
        names = [n.strip(" ") for n in next(csv.reader([header]))]
        if not {"Date", "Country/Region"} <= set(names):
            continue
        for r in lines.values():
            text = r.line.removesuffix("\r")
            if text in ("", header):
                continue
            values = {n: v.strip(" ") for n, v in zip(names, next(csv.reader([text])))}
            try:
                date = dt.datetime.strptime(values.get("Date", "").replace("/", "-"), "%Y-%m-%d").date()
            except ValueError:
                date = None
            country = values.get("Country/Region", "").lower()
            if not date or not country:
                unusable.add((name, r.line_no, r.line))
                continue
            sources[country, date].add(name)
            for field, column in zip([*COUNTS, "WHO Region"], MERGED):
                value = values.get(field, "")
                if field in COUNTS:
                    value = int(value.replace(",", "")) if re.fullmatch(r"-?(\d+|\d{1,3}(,\d{3})+)", value) else None
                if value not in (None, ""):
                    stamp = (r.received_at, name, r.line_no)
                    latest[country, date, column] = max(latest.get((country, date, column), (stamp, value)), (stamp, value))
    panel = {(*key, *[latest.get((*key, c), (None, None))[1] for c in MERGED], len(names)) for key, names in sources.items()}
    return panel, unusable


def test_panel_matches_a_plain_reading(spark, scratch):
    lines = read_raw(spark, sf_dir("sf0.01"), REPORT_LINES)
    panel, unusable = plain_panel(lines.collect())
    got = list(map(tuple, country_panel_job(spark, sf_dir("sf0.01"), scratch).collect()))
    assert len(got) == len(panel) and set(got) == panel
    quarantine = spark.read.parquet(f"{scratch}/staging/country_panel_quarantine.parquet")
    assert set(map(tuple, quarantine.collect())) == unusable
    shuffled = lines.unionByName(lines).orderBy(F.rand(3)).repartition(5)
    assert set(map(tuple, country_panel(shuffled).collect())) == panel


def test_repairs_and_late_files(spark):
    def file(name, day, *lines):
        return [(name, i, line, dt.datetime(2021, 5, day, tzinfo=dt.timezone.utc)) for i, line in enumerate(lines, 1)]

    rows = file("a", 2, HEADER, '2021/05/01, Peru ,"1,234",5,,n/a,1,,"12,34",Americas', "2021-05-01,,1,1,1,1,1,1,1,X",
                "01.05.2021,Peru,1,1,1,1,1,1,1,X", "2021-02-30,Peru,1,1,1,1,1,1,1,X", "")
    rows += file("b", 9, "Country/Region , Date,Deaths\r", "PERU,2021-05-01, 7 \r", "PERU,2021-05-01,\r")
    rows += file("c", 9, "Date,Deaths", "2021-05-01,9")
    lines = spark.createDataFrame(rows, LINES)
    assert list(map(tuple, country_panel(lines).collect())) == [
        ("peru", dt.date(2021, 5, 1), 1234, 7, None, None, 1, None, None, "Americas", 2)]
    assert {(r.source_file, r.line_no) for r in unusable_lines(lines).collect()} == {("a", 3), ("a", 4), ("a", 5)}
    assert list(map(tuple, excluded_files(lines).collect())) == [("c", "Date,Deaths")]
    assert country_panel(lines.limit(0)).collect() == []
