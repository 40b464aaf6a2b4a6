"""Raw tables delivered as CSV files: header binding, round trips, inference and plain text."""

import os

import pytest
from pyspark.sql import functions as F

from outbreak_lens.sources import csv_files
from outbreak_lens.sources.staging import read_staged_table, stage_tables
from outbreak_lens.sources.tables import STAGED_TABLES, read_raw
from tests.conftest import sf_dir


def _write_csv(df, path):
    (df.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def test_csv_staging_round_trips_the_parquet_staging(spark, scratch):
    root = sf_dir("odd")
    csv_root = os.path.join(scratch, "csv")
    for spec in STAGED_TABLES:
        headers = csv_files.CSV_HEADERS[spec.name]
        raw = read_raw(spark, root, spec.name)
        # Reverse the column order: binding is by header name.
        cols = [F.col(name).alias(h) for name, h in reversed(list(headers.items()))]
        _write_csv(raw.select(*cols), os.path.join(csv_root, f"{spec.name}.csv"))
    from_csv = csv_files.stage_csv_tables(spark, csv_root, os.path.join(scratch, "a"))
    from_parquet = stage_tables(spark, root, os.path.join(scratch, "b"))
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())
    for spec in STAGED_TABLES:
        a = read_staged_table(spark, os.path.join(scratch, "a"), spec.name)
        b = read_staged_table(spark, os.path.join(scratch, "b"), spec.name)
        assert a.schema == b.schema, spec.name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, spec.name


def _lines(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_header_binding_extra_columns_and_missing_columns(spark, scratch):
    headers = csv_files.CSV_HEADERS["country_daily"]
    # Made-up feed rows: reordered columns, a quoted extra column, blanks and bad numbers.
    reordered = ('"Notes, free text",WHO Region,New recovered,New deaths,New cases,Active,'
                 'Recovered,Deaths,Confirmed,Country/Region,Date\n'
                 '"a, b",R,1,2,3,4,5,6,7,"Korea, South",2021-05-01\n'
                 'x,,n/a,,,,,,"1,234",Plain,2021/05/02\n')
    _lines(os.path.join(scratch, "in", "feed.csv"), reordered)
    rows = csv_files.read_typed_csv(spark, os.path.join(scratch, "in", "feed.csv"), headers).collect()
    by_country = {r["country"]: r for r in rows}
    k = by_country["Korea, South"]
    assert (k["confirmed"], k["deaths"], k["new_recovered"], k["who_region"]) == (7, 6, 1, "R")
    p = by_country["Plain"]
    assert p["date"] is None and p["confirmed"] is None and p["who_region"] is None
    _lines(os.path.join(scratch, "in", "short.csv"),
           "Date,Country/Region,Confirmed,Deaths,Active,New cases,New deaths,New recovered,WHO Region\n")
    with pytest.raises(ValueError, match="Recovered"):
        csv_files.read_typed_csv(spark, os.path.join(scratch, "in", "short.csv"), headers)


def test_renamed_files_are_configurable(spark, scratch):
    raw = read_raw(spark, sf_dir("sf0.001"), "global_daily")
    headers = csv_files.CSV_HEADERS["global_daily"]
    _write_csv(raw.select(*[F.col(n).alias(h) for n, h in headers.items()]),
               os.path.join(scratch, "csv", "world_series_v2.csv"))
    out = csv_files.stage_csv_tables(spark, os.path.join(scratch, "csv"), os.path.join(scratch, "s"),
                                     file_names={"global_daily": "world_series_v2.csv"},
                                     names=["global_daily"]).collect()
    assert out[0]["table_name"] == "global_daily" and out[0]["row_count"] == raw.count()


def test_inferred_csv_and_plain_text_lines(spark, scratch):
    # Made-up feed file with a repeated header, an empty line and a quoted thousands field.
    text = ("Date,Country/Region,Confirmed,Deaths,Recovered,Active,New cases,New deaths,New recovered,WHO Region\r\n"
            "2021-05-01,A,10,1,2,7,1,0,0,R\r\n"
            "Date,Country/Region,Confirmed,Deaths,Recovered,Active,New cases,New deaths,New recovered,WHO Region\r\n"
            "\r\n"
            '2021-05-02,B,"1,234",3,0,0,0,0,0,R\r\n'
            "2021-05-02,C,5,0,0,5,5,0,0,R\r\n")
    path = os.path.join(scratch, "feed", "f1.csv")
    _lines(path, text)
    rows = csv_files.read_delimited_text(spark, path).collect()
    assert sorted((r["country"], r["confirmed"], r["deaths"]) for r in rows) == [("A", 10, 1), ("C", 5, 0)]
    clean = os.path.join(scratch, "feed2", "f.csv")
    _lines(clean, "Date,Country/Region,Confirmed,Rate\n2021-05-01,A,10,0.5\n2021-05-02,B,12,1.5\n")
    types = dict(csv_files.read_inferred_csv(spark, clean).dtypes)
    assert types["Confirmed"] == "int" and types["Rate"] == "double" and types["Country/Region"] == "string"


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("name,text", [("Plain", "Plain"), ('"Two\nlines, ""quoted"""', 'Two\nlines, "quoted"')])
def test_large_files_are_split_unless_text_has_line_breaks(spark, scratch, end, name, text):
    headers = csv_files.CSV_HEADERS["country_profile"]
    lines = [",".join(headers.values())] + [f"{name},X,{i},1,1,1,1,1,1,1" for i in range(3000)]
    path = os.path.join(scratch, "profiles.csv")
    _lines(path, end.join(lines) + end)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = csv_files.read_typed_csv(spark, path, headers)
        tasks = df.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (tasks > 1) == (name == "Plain")
    assert sorted(df.select("population").toPandas()["population"]) == list(range(3000))
    assert {(r[0], r[1]) for r in df.select("country", "active_cases").distinct().collect()} == {(text, 1)}
