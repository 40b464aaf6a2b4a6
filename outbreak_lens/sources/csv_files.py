"""Raw tables delivered as headed CSV files.

Columns bind by header name, never by position, so a reordered file or one with extra columns
reads the same; a file lacking a declared column is an error.  Blank or unparseable fields
become NULL.  A table is one CSV file or a folder of files that share one header layout.
Spark splits a large file over many tasks, unless quoted text in it holds line breaks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_lens.sources.feeds import STANDARD_HEADER, strip_cr
from outbreak_lens.sources.staging import STAGE_SUMMARY_SCHEMA, read_staged_table, stage_frame
from outbreak_lens.sources.tables import SPECS, STAGED_TABLES

# The CSV header of each declared column, per table, as the daily feeds and snapshots name them.
CSV_HEADERS: dict[str, dict[str, str]] = {
    "country_daily": {
        "date": "Date", "country": "Country/Region", "confirmed": "Confirmed",
        "deaths": "Deaths", "recovered": "Recovered", "active": "Active",
        "new_cases": "New cases", "new_deaths": "New deaths", "new_recovered": "New recovered",
        "who_region": "WHO Region"},
    "global_daily": {
        "date": "Date", "confirmed": "Confirmed", "deaths": "Deaths", "recovered": "Recovered",
        "active": "Active", "new_cases": "New cases", "new_deaths": "New deaths",
        "new_recovered": "New recovered", "deaths_per_100_cases": "Deaths / 100 Cases",
        "recovered_per_100_cases": "Recovered / 100 Cases"},
    "country_profile": {
        "country": "Country/Region", "continent": "Continent", "population": "Population",
        "total_cases": "TotalCases", "new_cases": "NewCases", "total_deaths": "TotalDeaths",
        "new_deaths": "NewDeaths", "total_recovered": "TotalRecovered",
        "new_recovered": "NewRecovered", "active_cases": "ActiveCases"},
    "province_daily": {
        "province": "Province/State", "country": "Country/Region", "lat": "Lat", "lon": "Long",
        "date": "Date", "confirmed": "Confirmed", "deaths": "Deaths", "recovered": "Recovered",
        "active": "Active", "who_region": "WHO Region"},
    "county_reports": {
        "uid": "UID", "iso2": "iso2", "iso3": "iso3", "code3": "code3", "fips": "FIPS",
        "county": "Admin2", "state": "Province_State", "country": "Country_Region",
        "lat": "Lat", "lon": "Long_", "confirmed": "Confirmed", "deaths": "Deaths"},
    "country_latest": {
        "country": "Country/Region", "confirmed": "Confirmed", "deaths": "Deaths",
        "recovered": "Recovered", "active": "Active", "new_cases": "New cases",
        "new_deaths": "New deaths", "new_recovered": "New recovered",
        "deaths_per_100_cases": "Deaths / 100 Cases",
        "recovered_per_100_cases": "Recovered / 100 Cases"},
}

# The file name of each table in a standard delivery.
DELIVERY_FILES = {
    "country_daily": "full_grouped.csv",
    "global_daily": "day_wise.csv",
    "country_profile": "worldometer_data.csv",
    "province_daily": "covid_19_clean_complete.csv",
    "county_reports": "usa_county_wise.csv",
    "country_latest": "country_wise_latest.csv",
}

TEXT_COLUMNS = {"country", "who_region", "continent", "province", "iso2", "iso3", "fips",
                "county", "state"}
DOUBLE_COLUMNS = {"lat", "lon", "deaths_per_100_cases", "recovered_per_100_cases"}
INT_COLUMNS = {"code3"}


def column_type(name: str) -> str:
    """Declared type of a staged column: dates, text, doubles, one int code, longs for counts."""
    if name == "date":
        return "date"
    if name in TEXT_COLUMNS:
        return "string"
    if name in DOUBLE_COLUMNS:
        return "double"
    if name in INT_COLUMNS:
        return "int"
    return "bigint"


def _typed(value: Column, dtype: str) -> Column:
    if dtype == "string":
        return F.when(value != "", value)
    if dtype == "date":
        return F.try_to_date(F.trim(value), "yyyy-MM-dd")
    return F.trim(value).try_cast(dtype)


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field goes on over the end of a line: such a line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path, lineSep="\n").where(quotes % 2 == 1).isEmpty()


def read_typed_csv(spark: SparkSession, path: str, headers: Mapping[str, str]) -> DataFrame:
    """Read a headed CSV, binding ``headers`` (staged name -> CSV header) by name.

    Every field is read as text and converted to the declared type; blank or unparseable
    values become NULL.  Raises ``ValueError`` naming the declared headers the file lacks.
    Files are read in splits; only if quoted text holds line breaks is each read as a whole.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("mode", "PERMISSIVE").option("enforceSchema", False)
           .option("multiLine", has_quoted_line_breaks(spark, path)).option("lineSep", "\n").csv(path))
    found = {c.removesuffix("\r"): c for c in raw.columns}  # lines may end in CR LF
    missing = [h for h in headers.values() if h not in found]
    if missing:
        raise ValueError(f"{path} lacks declared columns {missing}")

    def text(header: str) -> Column:
        field = F.col(f"`{found[header]}`")
        return strip_cr(field) if header != found[header] else field

    return raw.select(*[_typed(text(h), column_type(name)).alias(name) for name, h in headers.items()])


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV and let Spark infer each column's type from the data."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def read_delimited_text(spark: SparkSession, path: str, header: str = STANDARD_HEADER) -> DataFrame:
    """Read feed files as plain text, split every line on commas and pick fields by position.

    Lines equal to ``header`` (a trailing CR ignored) and empty lines are dropped.  Field 0 is
    the date text, field 1 the country, fields 2 and 3 confirmed and deaths; a line whose
    fields 2 or 3 are not plain non-negative integers is dropped.  The source file path of
    each line is kept.
    """
    text = spark.read.text(path).select(
        strip_cr("value").alias("text"), F.col("_metadata.file_path").alias("source_path"))
    body = text.filter((F.col("text") != F.lit(header)) & (F.col("text") != ""))
    fields = F.split(F.col("text"), ",", -1)

    def count(i: int) -> Column:
        v = F.get(fields, i)
        return F.when(v.rlike("^[0-9]+$"), v.try_cast("bigint"))

    out = body.select("source_path", F.get(fields, 0).alias("date_text"),
                      F.get(fields, 1).alias("country"), count(2).alias("confirmed"),
                      count(3).alias("deaths"))
    return out.filter(F.col("confirmed").isNotNull() & F.col("deaths").isNotNull())


def stage_csv_tables(spark: SparkSession, csv_root: str, staging_root: str,
                     file_names: Mapping[str, str] | None = None,
                     names: Iterable[str] | None = None) -> DataFrame:
    """Stage tables delivered as CSV: read by header, fill, write Parquet; one summary row per table.

    ``file_names`` maps a table to its file or folder under ``csv_root`` (default
    ``<table>.csv``), so renamed deliveries need no code change.
    """
    file_names = dict(file_names or {})
    specs = [SPECS[n] for n in names] if names is not None else list(STAGED_TABLES)
    rows = []
    for spec in specs:
        path = f"{csv_root.rstrip('/')}/{file_names.get(spec.name, spec.name + '.csv')}"
        typed = read_typed_csv(spark, path, CSV_HEADERS[spec.name])
        rows.append((spec.name, *stage_frame(typed, staging_root, spec)))
    return spark.createDataFrame(rows, STAGE_SUMMARY_SCHEMA)


def stage_csv_delivery(spark: SparkSession, csv_root: str, staging_root: str) -> DataFrame:
    """Stage all tables of a standard delivery folder; one row per table with what was staged.

    Beside the row and fill counts, each row names the file and sums the staged running totals
    of cases and deaths, so a delivery can be checked against its sender's figures.
    """
    summary = stage_csv_tables(spark, csv_root, staging_root, DELIVERY_FILES)

    def totals(name: str) -> DataFrame:
        staged = read_staged_table(spark, staging_root, name)
        cases, deaths = ("total_cases", "total_deaths") if name == "country_profile" else ("confirmed", "deaths")
        return staged.select(cases, deaths).agg(
            F.lit(name).alias("table_name"), F.lit(DELIVERY_FILES[name]).alias("file_name"),
            F.sum(cases).alias("confirmed_total"), F.sum(deaths).alias("deaths_total"))

    sums = reduce(DataFrame.unionByName, map(totals, DELIVERY_FILES))
    return summary.join(sums, "table_name").select(
        "table_name", "file_name", "row_count", "filled_cells", "confirmed_total", "deaths_total")
