"""Raw daily feed files, delivered as one row per physical line (``report_lines``).

A file is the set of lines sharing ``source_file``; its first line (lowest ``line_no``) is the
header.  Every step is a Spark job over lines:

- the header of each file is found by its smallest line number and then fetched, so no text is
  sorted or aggregated to find it;
- lines meet their file's header through an equi-join on ``source_file`` against one row per
  file, which adaptive execution broadcasts when small and splits when one file is hot;
- fields are cut with a quote-aware pattern (RFC 4180: commas inside quotes stay, doubled
  quotes unescape) or, for the position-based readers, a plain ``split`` on every comma.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The column names of a standard feed file, in their standard order.
DECLARED_COLUMNS = ("Date", "Country/Region", "Confirmed", "Deaths", "Recovered", "Active",
                    "New cases", "New deaths", "New recovered", "WHO Region")
STANDARD_HEADER = ",".join(DECLARED_COLUMNS)

# Declared feed columns and the staged names and kinds they parse to.
FEED_FIELDS = (
    ("Date", "date", "date"),
    ("Country/Region", "country", "text"),
    ("Confirmed", "confirmed", "count"),
    ("Deaths", "deaths", "count"),
    ("Recovered", "recovered", "count"),
    ("Active", "active", "count"),
    ("New cases", "new_cases", "count"),
    ("New deaths", "new_deaths", "count"),
    ("New recovered", "new_recovered", "count"),
    ("WHO Region", "who_region", "text"),
)

PARSED_COLUMNS = ("source_file", "line_no") + tuple(name for _, name, _ in FEED_FIELDS)


def strip_cr(c: Column | str) -> Column:
    """The line without one trailing carriage return."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, "\r\\z", "")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``source_file`` and its first line without the trailing CR.

    Copies of the first line are reduced by collecting them, not by ``distinct``: Spark would move later
    conditions on the header through that, and parse every line of the file as if it were one.
    """
    first = lines.groupBy("source_file").agg(F.min("line_no").alias("line_no"))
    return (lines.join(first, ["source_file", "line_no"])
            .groupBy("source_file").agg(F.collect_set(strip_cr("line")).alias("headers"))
            .select("source_file", F.explode("headers").alias("header")))


def _body(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of ``files`` (which carries each file's ``header``), minus header copies and empty lines."""
    joined = lines.select("source_file", "line_no", strip_cr("line").alias("text")).join(
        files, "source_file", "inner")
    return joined.filter((F.col("text") != F.col("header")) & (F.col("text") != ""))


def _plain_count(c: Column, signed: bool) -> Column:
    """``c`` as a long when it is exactly digits (optionally with a leading minus), else NULL."""
    pattern = "^-?[0-9]+\\z" if signed else "^[0-9]+\\z"
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


# Position-based reading (no quote handling)

def split_standard_lines(lines: DataFrame) -> DataFrame:
    """Data lines of standard-header files, split on every comma; adds ``accepted``.

    A line is accepted when fields 2 and 3 are plain non-negative integers.
    """
    standard = file_headers(lines).filter(F.col("header") == F.lit(STANDARD_HEADER))
    body = _body(lines, standard)
    fields = F.split(F.col("text"), ",", -1)
    confirmed = _plain_count(F.get(fields, 2), signed=False)
    deaths = _plain_count(F.get(fields, 3), signed=False)
    return body.select(
        "source_file", "line_no",
        F.get(fields, 0).alias("date_text"), F.get(fields, 1).alias("country"),
        confirmed.alias("confirmed"), deaths.alias("deaths"),
        (confirmed.isNotNull() & deaths.isNotNull()).alias("accepted"))


def delimited_line_fields(lines: DataFrame) -> DataFrame:
    """Accepted position-based rows: date text, country text, confirmed and deaths."""
    split = split_standard_lines(lines)
    return split.filter("accepted").drop("accepted")


def rejected_line_count(lines: DataFrame) -> DataFrame:
    """One row with the number of data lines of standard files that were rejected."""
    return split_standard_lines(lines).agg(
        F.count_if(~F.col("accepted")).alias("rejected_lines"))


def raw_line_country_totals(lines: DataFrame) -> DataFrame:
    """Per exact country text: summed confirmed and deaths of accepted lines and the unrounded death percentage."""
    sums = delimited_line_fields(lines).groupBy("country").agg(
        F.sum("confirmed").alias("total_confirmed"), F.sum("deaths").alias("total_deaths"))
    return sums.withColumn(
        "death_pct",
        F.when(F.col("total_confirmed") == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("total_deaths").cast("double"),
                                F.col("total_confirmed").cast("double")) * F.lit(100.0)))


# Header-bound reading (RFC 4180 quoting)

# A comma and the field after it, read forward once: quoted parts may hold commas.
_FIELD = ',((?:[^",]++|"[^"]*+(?:"|\\z))*+)'


def csv_fields(text: Column) -> Column:
    """The RFC 4180 fields of one line, unquoted; a quote left open runs to the end of the line."""
    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1)), unquote)


def parse_headers(lines: DataFrame) -> DataFrame:
    """Per file: the header's field names and, per declared column, its 1-based position (0 if absent)."""
    with_names = file_headers(lines).withColumn("names", csv_fields(F.col("header")))
    positions = {f"__pos_{i}": F.array_position("names", d).cast("int")
                 for i, d in enumerate(DECLARED_COLUMNS)}
    missing = F.filter(F.array(*[F.lit(d) for d in DECLARED_COLUMNS]),
                       lambda d: F.array_position(F.col("names"), d) == 0)
    return with_names.withColumns(positions).withColumn("missing_columns", missing)


def quarantined_files(lines: DataFrame) -> DataFrame:
    """Files whose header lacks a declared column, with the missing column names."""
    headers = parse_headers(lines)
    return (headers.filter(F.size("missing_columns") > 0)
            .select("source_file", "missing_columns"))


def _typed(value: Column, kind: str) -> Column:
    if kind == "count":
        return _plain_count(value, signed=True)
    if kind == "date":
        return F.when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"),
                      F.try_to_date(value, "yyyy-MM-dd"))
    return F.when(value != "", value)


def feed_file_rows(lines: DataFrame) -> DataFrame:
    """Typed country-day rows of every file whose header has all declared columns."""
    headers = parse_headers(lines)
    complete = headers.filter(F.size("missing_columns") == 0).drop("names", "missing_columns")
    body = _body(lines, complete).withColumn("__fields", csv_fields(F.col("text")))
    out = [F.col("source_file"), F.col("line_no")]
    for i, (_, name, kind) in enumerate(FEED_FIELDS):
        value = F.try_element_at(F.col("__fields"), F.col(f"__pos_{i}"))
        out.append(_typed(value, kind).alias(name))
    return body.select(*out)


# Type inference in the manner of a CSV reader

_INFER_ORDER = ("int", "bigint", "double", "date", "boolean", "string")


def _matches(kind: str, v: Column) -> Column:
    if kind == "int":
        return v.rlike("^[+-]?[0-9]+\\z") & v.try_cast("int").isNotNull()
    if kind == "bigint":
        return v.rlike("^[+-]?[0-9]+\\z") & v.try_cast("bigint").isNotNull()
    if kind == "double":
        return v.try_cast("double").isNotNull()
    if kind == "date":
        return v.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    if kind == "boolean":
        return F.lower(v).isin("true", "false")
    return F.lit(True)


def _undeclared(names: Column, fields: Column) -> Column:
    """A map of the fields under names that are not declared; of a repeated name, the first."""
    def entry(name: Column, i: Column) -> Column:
        wanted = (name != "") & ~name.isin(*DECLARED_COLUMNS) & (F.array_position(names, name) == i + 1)
        return F.when(wanted, F.struct(name.alias("key"), F.get(fields, i).alias("value")))
    return F.map_from_entries(F.array_compact(F.transform(names, entry)))


def inferred_feed_read(lines: DataFrame) -> DataFrame:
    """Every data line of every file, its declared columns typed by inference and all others in one map.

    Each declared column takes the narrowest of int, bigint, double, date, boolean and string that
    all its non-empty values parse as, as a CSV reader's schema inference would; one without values
    is a string.  Files bind by their own header; a file without a column gives NULL there.  The
    columns do not depend on the headers: whatever else a file holds is text in ``other_columns``,
    by name.  Only the counts that decide the types come to the driver.
    """
    headers = parse_headers(lines).drop("missing_columns")
    body = _body(lines, headers).withColumn("__fields", csv_fields(F.col("text")))
    numbers = range(len(DECLARED_COLUMNS))
    raw = [F.when(F.col(f"__pos_{i}") > 0, F.try_element_at("__fields", F.col(f"__pos_{i}"))) for i in numbers]
    values = body.select("source_file", "line_no", *[F.when(c != "", c).alias(f"__v{i}") for i, c in enumerate(raw)],
                         _undeclared(F.col("names"), F.col("__fields")).alias("other_columns"))
    checks = [F.count(f"__v{i}").alias(f"__n_{i}") for i in numbers]
    for i in numbers:
        v = F.col(f"__v{i}")
        checks += [F.count_if(v.isNotNull() & ~_matches(kind, v)).alias(f"__bad_{i}_{kind}") for kind in _INFER_ORDER[:-1]]
    found = values.agg(*checks).first()
    typed = []
    for i, name in enumerate(DECLARED_COLUMNS):
        kind = next(k for k in _INFER_ORDER if k == "string" or (found[f"__n_{i}"] and found[f"__bad_{i}_{k}"] == 0))
        v = F.col(f"__v{i}")
        if kind == "date":
            v = F.try_to_date(v, "yyyy-MM-dd")
        elif kind == "boolean":
            v = F.lower(v) == "true"
        elif kind != "string":
            v = v.try_cast(kind)
        typed.append(v.alias(name))
    return values.select("source_file", "line_no", *typed, "other_columns")


DELIMITED_LINE_FIELDS_SQL = """
WITH h AS (SELECT source_file, regexp_replace(arg_min(line, line_no), '\\r$', '') AS header
           FROM report_lines GROUP BY source_file),
b AS (SELECT l.source_file, l.line_no, regexp_replace(l.line, '\\r$', '') AS text
      FROM report_lines l JOIN h ON l.source_file = h.source_file
      WHERE h.header = 'Date,Country/Region,Confirmed,Deaths,Recovered,Active,New cases,New deaths,New recovered,WHO Region'),
f AS (SELECT source_file, line_no, string_split(text, ',') AS parts FROM b
      WHERE text <> 'Date,Country/Region,Confirmed,Deaths,Recovered,Active,New cases,New deaths,New recovered,WHO Region'
        AND text <> '')
SELECT source_file, line_no, parts[1] AS date_text, parts[2] AS country,
       CAST(parts[3] AS BIGINT) AS confirmed, CAST(parts[4] AS BIGINT) AS deaths
FROM f
WHERE regexp_full_match(coalesce(parts[3], ''), '[0-9]+') AND regexp_full_match(coalesce(parts[4], ''), '[0-9]+')
  AND length(parts[3]) < 19 AND length(parts[4]) < 19
"""

RAW_LINE_COUNTRY_TOTALS_SQL = f"""
WITH d AS ({DELIMITED_LINE_FIELDS_SQL})
SELECT country, CAST(sum(confirmed) AS BIGINT) AS total_confirmed, CAST(sum(deaths) AS BIGINT) AS total_deaths,
  CASE WHEN sum(confirmed) = 0 THEN 0.0 ELSE sum(deaths) / sum(confirmed) * 100 END AS death_pct
FROM d GROUP BY country
"""
