"""One row per country and day from raw feed files that overlap, arrive late and hold damaged fields.

Fields are repaired where their meaning is plain: outer spaces go, dates may use slashes, and
counts may group their digits by commas.  A later file corrects an earlier one value by value, so
a blank never erases what is known.  Lines that name no day or no country are set aside unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outbreak_lens.sources.feeds import FEED_FIELDS, csv_fields, file_headers, strip_cr

REQUIRED = ("Date", "Country/Region")
MERGED = [name for _, name, _ in FEED_FIELDS if name not in ("date", "country")]


def _repaired(value: Column, kind: str) -> Column:
    value = F.trim(value)
    if kind == "count":
        return F.when(value.rlike("^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\\z"), F.replace(value, F.lit(",")).try_cast("bigint"))
    if kind == "date":
        return F.when(value.rlike("^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}\\z"),
                      F.try_to_date(F.replace(value, F.lit("/"), F.lit("-")), "yyyy-MM-dd"))
    return F.when(value != "", value)


def _headers(lines: DataFrame) -> DataFrame:
    names = F.transform(csv_fields(F.col("header")), lambda name: F.trim(name))
    return file_headers(lines).withColumn("names", names).withColumn(
        "usable", F.forall(F.array(*map(F.lit, REQUIRED)), lambda name: F.array_contains("names", name)))


def excluded_files(lines: DataFrame) -> DataFrame:
    """source_file and header of the files that have no column for the date or the country."""
    return _headers(lines).where("not usable").select("source_file", "header")


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Every data line of the usable files with its repaired fields; a column that a file lacks is NULL."""
    text = strip_cr("line")
    data = lines.join(_headers(lines).where("usable"), "source_file").where((text != F.col("header")) & (text != ""))
    data = data.withColumn("fields", csv_fields(text))
    fields = [_repaired(F.get("fields", (F.array_position("names", column) - 1).cast("int")), kind).alias(name)
              for column, name, kind in FEED_FIELDS]
    return data.select("source_file", "line_no", "line", "received_at", *fields)


def unusable_lines(lines: DataFrame) -> DataFrame:
    """source_file, line_no and the unchanged line wherever no valid date or no country is given."""
    return repaired_lines(lines).where("date is null or country is null").select("source_file", "line_no", "line")


def country_panel(lines: DataFrame) -> DataFrame:
    """The merged panel: each value is the latest known one of its country and day.

    Countries are told apart by their names in lower case.  The latest value is the one received
    last, ties by larger source_file, then by larger line_no.  Lines are merged file by file first,
    which also counts the files without gathering their names.
    """
    rows = repaired_lines(lines).where("date is not null and country is not null")
    rows = rows.withColumn("country_key", F.lower("country"))
    stamped = [F.max(F.when(F.col(c).isNotNull(), F.struct("received_at", "source_file", "line_no", c))).alias(c) for c in MERGED]
    by_file = rows.groupBy("country_key", "date", "source_file").agg(*stamped)
    merged = by_file.groupBy("country_key", "date").agg(*[F.max(c).alias(c) for c in MERGED],
                                                        F.count("*").alias("source_files"))
    return merged.select("country_key", "date", *[F.col(c)[c].alias(c) for c in MERGED], "source_files")
