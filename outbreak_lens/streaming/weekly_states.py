"""Streaming weekly county-report counts per state, with a fourteen-day allowance for late reports.

Windows are seven-day tumbling windows on the report date, aligned to ``origin``.  A report
counts in its window when it was received no later than fourteen days after the window closes
(00:00 UTC); later reports are counted separately as dropped.  The rule depends only on each
row, so the final result does not depend on arrival order or micro-batch boundaries.

Each micro-batch is counted by itself, per state, window and county, and its counts replace that
batch's own partition of the result, so a replayed batch leaves the result as it was.  Readers
add the counts up.  The stream keeps no state of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outbreak_lens.functions import day_number
from outbreak_lens.operators.merge import create_if_missing
from outbreak_lens.streaming.county_upsert import COUNTY_SCHEMA
from outbreak_lens.streaming.feed_stream import write_batch_partition

ORIGIN = dt.date(2021, 3, 1)
WINDOW_DAYS = 7
ALLOWANCE_DAYS = 14

COUNTS_SCHEMA = ("state string, window_start date, window_end date, uid bigint, accepted bigint, "
                 "dropped bigint, batch_id bigint")


def window_start(date: Column, origin: dt.date = ORIGIN, days: int = WINDOW_DAYS) -> Column:
    offset = F.floor(F.datediff(date, F.lit(origin)) / F.lit(days)) * F.lit(days)
    return F.date_add(F.lit(origin), offset.cast("int"))


def county_window_counts(reports: DataFrame, origin: dt.date = ORIGIN, days: int = WINDOW_DAYS,
                         allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """Per (state, window, county): reports accepted and reports dropped as too late."""
    start = window_start(F.col("date"), origin, days)
    with_window = reports.select(
        "state", "uid", "received_at", start.alias("window_start"),
        F.date_add(start, days).alias("window_end"))
    deadline = (day_number("window_end") + F.lit(allowance_days)).cast("bigint") * 86_400_000_000
    accepted = F.unix_micros("received_at") <= deadline
    return (with_window.groupBy("state", "window_start", "window_end", "uid")
            .agg(F.count_if(accepted).alias("accepted"), F.count_if(~accepted).alias("dropped")))


def weekly_totals(counts: DataFrame) -> DataFrame:
    """Per (state, window): accepted reports, their distinct counties and dropped reports."""
    per_county = counts.groupBy("state", "window_start", "window_end", "uid").agg(
        F.sum("accepted").alias("accepted"), F.sum("dropped").alias("dropped"))
    return per_county.groupBy("state", "window_start", "window_end").agg(
        F.sum("accepted").alias("reports"),
        F.count_if((F.col("accepted") > 0) & F.col("uid").isNotNull()).alias("counties"),
        F.sum("dropped").alias("dropped_late"))


def weekly_counts(reports: DataFrame, origin: dt.date = ORIGIN, days: int = WINDOW_DAYS,
                  allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """The totals of a whole table of reports at once."""
    return weekly_totals(county_window_counts(reports, origin, days, allowance_days))


def start_weekly_state_reports(spark: SparkSession, landing: str, result_path: str,
                               checkpoint: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(COUNTY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reports = reader.parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(county_window_counts(batch), result_path, batch_id)

    writer = (reports.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_weekly_state_reports(spark: SparkSession, landing: str, result_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything that has landed, then return rows with at least one counted report."""
    start_weekly_state_reports(spark, landing, result_path, checkpoint,
                               max_files_per_trigger).awaitTermination()
    create_if_missing(spark, result_path, COUNTS_SCHEMA, "batch_id")
    return weekly_totals(spark.read.schema(COUNTS_SCHEMA).parquet(result_path)).filter(F.col("reports") > 0)
