"""Feed ingestion jobs: raw feed lines to typed rows, position-based totals, quarantine lists.

Outputs go under ``out_root/staging``: the parsed rows, the quarantine list of files whose
header lacks a declared column, and the rejected-line count of the position-based reader.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from outbreak_lens.sources import feed_panel, feeds
from outbreak_lens.sources.tables import REPORT_LINES, read_raw

log = logging.getLogger(__name__)


def _path(out_root: str, name: str) -> str:
    return f"{out_root.rstrip('/')}/staging/{name}.parquet"


def feed_file_ingest_job(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Parse every feed file by its header, write the typed rows and the quarantine list."""
    lines = read_raw(spark, raw_root, REPORT_LINES)
    rows = feeds.feed_file_rows(lines)
    rows.write.mode("overwrite").parquet(_path(out_root, "feed_rows"))
    feeds.quarantined_files(lines).write.mode("overwrite").parquet(
        _path(out_root, "feed_quarantine"))
    return spark.read.schema(rows.schema).parquet(_path(out_root, "feed_rows"))


def country_panel_job(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Merge all feed files into one row per country and day; list unusable lines and excluded files beside it."""
    lines = read_raw(spark, raw_root, REPORT_LINES)
    panel = feed_panel.country_panel(lines)
    panel.write.mode("overwrite").parquet(_path(out_root, "country_panel"))
    feed_panel.unusable_lines(lines).write.mode("overwrite").parquet(_path(out_root, "country_panel_quarantine"))
    feed_panel.excluded_files(lines).write.mode("overwrite").parquet(_path(out_root, "country_panel_excluded_files"))
    return spark.read.schema(panel.schema).parquet(_path(out_root, "country_panel"))


def _report_rejected(spark: SparkSession, lines: DataFrame, out_root: str, name: str) -> int:
    rejected = feeds.rejected_line_count(lines)
    rejected.write.mode("overwrite").parquet(_path(out_root, name))
    count = int(spark.read.parquet(_path(out_root, name)).first()["rejected_lines"])
    log.info("%s: %d rejected lines", name, count)
    return count


def delimited_line_fields_job(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Position-based fields of standard files; the rejected-line count is written beside them."""
    lines = read_raw(spark, raw_root, REPORT_LINES)
    _report_rejected(spark, lines, out_root, "delimited_lines_rejected")
    return feeds.delimited_line_fields(lines)


def raw_line_country_totals_job(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Per-country totals from raw text, written as Parquet, with the rejected-line count."""
    lines = read_raw(spark, raw_root, REPORT_LINES)
    _report_rejected(spark, lines, out_root, "raw_line_totals_rejected")
    totals = feeds.raw_line_country_totals(lines)
    totals.write.mode("overwrite").parquet(_path(out_root, "raw_line_country_totals"))
    return spark.read.schema(totals.schema).parquet(_path(out_root, "raw_line_country_totals"))


def inferred_feed_read(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every feed data line with columns typed by inference over all files."""
    return feeds.inferred_feed_read(read_raw(spark, raw_root, REPORT_LINES))
