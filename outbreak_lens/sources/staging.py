"""Staging: raw tables to typed, filled Parquet, with per-table row and fill counts.

Each table is read once: the fill counts are gathered with ``DataFrame.observe`` while the
staged Parquet is written, so no second scan is needed to report them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outbreak_lens.sources.tables import (
    SPECS,
    STAGED_TABLES,
    TableSpec,
    fill_expressions,
    fillable_columns,
    raw_path,
    read_raw,
)

STAGE_SUMMARY_SCHEMA = "table_name string, row_count bigint, filled_cells bigint"


def staged_path(staging_root: str, name: str) -> str:
    return f"{staging_root.rstrip('/')}/{name}.parquet"


def files_state(spark: SparkSession, path: str) -> str:
    """A short text that changes whenever a file of the dataset at ``path`` is added, removed or replaced.

    It is taken from the files' names, sizes and times; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    digest = F.sum(F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)"))
    return "{} files {}".format(*files.agg(F.count("path"), digest).first())


def _state_path(staging_root: str, name: str) -> str:
    return f"{staging_root.rstrip('/')}/sources/{name}"


def write_state(spark: SparkSession, path: str, states: dict[str, str]) -> None:
    """Keep named states at ``path``, replacing earlier ones."""
    spark.createDataFrame(list(states.items()), "name string, state string").coalesce(1).write.mode("overwrite").json(path)


def read_state(spark: SparkSession, path: str) -> dict[str, str]:
    """The states kept at ``path``; none if they were never written to the end."""
    if not _finished(spark, path):
        return {}
    return {row["name"]: row["state"] for row in spark.read.schema("name string, state string").json(path).collect()}


def stage_table(spark: SparkSession, raw_root: str, staging_root: str, spec: TableSpec) -> tuple[int, int]:
    """Write one staged table (replacing any previous copy); returns (rows, NULL cells filled).

    The state of the raw files is kept beside it, so :func:`is_staged` can tell when they change.
    """
    state = files_state(spark, raw_path(raw_root, spec.name))
    counts = stage_frame(read_raw(spark, raw_root, spec.name), staging_root, spec)
    write_state(spark, _state_path(staging_root, spec.name), {spec.name: state})
    return counts


def stage_frame(raw: DataFrame, staging_root: str, spec: TableSpec) -> tuple[int, int]:
    """Fill and write ``raw`` as staged table ``spec``; returns (rows, NULL cells filled)."""
    fillable = fillable_columns(raw, spec)
    null_cells = sum((F.count_if(F.col(c).isNull()) for c in fillable), F.lit(0).cast("bigint"))
    obs = Observation(f"stage_{spec.name}")
    observed = raw.observe(obs, F.count(F.lit(1)).alias("rows"), null_cells.alias("filled"))
    observed.select(*fill_expressions(raw, spec)).write.mode("overwrite").parquet(
        staged_path(staging_root, spec.name))
    metrics = obs.get
    return int(metrics["rows"]), int(metrics["filled"])


def stage_tables(spark: SparkSession, raw_root: str, staging_root: str,
                 names: Iterable[str] | None = None) -> DataFrame:
    """Stage the named tables (default: all six) and return one summary row per table."""
    specs = [SPECS[n] for n in names] if names is not None else list(STAGED_TABLES)
    rows = [(spec.name, *stage_table(spark, raw_root, staging_root, spec)) for spec in specs]
    return spark.createDataFrame(rows, STAGE_SUMMARY_SCHEMA)


def _finished(spark: SparkSession, path: str) -> bool:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def is_staged(spark: SparkSession, raw_root: str, staging_root: str, name: str) -> bool:
    """Whether a table was staged to its end from the raw files as they are now."""
    staged = _finished(spark, staged_path(staging_root, name)) and read_state(spark, _state_path(staging_root, name))
    return bool(staged) and staged[name] == files_state(spark, raw_path(raw_root, name))


def read_staged_table(spark: SparkSession, staging_root: str, name: str) -> DataFrame:
    """A staged table as written by :func:`stage_tables`, columns in declared order."""
    return spark.read.parquet(staged_path(staging_root, name)).select(*SPECS[name].columns)


STAGE_SURVEILLANCE_TABLES_SQL = """
SELECT 'country_latest' AS table_name, count(*) AS row_count,
  CAST(count(*) FILTER (WHERE country IS NULL) + count(*) FILTER (WHERE confirmed IS NULL)
   + count(*) FILTER (WHERE deaths IS NULL) + count(*) FILTER (WHERE recovered IS NULL)
   + count(*) FILTER (WHERE active IS NULL) + count(*) FILTER (WHERE new_cases IS NULL)
   + count(*) FILTER (WHERE new_deaths IS NULL) + count(*) FILTER (WHERE new_recovered IS NULL)
   + count(*) FILTER (WHERE deaths_per_100_cases IS NULL)
   + count(*) FILTER (WHERE recovered_per_100_cases IS NULL) AS BIGINT) AS filled_cells
FROM country_latest
UNION ALL
SELECT 'province_daily', count(*),
  CAST(count(*) FILTER (WHERE province IS NULL) + count(*) FILTER (WHERE country IS NULL)
   + count(*) FILTER (WHERE lat IS NULL) + count(*) FILTER (WHERE lon IS NULL)
   + count(*) FILTER (WHERE confirmed IS NULL) + count(*) FILTER (WHERE deaths IS NULL)
   + count(*) FILTER (WHERE recovered IS NULL) + count(*) FILTER (WHERE active IS NULL)
   + count(*) FILTER (WHERE who_region IS NULL) AS BIGINT)
FROM province_daily
UNION ALL
SELECT 'global_daily', count(*),
  CAST(count(*) FILTER (WHERE confirmed IS NULL) + count(*) FILTER (WHERE deaths IS NULL)
   + count(*) FILTER (WHERE recovered IS NULL) + count(*) FILTER (WHERE active IS NULL)
   + count(*) FILTER (WHERE new_cases IS NULL) + count(*) FILTER (WHERE new_recovered IS NULL)
   + count(*) FILTER (WHERE deaths_per_100_cases IS NULL)
   + count(*) FILTER (WHERE recovered_per_100_cases IS NULL) AS BIGINT)
FROM global_daily
UNION ALL
SELECT 'country_daily', count(*),
  CAST(count(*) FILTER (WHERE country IS NULL) + count(*) FILTER (WHERE confirmed IS NULL)
   + count(*) FILTER (WHERE deaths IS NULL) + count(*) FILTER (WHERE recovered IS NULL)
   + count(*) FILTER (WHERE active IS NULL) + count(*) FILTER (WHERE new_cases IS NULL)
   + count(*) FILTER (WHERE new_deaths IS NULL) + count(*) FILTER (WHERE new_recovered IS NULL)
   + count(*) FILTER (WHERE who_region IS NULL) AS BIGINT)
FROM country_daily
UNION ALL
SELECT 'county_reports', count(*),
  CAST(count(*) FILTER (WHERE uid IS NULL) + count(*) FILTER (WHERE iso2 IS NULL)
   + count(*) FILTER (WHERE iso3 IS NULL) + count(*) FILTER (WHERE code3 IS NULL)
   + count(*) FILTER (WHERE fips IS NULL) + count(*) FILTER (WHERE county IS NULL)
   + count(*) FILTER (WHERE state IS NULL) + count(*) FILTER (WHERE country IS NULL)
   + count(*) FILTER (WHERE lat IS NULL) + count(*) FILTER (WHERE lon IS NULL) AS BIGINT)
FROM county_reports
UNION ALL
SELECT 'country_profile', count(*),
  CAST(count(*) FILTER (WHERE country IS NULL) + count(*) FILTER (WHERE continent IS NULL)
   + count(*) FILTER (WHERE population IS NULL) + count(*) FILTER (WHERE total_cases IS NULL)
   + count(*) FILTER (WHERE new_cases IS NULL) + count(*) FILTER (WHERE total_deaths IS NULL)
   + count(*) FILTER (WHERE new_deaths IS NULL) + count(*) FILTER (WHERE total_recovered IS NULL)
   + count(*) FILTER (WHERE new_recovered IS NULL) + count(*) FILTER (WHERE active_cases IS NULL) AS BIGINT)
FROM country_profile
"""
