"""Partitioned layouts: the panel by report date and the profiles by country.

Each partition value is written by exactly one task: rows are hash-partitioned on the value
before the partitioned write, so each directory holds one file and later filters on the value
read only its directory (partition pruning).  Reading back uses the declared schema, so
partition values come back with their declared types and text values byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outbreak_lens.session import shuffle_partitions


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Replace ``path`` with ``df`` laid out as one directory per value of ``column``.

    The shuffle uses the session's full shuffle parallelism: adaptive execution would
    otherwise merge small inputs into one task, which then writes every directory alone.
    """
    parts = shuffle_partitions(df.sparkSession)
    df.repartition(parts, column).write.mode("overwrite").partitionBy(column).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned layout back with ``schema``'s column order and types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def partition_by_date(spark: SparkSession, country_daily: DataFrame, path: str) -> DataFrame:
    """Write the staged panel with one directory per date (NULL date included) and read it back."""
    write_partitioned(country_daily, path, "date")
    return read_partitioned(spark, path, country_daily.schema)


def partition_by_country(spark: SparkSession, country_profile: DataFrame, path: str) -> DataFrame:
    """Write the staged profiles with one directory per country and read them back."""
    write_partitioned(country_profile, path, "country")
    # A blank name has the same folder as NULL; staged names are never NULL.
    return read_partitioned(spark, path, country_profile.schema).fillna("", ["country"])
