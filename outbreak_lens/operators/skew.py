"""Key-skew operators: key frequencies, a two-stage salted sum, and a per-key row-count summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_frequencies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key, most frequent first, ties by key."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("record_count"))
            .orderBy(F.col("record_count").desc(), *[F.col(k).asc() for k in keys]))


def salted_sum(df: DataFrame, keys: Sequence[str], value: str, buckets: int = 5, seed: int = 17,
               out: str = "total") -> DataFrame:
    """Sum ``value`` per key in two stages: per (key, random salt), then per key.

    The first stage spreads a hot key over ``buckets`` reducers; the second adds at most
    ``buckets`` partial sums per key.  NULLs are skipped and an all-NULL key stays NULL, so the
    result equals a plain grouped sum for any bucket count and seed.
    """
    salt = "__salt"
    partial = (df.select(*keys, value, F.floor(F.rand(seed) * F.lit(buckets)).alias(salt))
               .groupBy(*keys, salt).agg(F.sum(value).alias("__partial")))
    return partial.groupBy(*keys).agg(F.sum("__partial").alias(out))


def key_skew_summary(df: DataFrame, key: str) -> DataFrame:
    """One row describing the rows-per-key distribution of ``key``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
        F.avg("rows").alias("mean_rows"),
        F.stddev_samp("rows").alias("stddev_rows"),
        F.min("rows").alias("min_rows"),
        F.max("rows").alias("max_rows"),
    )
