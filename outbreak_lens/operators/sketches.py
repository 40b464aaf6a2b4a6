"""Approximate aggregates for skew dashboards: distinct counts, heavy hitters, quantiles.

- Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): small sets are counted
  exactly and large ones within a fraction of a percent, in a map-side-combined aggregate.
- Heavy hitters come from an ordinary grouped count, which Spark combines before the shuffle;
  the total is read from the files' own row counts where they have them.
- Quantiles use Spark's ``percentile_approx`` with a fine accuracy setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: list[str], value: str, lg_k: int = 14,
                    out: str = "approx_distinct") -> DataFrame:
    """Per key: estimated number of distinct ``value``s (exact for small sets)."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(out))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.05, out: str = "approx_rows") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts."""
    least = min_share * df.count()
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out)).filter(F.col(out) >= least)


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per key: row count and approximate quantiles of ``value`` (rank error about n/accuracy)."""
    q = F.percentile_approx(value, probs, accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(*keys, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])
