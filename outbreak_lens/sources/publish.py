"""Publishing reports as Parquet, replacing the previous copy, with the written row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def report_path(analytics_root: str, name: str) -> str:
    return f"{analytics_root.rstrip('/')}/{name}"


def publish(df: DataFrame, analytics_root: str, name: str) -> int:
    """Overwrite report ``name`` under ``analytics_root`` and return the number of rows written.

    The count is observed during the write itself rather than by a second action.
    """
    obs = Observation(f"publish_{name}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
        report_path(analytics_root, name))
    return int(obs.get["rows"])
