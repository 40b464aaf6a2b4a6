"""Deterministic rankings: global top-k and best row per group.

Every ordering ends with tie-breakers so repeated runs pick the same rows.  ``top_k`` keeps the
sort and the limit adjacent so Spark plans a distributed ``TakeOrderedAndProject`` (each task
keeps its own k best rows) instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_last(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc_nulls_first(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per group of ``keys``: the first in ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit ahead of the shuffle, so
    each task forwards at most one row per key and a hot key cannot overload one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rank_col = "__rank"
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) == 1)
              .drop(rank_col))
