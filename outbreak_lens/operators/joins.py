"""Fact-to-dimension joins with a checked broadcast.

Country-level lookups are small in practice, but nothing guarantees it: profiles grow with the
number of places.  ``lookup_join`` counts the (already projected) dimension side and only hints
a broadcast when it is under a row bound; above it, Spark plans a shuffle join and adaptive
execution is free to split skewed partitions of the fact side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column, how: str = "inner",
                max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``on``; broadcast ``dim`` only if it has at most ``max_broadcast_rows`` rows."""
    if dim.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
