"""Connected components of a graph given as an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outbreak_lens.session import ensure_checkpoint_dir


def _neighbour_minimum(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with the least node among u and all its neighbours, as ``low``."""
    low = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("low"))
    return pairs.join(low, "u")


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """One row (node, component) for every node of ``edges`` (a, b); the component is its least node.

    Each round links every larger neighbour of a node to the least node around it, then every
    smaller one, which leaves one star per component after a number of rounds that grows with
    the logarithm of the longest path.  Edges stay distributed; every round ends in a reliable
    checkpoint.  Rows with a NULL end are ignored, an edge from a node to itself keeps the node.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).dropna()
    loops = edges.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_neighbour_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .distinct())
        small = _neighbour_minimum(large)
        edges = (small.select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(small.select("u", F.col("low").alias("v")))
                 .where("u <> v").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return (stars.unionByName(centres).unionByName(loops)
            .groupBy("node").agg(F.min("component").alias("component")))
