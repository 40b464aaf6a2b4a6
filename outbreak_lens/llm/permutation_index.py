"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which it meets a fixed set of pivots, nearest first.
Each block of vectors posts its orders in inverted files, one list per pivot with the vector and
the pivot's place.  A query reads the lists of its own nearest pivots, which gives the footrule
distance between its order and every vector's.  Orders tell directions only, so their closeness
counts by the vector's length, as an inner product does; the best by that measure, and the
block's longest vectors, are compared exactly.  Queries and vectors meet block by block, and each block returns
its best, so no task holds more than two blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from outbreak_lens.llm.workers import send_package

#: Pivots are this many vectors, chosen by a hash of their ids; ORDER of them represent a vector.
PIVOTS, ORDER = 256, 64
#: Share of a block, and least number of vectors, that are compared exactly.
RERANKED, LEAST_RERANKED = 0.12, 1024
LONGEST = 64
#: Queries and vectors that meet in one task.  Each vector is copied once per block of queries and each query once
#: per block of vectors, so larger tables take larger blocks, up to LARGEST_BLOCK vectors.
BLOCK_VECTORS, LARGEST_BLOCK, BLOCK_QUERIES = 16_384, 65_536, 65_536


def _usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = pa.chunked_array([vectors]) if isinstance(vectors, pa.Array) else vectors
    values = flat.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1)


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The ORDER nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors.astype(np.float32) @ pivots.T.astype(np.float32)), axis=1, kind="stable")[:, :ORDER]


class PivotFiles:
    """Inverted files of a block: for each pivot, the vectors near it and how early they meet it."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray) -> None:
        orders = pivot_orders(vectors, pivots)
        self.n, depth = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self._rows = by_pivot // depth
        self._weights = (depth - by_pivot % depth).astype(np.int32)
        self._bounds = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """Falls as the footrule distance of each vector's order to this one grows.

        A pivot in place i of one order and j of the other brings them closer by the smaller of
        their weights, depth - i and depth - j; a pivot missing from one counts as after its last.
        """
        close = np.zeros(self.n, np.int32)
        for place, pivot in enumerate(order):
            lo, hi = self._bounds[pivot], self._bounds[pivot + 1]
            close[self._rows[lo:hi]] += np.minimum(self._weights[lo:hi], len(order) - place)
        return close


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 pivots: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the best ``k`` vectors found in the block, as (query id, ids, inner products)."""
    files = PivotFiles(vectors, pivots)
    share = min(files.n, max(math.ceil(RERANKED * files.n), LEAST_RERANKED))
    lengths = np.linalg.norm(vectors, axis=1)
    longest = np.argsort(-lengths, kind="stable")[:LONGEST]
    found = []
    for query_id, query, order in zip(query_ids, queries, pivot_orders(queries, pivots)):
        near = np.argpartition(-files.closeness(order) * lengths, share - 1)[:share]
        near = np.union1d(near, longest)
        near = near[ids[near] != query_id]
        scores = vectors[near] @ query
        best = np.lexsort((ids[near], -scores))[:k]
        found.append((int(query_id), ids[near][best], scores[best]))
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products found for each query.

    Both tables have vec_id and embedding; a query does not find its own id.  Vectors that are NULL
    or zero, hold NULL or non-finite numbers, or differ in length from most take no part.  Equal scores
    go to the smaller vec_id; with fewer candidates all are returned; repeated rows count once.  Of
    different vectors with one vec_id the least counts, compared number by number.
    """
    single = all(t.schema["embedding"].dataType.elementType == FloatType() for t in (vectors, queries))
    clean = [t.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
             .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>" if single else "array<double>"))
             for t in (vectors, queries)]
    sizes = clean[0].groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, n = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    vectors, queries = (t.where(F.size("embedding") == size).groupBy("vec_id").agg(F.min("embedding").alias("embedding")) for t in clean)
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([row.embedding for row in chosen]).reshape(len(chosen), size)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    at_once = max(BLOCK_VECTORS, min(n // 512, LARGEST_BLOCK))
    vector_blocks, query_blocks = (max(1, math.ceil(rows / most)) for rows, most in
                                   ((n, at_once), (queries.count(), BLOCK_QUERIES)))

    def block(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    left = queries.withColumn("q", block(query_blocks)).withColumn("v", every(vector_blocks))
    right = vectors.withColumn("v", block(vector_blocks)).withColumn("q", every(query_blocks))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(stored):
            found = search_block(asked["vec_id"].to_numpy(), _matrix(asked["embedding"]),
                                 stored["vec_id"].to_numpy(), _matrix(stored["embedding"]), pivots, k)
        joined = [np.concatenate(c) if found else np.empty(0) for c in zip(*[f[1:] for f in found])] or [np.empty(0)] * 2
        return pa.table({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64),
                         "vec_id": joined[0].astype(np.int64), "score": joined[1].astype(np.float64)})

    send_package(vectors.sparkSession)
    found = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours of every embedding whose id is divisible by 20, among all others."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
