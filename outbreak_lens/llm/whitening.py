"""Whiten embeddings by their principal components, found by Golub-Kahan-Lanczos bidiagonalisation.

Each step of the bidiagonalisation sends one direction to the rows and gets back, summed over the
tasks, the product of the centred rows with it and of their transpose with that.  Directions are as
long as one vector, so the driver keeps and fully reorthogonalises them; the left vectors, as long
as the table, are never stored, as each is the rows' product with a known direction.  The singular
values and vectors of the small bidiagonal matrix are those of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_lens.llm.files import new_folder
from outbreak_lens.llm.workers import map_batches

#: Entries are counted in steps of 1 / SCALE.
SCALE = 256
BLOCK_BYTES = 1 << 22
#: A part of the rows' spread below this is rounding, not another component.
NEGLIGIBLE = 1e-10


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with sums ``sums``; columns of ``components`` and their variances ``variances``."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Coordinates of centred vectors, each of unit variance over the distinct vectors."""
        return centred @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The exact sum of (n x - S)^2 over each vector's dimensions; None where it exceeds 64 bits."""
        largest = self.n * float(np.abs(vectors.astype(float)).max(initial=0)) + max(map(abs, self.sums), default=0)
        if largest ** 2 * max(1, vectors.shape[1]) < 2.0 ** 62:
            return ((vectors * self.n - np.array(self.sums, np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((vectors.astype(object) * self.n - np.array(self.sums, object)) ** 2).sum(axis=1)
        return [int(d) if d < 2 ** 63 else None for d in exact]


def whole_steps(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x) of the usable vectors, with entries as whole numbers of steps.

    Vectors that are NULL or hold a NULL or non-finite entry are left out; entries that a shorter
    vector lacks count as 0.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    usable = embeddings.where(F.col("embedding").isNotNull() & finite)
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * F.lit(float(SCALE))).cast("long"))
    dims = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    return usable.select("vec_id", F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("embedding"))).alias("x"))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def distinct_blocks(rows: DataFrame, folder: str) -> DataFrame:
    """Every distinct vector once, written and reread as matrices (``width`` and ``numbers``) of bounded size."""
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["x"])
                height = max(1, BLOCK_BYTES // (8 * vectors.shape[1]))
                parts = [vectors[i:i + height] for i in range(0, len(vectors), height)]
                yield pa.record_batch({"width": pa.array([vectors.shape[1]] * len(parts), pa.int32()),
                                       "numbers": pa.array([part.tobytes() for part in parts], pa.binary())})

    map_batches(rows.select("x").distinct(), block, "width int, numbers binary").write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for width, numbers in zip(batch["width"].to_pylist(), batch["numbers"]):
            yield np.frombuffer(numbers.as_buffer(), np.int64).reshape(-1, width)


def count_and_sums(blocks: DataFrame) -> tuple[int, tuple[int, ...]]:
    """How many vectors there are, and the exact sum of each dimension."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            safe = float(np.abs(block.astype(float)).max()) * len(block) < 2.0 ** 62
            sums = block.sum(axis=0) if safe else block.astype(object).sum(axis=0)
            yield pa.record_batch({"n": [len(block)], "sums": [[str(s) for s in sums]]})

    exact = F.posexplode(F.transform("sums", lambda s: s.cast("decimal(38,0)"))).alias("at", "part")
    counted = map_batches(blocks, count, "n long, sums array<string>")
    found = counted.select("n", exact).groupBy("at").agg(F.sum("n").alias("n"), F.sum("part").alias("sum")).collect()
    return (found[0]["n"], tuple(int(r["sum"]) for r in sorted(found))) if found else (0, ())


def _summed(blocks: DataFrame, mean: np.ndarray, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``function`` over all blocks of centred vectors; each task returns one small array."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        parts = sum(function(block - mean) for block in _blocks(batches))
        if isinstance(parts, np.ndarray):
            yield pa.record_batch({"task": [TaskContext.get().partitionId()], "part": [parts.tobytes()]})

    found = map_batches(blocks, add, "task long, part binary").collect()
    return sum(np.frombuffer(bytes(r["part"])) for r in sorted(found))


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for other in basis:
            vector = vector - (other @ vector) * other
    return vector


def bidiagonalise(products: Callable[[np.ndarray], np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (columns) and singular values of a matrix A, largest first.

    ``products(p)`` is Aᵀ(A p).  A left vector is A q for a direction q, and z = Aᵀ A q goes with
    it, so products with left vectors need no other pass.  Where a step finds nothing new, the next
    starts from a fresh direction, so equal singular values are all found.
    """
    random = np.random.default_rng(7)
    right, lefts, alphas, betas = [], [], [], []
    start, beta, scale = random.normal(size=width), 0.0, 0.0
    v = start / np.linalg.norm(start)
    for _ in range(width):
        p = v - beta * lefts[-1][0] if beta else v
        y = products(p)
        for _ in range(2):
            for q, z in lefts:
                share = q @ y
                p, y = p - share * q, y - share * z
        alpha = np.sqrt(max(p @ y, 0.0))
        scale = max(scale, alpha)
        if alpha <= NEGLIGIBLE * scale or not alpha:
            alpha, p, y = 0.0, np.zeros(width), np.zeros(width)
        else:
            p, y = p / alpha, y / alpha
        right.append(v)
        lefts.append((p, y))
        rest = _orthogonal(y - alpha * v, right)
        beta = np.linalg.norm(rest)
        if beta <= NEGLIGIBLE * scale or not beta:
            beta, rest = 0.0, _orthogonal(random.normal(size=width), right)
        if len(right) < width:
            v = _orthogonal(rest / np.linalg.norm(rest), right)
            v /= np.linalg.norm(v)
        alphas.append(alpha)
        betas.append(beta)
    _, values, turned = np.linalg.svd(np.diag(alphas) + np.diag(betas[:-1], 1))
    return np.array(right).T @ turned.T, values


def fit_whitening(rows: DataFrame, folder: str, components: int = 4) -> Whitening | None:
    """The whitening of the distinct vectors in ``rows`` (x), by their first ``components`` components.

    Fewer components are returned where the vectors spread in fewer directions, and None where they
    are all equal or there is none.  The distinct vectors stay in ``folder``.
    """
    blocks = distinct_blocks(rows, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, sums = count_and_sums(blocks)
        if n < 2:
            return None
        mean = np.array([s / n for s in sums])
        directions, values = bidiagonalise(
            lambda p: _summed(blocks, mean, lambda block: block.T @ (block @ p)), len(sums))
        kept = int((values[:components] > NEGLIGIBLE * values[0]).sum())
        fit = Whitening(n, sums, directions[:, :kept], values[:kept] ** 2 / n, float((values ** 2).sum() / n), 0.0)

        def products(block: np.ndarray) -> np.ndarray:
            white = fit.project(block)
            return (white.T @ white).ravel()

        covariance = _summed(blocks, mean, products).reshape(kept, kept) / n
        return Whitening(n, sums, fit.components, fit.variances, fit.trace, float(np.abs(covariance - np.eye(kept)).max()))
    finally:
        blocks.unpersist()


SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def whiten(embeddings: DataFrame, folder: str, components: int = 4) -> DataFrame:
    """One row per usable vector of ``embeddings`` (vec_id, embedding) and component.

    Repeated vectors count once in the fit and each get their rows; other columns are ignored.  An
    empty table, or one whose vectors are all equal, gives no rows.
    """
    rows = whole_steps(embeddings)
    fit = fit_whitening(rows, folder, components)
    if fit is None:
        return embeddings.sparkSession.createDataFrame([], SCHEMA)
    kept = len(fit.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["x"])
            row = np.repeat(np.arange(len(vectors)), kept)
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(pa.array(row)),
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(vectors)),
                "n": np.full(len(row), fit.n),
                "deviation": pa.array(fit.deviations(vectors), pa.int64()).take(pa.array(row)),
                "whitened": fit.project(vectors - fit.mean).ravel(),
                "explained": np.tile(fit.variances / fit.trace, len(vectors)),
                "identity_error": np.full(len(row), fit.identity_error)})

    return map_batches(rows.select(F.col("vec_id").cast("long"), "x"), apply, SCHEMA)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable vector of the embeddings table in its first four whitened components."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"), new_folder(spark, "distinct-vectors"))
