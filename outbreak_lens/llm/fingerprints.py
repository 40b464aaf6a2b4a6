"""Document fingerprints by consistent weighted sampling.

A document is its word pairs, each weighted by how often it occurs.  Every one of SAMPLES draws
picks one pair together with a level of its weight, using random numbers that depend on the pair
and the draw alone: two gamma draws and a uniform one.  Two documents make the same pick with a
probability equal to their generalised Jaccard similarity, the sum of the lesser weights over
the sum of the greater ones, so the share of equal picks estimates it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_lens.llm.shingles import mix, shingle_runs
from outbreak_lens.llm.workers import map_batches
from outbreak_lens.session import shuffle_partitions

SAMPLES = 128
PAIR = 2
_TABLE_BITS = 12


def _draws(samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of gamma(2, 1), log gamma(2, 1) and uniform draws; a term's hash picks a row of each."""
    rng = np.random.default_rng(2010)
    shape = (1 << _TABLE_BITS, samples)
    return (rng.gamma(2, 1, shape).astype(np.float32), np.log(rng.gamma(2, 1, shape)).astype(np.float32),
            rng.random(shape).astype(np.float32))


_R, _LOG_C, _BETA = _draws(SAMPLES)
_LEVEL_KEY = np.uint64(0x9E3779B97F4A7C15)


def weighted_samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SAMPLES picks, two bytes each, for distinct 64-bit terms and their positive weights.

    Without terms all picks are 0, which no pick of another document is.
    """
    if not len(terms):
        return np.zeros(SAMPLES, np.uint16)
    mask = np.uint64((1 << _TABLE_BITS) - 1)
    r, log_c, beta = (table[(terms >> np.uint64(shift) & mask).astype(np.int64)]
                      for table, shift in ((_R, 0), (_LOG_C, 12), (_BETA, 24)))
    keys = log_c - r * (1 - beta)
    heavy = np.flatnonzero(weights != 1)
    levels = np.floor(np.log(weights[heavy]).astype(np.float32)[:, None] / r[heavy] + beta[heavy])
    keys[heavy] -= r[heavy] * levels
    pick = keys.argmin(axis=0)
    level = np.zeros(SAMPLES, np.int64)
    row = np.searchsorted(heavy, pick)
    found = row < len(heavy)
    found[found] = heavy[row[found]] == pick[found]
    level[found] = levels[row[found], np.flatnonzero(found)].astype(np.int64)
    picks = mix(terms[pick] + level.astype(np.uint64) * _LEVEL_KEY) >> np.uint64(48)
    return np.maximum(picks, 1).astype(np.uint16)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of picks for each text; NULL counts as empty."""
    out = np.empty((len(texts), SAMPLES), np.uint16)
    for i, run in enumerate(shingle_runs(texts, PAIR)):
        terms, counts = np.unique(run, return_counts=True)
        out[i] = weighted_samples(terms, counts)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal picks, row by row: an estimate of the generalised Jaccard similarity."""
    return (a == b).mean(axis=-1)


def _hex(picks: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in picks]


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars and fingerprint (hexadecimal) of every row of ``docs`` (doc_id, text).

    Equal texts have equal fingerprints; a NULL text counts as empty, and empty texts are alike.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_chars": batch["n_chars"],
                                   "fingerprint": _hex(fingerprints(batch["text"]))})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), "text")
    return map_batches(rows, sign, "doc_id long, n_chars long, fingerprint string")


def with_following_text(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in parts that run from the largest id down, each closed by the row that follows it.

    Adds ``part`` and ``closing``, true for the repeated first row of the next part; the last part
    closes with the very first row.  Only the ids are read to find the parts, and only as many
    rows are repeated as there are parts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    n = shuffle_partitions(docs.sparkSession)
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.2 / n)))
    part = F.lit(0)
    if bounds:
        part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b > F.coalesce("doc_id", F.lit(-2**63))))
    firsts = docs.select("doc_id", part.alias("part")).groupBy("part").agg(F.max("doc_id").alias("first")).orderBy("part").collect()
    if not firsts:
        return docs.select("*", F.lit(0).alias("part"), F.lit(False).alias("closing"))
    closes = [F.when(F.col("doc_id").eqNullSafe(F.lit(row.first)) & (F.col("own") == row.part), F.lit(firsts[i - 1].part))
              for i, row in enumerate(firsts)]
    placed = docs.withColumn("own", part).withColumn("closes", F.coalesce(*closes))
    places = F.array_compact(F.array(F.struct(F.col("own").alias("part"), F.lit(False).alias("closing")),
                                     F.when(F.col("closes").isNotNull(), F.struct(F.col("closes").alias("part"), F.lit(True).alias("closing")))))
    return placed.select("doc_id", "text", F.inline(places))


def edited_copy_likeness(docs: DataFrame) -> DataFrame:
    """How near each document's fingerprint is to that of an edited copy and of the next document.

    Documents follow one another by descending doc_id, the first after the last; rows with equal
    ids follow one another by their texts, NULL ids come last.  The edited copy of a text of n code
    points ends in the first n // 3 of the next text instead of its own last n // 3.  Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int | None, str, bool]] = []
        signed = np.empty((0, SAMPLES), np.uint16)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                held += zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), part["closing"].to_pylist())
                signed = np.concatenate([signed, fingerprints(part["text"])])
                at = [i for i, (_, _, closing) in enumerate(held[:-1]) if not closing]
                texts = [held[i][1] for i in at]
                edited = [t[:len(t) - len(t) // 3] + held[i + 1][1][:len(t) // 3] for i, t in zip(at, texts)]
                own, changed, following = signed[at], fingerprints(pa.array(edited, pa.string())), signed[[i + 1 for i in at]]
                yield pa.record_batch({
                    "doc_id": pa.array([held[i][0] for i in at], pa.int64()),
                    "n_chars": pa.array(list(map(len, texts)), pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    "fingerprint": pa.array(_hex(own), pa.string()), "edited_fingerprint": pa.array(_hex(changed), pa.string()),
                    "near_edited": likeness(own, changed), "near_next": likeness(own, following)})
                held, signed = held[-1:], signed[-1:]

    rows = with_following_text(docs).repartition("part").sortWithinPartitions(
        "part", "closing", F.desc_nulls_last("doc_id"), "text")
    return map_batches(rows, compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double")


def fingerprint_stability(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, and how near an edited copy and the next document come."""
    return edited_copy_likeness(spark.read.parquet(f"{tables}/documents.parquet"))
