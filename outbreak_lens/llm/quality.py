"""Text quality by a generalised additive model with pairwise interactions.

Every document becomes a few measures of its text, each cut into bins.  Training goes round the
measures again and again, each time fitting a tree of a few leaves to what is still unexplained,
at a small rate; all trees of a measure add up to one table with a number per bin.  The pairs of
measures that explain most of the rest get tables of their own.  A score is the sum of one
number from each table, turned into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_lens.llm.files import new_folder
from outbreak_lens.llm.workers import map_batches

#: Labelled documents the model is fitted on, at most; they are chosen by a hash of their ids.
TRAINING_ROWS = 40_000
MEASURES = ["length", "word_length", "letters", "capitals", "digits", "marks", "symbols", "new_words", "repeated_lines",
            "line_length", "long_words", "short_words", "marked_words", "compressed"]
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, LEAVES = 150, 60, 0.1, 3
LEAST_IN_LEAF, SHRINKAGE = 20, 1.0

_CLASSES = np.zeros(256, np.uint8)
for _kind, _characters in enumerate((b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                     b"0123456789", b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~", b" \t\r\n\v\f"), 1):
    _CLASSES[list(_characters)] = _kind
_MARKED = re.compile(r"[^\W\d_][^\w\s]{2,}(?:\s|$)")


def text_measures(text: str | None) -> list[float]:
    """MEASURES of a whole text; an empty or NULL text measures 0 throughout."""
    if not text or not (words := text.split()):
        return [0.0] * len(MEASURES)
    data = text.encode()
    _, lower, upper, digits, marks, symbols, _ = np.bincount(_CLASSES[np.frombuffer(data, np.uint8)], minlength=7) / len(data)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in text.split("\n") if line]
    return [np.log1p(len(text)), lengths.mean(), lower + upper, upper / max(lower + upper, 1e-9), digits, marks, symbols,
            len(set(words)) / len(words) ** 0.8, 1 - len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)),
            (lengths > 15).mean(), (lengths < 3).mean(), len(_MARKED.findall(text)) / len(words),
            len(zlib.compress(data, 1)) / len(data)]


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, ``text_key`` (a hash of the text) and ``measures`` of every row of ``docs`` (doc_id, text)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[float(x) for x in text_measures(text.as_py())] for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_key": batch["text_key"],
                                   "measures": pa.array(rows, pa.list_(pa.float64()))})

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return map_batches(rows, measure, "doc_id long, text_key long, measures array<double>")


@dataclass
class AdditiveModel:
    """Bin edges of each measure, and the tables that a score adds up."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, measures: np.ndarray) -> np.ndarray:
        """The probability of label 1 for rows of measures."""
        total = np.full(len(measures), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], measures[:, k], "right")]
        for (i, j), table in self.pair_tables.items():
            total += table[np.searchsorted(self.pair_edges[i], measures[:, i], "right"),
                           np.searchsorted(self.pair_edges[j], measures[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + SHRINKAGE)


def _small_tree(gradient: np.ndarray, weight: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A step for each bin: a tree of up to LEAVES leaves over consecutive bins."""
    step, leaves = np.zeros(len(gradient)), [(0, len(gradient))]
    sums = [np.concatenate([[0], np.cumsum(x)]) for x in (gradient, weight, count)]
    while len(leaves) < LEAVES:
        best = (1e-9, None, 0)
        for lo, hi in leaves:
            cut = np.arange(lo + 1, hi)
            left, right = ([s[cut] - s[lo] for s in sums], [s[hi] - s[cut] for s in sums])
            gains = _gain(*left[:2]) + _gain(*right[:2]) - _gain(*(s[hi] - s[lo] for s in sums[:2]))
            gains[(left[2] < LEAST_IN_LEAF) | (right[2] < LEAST_IN_LEAF)] = 0
            if len(cut) and gains.max() > best[0]:
                best = (gains.max(), (lo, hi), int(cut[gains.argmax()]))
        if best[1] is None:
            break
        leaves.remove(best[1])
        leaves += [(best[1][0], best[2]), (best[2], best[1][1])]
    for lo, hi in leaves:
        g, w = (s[hi] - s[lo] for s in sums[:2])
        step[lo:hi] = g / (w + SHRINKAGE)
    return step


def _cross(gradient: np.ndarray, weight: np.ndarray, count: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair's table into four corners: its gain, and a step for each cell."""
    best, chosen = 0.0, np.zeros(gradient.shape)
    for i in range(1, gradient.shape[0]):
        for j in range(1, gradient.shape[1]):
            corners = [(slice(a, b), slice(c, d)) for a, b in ((0, i), (i, None)) for c, d in ((0, j), (j, None))]
            sums = [(gradient[c].sum(), weight[c].sum(), count[c].sum()) for c in corners]
            gain = sum(g * g / (w + SHRINKAGE) for g, w, n in sums if n >= LEAST_IN_LEAF)
            if gain > best:
                best, chosen = gain, np.zeros(gradient.shape)
                for corner, (g, w, n) in zip(corners, sums):
                    chosen[corner] = g / (w + SHRINKAGE) if n >= LEAST_IN_LEAF else 0
    return best, chosen


def fit(measures: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables to labelled rows; with one label only, or none, every score is their share of label 1."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    width = len(MEASURES)
    edges = [[np.unique(np.quantile(measures[:, k], np.arange(1, n) / n)) if len(labels) else np.empty(0) for k in range(width)]
             for n in (BINS, PAIR_BINS)]
    model = AdditiveModel(*edges, base=float(np.log(share / (1 - share))))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    if len(np.unique(labels)) < 2:
        return model
    bins = [np.searchsorted(e, measures[:, k], "right") for k, e in enumerate(model.edges)]
    total = np.full(len(labels), model.base)

    def sums(cell: np.ndarray, size: int) -> list[np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return [np.bincount(cell, w, size) for w in (labels - p, p * (1 - p), None)]

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            step = RATE * _small_tree(*sums(bins[k], len(table)))
            table += step
            total += step[bins[k]]
    coarse = [np.searchsorted(e, measures[:, k], "right") for k, e in enumerate(model.pair_edges)]
    shapes = {(i, j): (len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1) for i in range(width) for j in range(i)}
    cells = {(i, j): coarse[i] * shape[1] + coarse[j] for (i, j), shape in shapes.items()}

    def cross(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        shape = shapes[pair]
        return _cross(*(s.reshape(shape) for s in sums(cells[pair], shape[0] * shape[1])))

    strongest = sorted(shapes, key=lambda pair: -cross(pair)[0])[:PAIRS]
    model.pair_tables = {pair: np.zeros(shapes[pair]) for pair in strongest}
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pair_tables.items():
            step = RATE * cross(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(measured: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit a model to the labelled documents that are not held out, or to ``most`` of them."""
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    known = known.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    rows = measured.select("doc_id", "measures").join(known, "doc_id").select("measures", "quality").toArrow()
    measures = rows["measures"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
    order = np.lexsort(measures.T)
    return fit(measures[order], rows["quality"].to_numpy().astype(np.float64)[order])


def score_quality(docs: DataFrame, labels: DataFrame, folder: str, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1), predicted and text_key of every row of ``docs`` (doc_id, text).

    ``labels`` has doc_id and quality, 1 for good text.  Only the text is measured.  A NULL text
    counts as empty and is scored too; repeated rows stay repeated; without labels every score is
    one half; an empty table gives no rows, and other columns are ignored.  ``text_key`` is a hash of
    the text, which tells rows of one doc_id apart.  The measures of all documents stay in ``folder``.
    """
    measure_documents(docs).write.parquet(folder)
    measured = docs.sparkSession.read.parquet(folder)
    model = train(measured, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = batch["measures"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
            yield pa.record_batch({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": model.score(measures),
                                   "text_key": batch["text_key"]})

    scored = map_batches(measured.select("doc_id", held_out().alias("held_out"), "measures", "text_key"), score,
                         "doc_id long, held_out boolean, score double, text_key long")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "text_key")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    return score_quality(docs, labels, new_folder(spark, "text-measures"))
