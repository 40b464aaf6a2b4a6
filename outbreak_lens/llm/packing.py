"""Concatenate and cut: training sequences of a fixed length from whole documents, almost without padding.

All documents' ids form one long row, which is cut every ``length`` ids; only the very last
sequence can be short.  Tasks encode their documents once and keep the ids with each document's
place among the task's ids.  The totals of the tasks, summed up in order, then say where each
task begins, and every document can be cut by itself: sequences that cross from one task's
documents to the next are made of pieces from both.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outbreak_lens.llm.files import new_folder
from outbreak_lens.llm.token_ids import encoder, text_runs, tokenizer_path
from outbreak_lens.llm.workers import map_batches


def encode_documents(docs: DataFrame, folder: str, tokenizer: str | None = None, end: int = 0) -> DataFrame:
    """Write and reread doc_id, part, ``before`` (the part's ids ahead of the document's), n_ids, width and ids.

    ``ids``, closed by ``end``, are little-endian numbers of ``width`` bytes each.
    """
    tokenizer = tokenizer or tokenizer_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch["text"].to_pylist()
            for lo, hi in text_runs(texts):
                ids, lengths = encoder(tokenizer).encode_with_end(texts[lo:hi], end)
                ends = np.cumsum(lengths)
                width = 2 if ids.max() < 1 << 16 else 4
                offsets = (np.concatenate([[0], ends]) * width).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(lo, hi - lo), "part": np.full(hi - lo, part, np.int64),
                    "before": before + ends - lengths, "n_ids": lengths, "width": np.full(hi - lo, width, np.int32),
                    "ids": pa.Array.from_buffers(pa.binary(), hi - lo, [
                        None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(f"<u{width}"))])})
                before += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    map_batches(rows, encode, "doc_id long, part long, before long, n_ids long, width int, ids binary").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def pack_documents(docs: DataFrame, folder: str, length: int = 1024, tokenizer: str | None = None,
                   with_ids: bool = True) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into sequences of ``length`` ids; one row per piece of a document.

    Columns: doc_id; start, the document's ids before the piece; length; ids_crc32, the checksum of
    its ids as little-endian unsigned 32-bit numbers; doc_tokens, with the closing id; sequence_id;
    offset in the sequence; and ids unless ``with_ids`` is off.  A NULL or empty text is its closing
    id alone, repeated rows are packed each, an empty table gives no pieces.  The encoded documents
    stay in ``folder``.
    """
    encoded = encode_documents(docs, folder, tokenizer)
    totals = encoded.groupBy("part").agg(F.max(F.col("before") + F.col("n_ids")).alias("total"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select("part", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("begin"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at, sizes = batch["at"].to_numpy(), batch["n_ids"].to_numpy()
            offsets = np.cumsum(sizes) - sizes
            ids = np.concatenate([np.frombuffer(own.as_buffer(), f"<u{width}").astype(np.uint32)
                                  for own, width in zip(batch["ids"], batch["width"].to_pylist())])
            pieces = (at + sizes - 1) // length - at // length + 1
            doc = np.repeat(np.arange(len(at)), pieces)
            sequence = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + (at // length)[doc]
            start = np.maximum(sequence * length - at[doc], 0)
            stop = np.minimum((sequence + 1) * length - at[doc], sizes[doc])
            lo, hi = offsets[doc] + start, offsets[doc] + stop
            out = {"doc_id": batch["doc_id"].take(pa.array(doc)), "start": start, "length": stop - start,
                   "ids_crc32": np.array([zlib.crc32(ids[a:b]) for a, b in zip(lo, hi)], np.int64),
                   "doc_tokens": sizes[doc], "sequence_id": sequence, "offset": (at[doc] + start) % length}
            if with_ids:
                out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(lo, hi[-1]).astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.record_batch(out)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    placed = encoded.join(F.broadcast(begins), "part").select("doc_id", (F.col("begin") + F.col("before")).alias("at"), "n_ids", "width", "ids")
    return map_batches(placed, cut, schema + ", ids array<int>" * with_ids)


def sequences(pieces: DataFrame, length: int = 1024, padding: int = 0) -> DataFrame:
    """sequence_id and ids of every sequence, from pieces with their ids.

    A sequence shorter than ``length`` is filled up with ``padding``, unless its length is a power
    of two.
    """
    ids = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"]))
    joined = pieces.groupBy("sequence_id").agg(ids.alias("ids"))
    short = F.size("ids")
    fill = F.when(short.bitwiseAND(short - 1) == 0, F.lit(0)).otherwise(length - short)
    return joined.select("sequence_id", F.concat("ids", F.array_repeat(F.lit(padding), fill)).alias("ids"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 1024 token ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_documents(docs, new_folder(spark, "packed"), with_ids=False)
