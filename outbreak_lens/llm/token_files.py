"""Files of token ids in ascending document order, in a compact format that reads back by block.

A file holds the ids of its documents one after another, in Simple-8b blocks of BLOCK_IDS ids.
Two Arrow streams follow, the documents (doc_id, n_tokens) and the position and length of each
block, then three numbers: where each stream starts, and the format's mark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outbreak_lens.llm.files import new_file, new_folder, one_task_each, open_file
from outbreak_lens.llm.simple8b import decode_block, encode_block
from outbreak_lens.llm.token_ids import encoder, text_runs, tokenizer_path
from outbreak_lens.llm.workers import map_batches

BLOCK_IDS = 1 << 18
MARK = int.from_bytes(b"tokens8b", "little")


def _stream(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


class TokenFileWriter:
    """Writes documents' ids to an open output file; ``close`` adds the index."""

    def __init__(self, out: pa.NativeFile) -> None:
        self._out, self._held, self._n_held, self._at = out, [], 0, 0
        self._blocks: list[tuple[int, int]] = []
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents whose ids lie one after another in ``ids``."""
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self._held.append(ids)
        self._n_held += len(ids)
        self.n_tokens += len(ids)
        if self._n_held >= BLOCK_IDS:
            held = np.concatenate(self._held)
            whole = len(held) - len(held) % BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                self._write(held[at:at + BLOCK_IDS])
            self._held, self._n_held = [held[whole:]], len(held) - whole

    def _write(self, ids: np.ndarray) -> None:
        data = encode_block(ids)
        self._out.write(data)
        self._blocks.append((self._at, len(data)))
        self._at += len(data)

    def close(self) -> None:
        if self._n_held:
            self._write(np.concatenate(self._held))
        lengths = np.concatenate([np.empty(0, np.int64), *self._lengths])
        documents = _stream(pa.table({"doc_id": pa.chunked_array(self._doc_ids, pa.int64()), "n_tokens": lengths}))
        blocks = np.array(self._blocks, np.int64).reshape(-1, 2)
        self._out.write(documents)
        self._out.write(_stream(pa.table({"at": blocks[:, 0].copy(), "bytes": blocks[:, 1].copy()})))
        self._out.write(np.array([self._at, self._at + len(documents), MARK], "<u8").tobytes())


def read_token_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of a file, as (doc_id, ids), holding one block and one document at a time."""
    with open_file(path) as file:
        size = file.size()
        documents_at, blocks_at, mark = np.frombuffer(file.read_at(24, size - 24), "<u8").tolist()
        if mark != MARK:
            raise ValueError(f"{path} is not a token file")
        documents = pa.ipc.open_stream(file.read_at(blocks_at - documents_at, documents_at)).read_all()
        blocks = pa.ipc.open_stream(file.read_at(size - 24 - blocks_at, blocks_at)).read_all()
        parts = (decode_block(file.read_at(n, at)) for at, n in zip(*(c.to_pylist() for c in blocks.columns)))
        held = np.empty(0, np.uint32)
        for doc_id, n in zip(documents["doc_id"].to_pylist(), documents["n_tokens"].to_pylist()):
            if len(held) < n:
                more, have = [held], len(held)
                while have < n:
                    more.append(next(parts))
                    have += len(more[-1])
                held = np.concatenate(more)
            yield doc_id, held[:n]
            held = held[n:]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end: int = 0) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) in ascending doc_id order, each text closed by ``end``.

    Returns one row per file: path, part, n_tokens, and start, the number of ids in files before it.
    The list is a checkpoint, so it names each finished file once; files of lost tasks are in no
    list.  A NULL text counts as empty, NULL ids come first, equal ids stay side by side, an empty
    table gives no files.
    """
    tokenizer = tokenizer or tokenizer_path()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        batches = (b for b in batches if b.num_rows)
        if (first := next(batches, None)) is None:
            return
        with new_file(folder, ".tokens") as (out, path):
            writer = TokenFileWriter(out)
            while first is not None:
                texts = first["text"].to_pylist()
                for lo, hi in text_runs(texts):
                    writer.add(first["doc_id"].slice(lo, hi - lo), *encoder(tokenizer).encode_with_end(texts[lo:hi], end))
                first = next(batches, None)
            writer.close()
        yield pa.record_batch({"path": [path], "part": pa.array([TaskContext.get().partitionId()], pa.int64()),
                               "n_tokens": pa.array([writer.n_tokens], pa.int64())})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    written = map_batches(ordered, write, "path string, part long, n_tokens long").checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in written files (path, start).

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows = [(doc_id, len(ids), zlib.crc32(ids.astype("<u4"))) for doc_id, ids in read_token_file(path)]
                doc_ids, lengths, sums = zip(*rows)
                ends = start + np.cumsum(lengths)
                yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "start": ends - np.array(lengths),
                                       "n_tokens": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    return map_batches(one_task_each(files.select("path", "start")), read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents as files, then list every document as read back from them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return read_token_files(write_token_files(docs, new_folder(spark, "token-files")))
