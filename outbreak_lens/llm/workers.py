"""Running this package's functions on batches of rows inside Spark's Python workers."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import outbreak_lens

_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Give every executor this package's modules, once per application, as ``--py-files`` would.

    Workers then import them, and keep what a module remembers from one task to the next.
    """
    context = spark.sparkContext
    if context.applicationId in _sent_to:
        return
    root = os.path.dirname(outbreak_lens.__file__)
    archive = os.path.join(tempfile.mkdtemp(prefix="outbreak-lens-code-"), "outbreak_lens.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    _sent_to.add(context.applicationId)


def free_unused_memory() -> None:
    """Hand memory that this process no longer uses back to the system; a worker lives on for later stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``rows.mapInArrow`` with this package at hand in the workers, which free their memory after each task."""
    send_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        free_unused_memory()

    return rows.mapInArrow(run, schema)
