"""Binary files that tasks write to, and read from, a folder that all machines share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from outbreak_lens.session import work_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's files in the cluster's shared folder; no earlier run has used it."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def one_task_each(files: DataFrame) -> DataFrame:
    """A list of files (path), spread over as many tasks as it has rows.

    The number is given, as Spark would join tasks by the size of the list, not of the files.
    """
    return files.repartition(max(1, files.count()), "path")


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = uri.partition(":")
    if scheme in ("s3a", "s3n"):
        uri = f"s3:{rest}"
    elif scheme == "file" and not rest.startswith("//"):
        uri = f"file://{rest}"
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[pa.NativeFile, str]]:
    """A new output file under a name of its own, so a repeated task never touches an earlier attempt's file."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, inner = _located(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    with system.open_output_stream(inner, compression=None) as out:
        yield out, path


def open_file(path: str) -> pa.NativeFile:
    """A written file, for reading at any position."""
    system, inner = _located(path)
    return system.open_input_file(inner)
