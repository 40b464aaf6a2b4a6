"""Latest-wins reduction of repeated reports, and an idempotent upsert into a current table.

A report for a key can be re-sent or corrected; the current row is the one received last, ties
broken by the larger ``confirmed`` then the larger ``deaths`` (NULL lowest), then by the rest of
the row so the pick never depends on input order.  The reduction is a ``max`` over a struct whose
leading fields are the ordering keys: an ordinary aggregate that Spark combines map-side, so
repeated keys never gather in one task before they are reduced.

An upsert deals rows by partition value before it reduces them, so they are shuffled and sorted
once, for the reduction and for writing.  Only the rows of very large partitions are reduced first.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outbreak_lens.session import shuffle_partitions


COUNTY_KEYS = ("uid", "date")
COUNTY_PRECEDENCE = ("received_at", "confirmed", "deaths")
ROWS_PER_TASK = 1_500_000  # few enough to be sorted in memory
ROWS_WORTH_A_TASK = 100_000  # fewer take less time than starting their task


def latest_rows(df: DataFrame, keys: Sequence[str] = COUNTY_KEYS,
                precedence: Sequence[str] = COUNTY_PRECEDENCE) -> DataFrame:
    """One row per key: the largest by ``precedence`` (NULL lowest), then by the remaining columns."""
    rest = [c for c in df.columns if c not in keys and c not in precedence]
    packed = F.struct(*[F.col(c) for c in precedence], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(k) for k in keys],
                       *[F.col(f"__best.{c}").alias(c) for c in list(precedence) + rest]
                       ).select(*df.columns)


def create_if_missing(spark: SparkSession, path: str, schema, partition_col: str | None = None) -> None:
    """Create an empty table at ``path`` unless one is already there."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def _versions(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the table's versions so far."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path}/versions")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return [int(name) for name in names if name.isdigit()]


def _live_parts(spark: SparkSession, table_path: str) -> tuple[int, dict]:
    """The latest version and, for each partition value, the generation that holds its current rows."""
    version = max(_versions(spark, table_path), default=0)
    if not version:
        return 0, {}
    rows = spark.read.parquet(f"{table_path}/versions/{version}").collect()
    return version, {row["value"]: row["generation"] for row in rows}


def _commit(spark: SparkSession, table_path: str, version: int, live: dict, partition_type: T.DataType) -> bool:
    """Make ``live`` the given version of the table, unless another merge has made that version meanwhile.

    The list is written aside and then renamed, which fails if the name is taken, so readers see
    a version whole or not at all.
    """
    schema = T.StructType([T.StructField("value", partition_type), T.StructField("generation", T.StringType())])
    aside = f"{table_path}/versions/_{uuid.uuid4().hex}"
    spark.createDataFrame(list(live.items()), schema).coalesce(1).write.parquet(aside)
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(path) for path in (aside, f"{table_path}/versions/{version}"))
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(source, target, options)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    return True


def _among(column: str, values: Sequence) -> Column:
    """Whether ``column`` is one of ``values``, which may include NULL."""
    return F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(None in values))


def _read_parts(spark: SparkSession, table_path: str, schema: T.StructType, partition_col: str, parts: dict) -> DataFrame:
    """The rows of ``parts`` (partition value to generation); the filter names folders, so no other is read."""
    by_generation: dict[str, list] = {}
    for value, generation in parts.items():
        by_generation.setdefault(generation, []).append(value)
    if not by_generation:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("generation", T.StringType())])
    table = (spark.read.schema(stored).option("basePath", f"{table_path}/data")
             .parquet(*[f"{table_path}/data/generation={g}" for g in sorted(by_generation)]))
    wanted = F.lit(False)
    for generation, values in by_generation.items():
        wanted = wanted | ((F.col("generation") == generation) & _among(partition_col, values))
    return table.where(wanted).select(*schema.fieldNames())


def _rows_per_part(rows: DataFrame, partition_col: str) -> dict:
    return {value: n for value, n in rows.groupBy(partition_col).count().collect()}


def _merged(spark: SparkSession, rows: DataFrame, sizes: dict, keys: Sequence[str], precedence: Sequence[str],
            partition_col: str) -> DataFrame:
    """The latest row of each key, all rows of a partition value in one task and in order.

    A partition value with more than ``ROWS_PER_TASK`` rows by ``sizes`` is spread over several tasks by
    key.  Its rows are reduced beforehand, as many of them may share a key.  The others are dealt over
    many small tasks: a few large ones hold unequal numbers of partition values and leave cores idle at the end.
    """
    large = [value for value, n in sizes.items() if n > ROWS_PER_TASK]
    most_pieces = math.ceil(max(sizes.values()) / ROWS_PER_TASK)
    pieces = F.lit(1)
    if large:
        is_large = _among(partition_col, large)
        rows = rows.where(~is_large).unionByName(latest_rows(rows.where(is_large), keys, precedence))
        pieces = F.when(is_large, most_pieces).otherwise(1)
    tasks = max(shuffle_partitions(spark), min(len(sizes) * most_pieces, math.ceil(sum(sizes.values()) / ROWS_WORTH_A_TASK)))
    dealt = rows.withColumn("__piece", F.pmod(F.hash(*keys), pieces)).repartition(tasks, partition_col, "__piece")
    in_order = [partition_col, "__piece", *[k for k in keys if k != partition_col]]
    return latest_rows(dealt, in_order, precedence).drop("__piece")


def _write_generation(rows: DataFrame, table_path: str, partition_col: str) -> str:
    """Write ``rows`` as a new generation and return its name."""
    generation = uuid.uuid4().hex
    rows.write.partitionBy(partition_col).parquet(f"{table_path}/data/generation={generation}")
    return generation


def upsert_latest(spark: SparkSession, batch: DataFrame, table_path: str,
                  keys: Sequence[str] = COUNTY_KEYS, precedence: Sequence[str] = COUNTY_PRECEDENCE,
                  partition_col: str = "date", most_generations: int = 100) -> None:
    """Merge ``batch`` into the current table at ``table_path`` so each key keeps its latest row.

    The table is partitioned by ``partition_col``, whose values are few enough to list (report
    dates).  Only the partitions the batch touches are read; their merged rows go to a new
    generation folder, and a new version of the table's list of generations makes them current.  A
    merge that stops earlier leaves the table as it was, readers never see half of one, and merging
    the same batch again changes nothing.  Of two merges at the same time, the later one to finish
    builds on the other's version, and merges again where both touched the same partitions.

    With more than ``most_generations`` generations in use the table is compacted.  Folders that no
    version needs any more stay until the table's owner removes them.
    """
    kind = batch.schema[partition_col].dataType
    touched = _rows_per_part(batch, partition_col)
    if not touched:
        return
    merged_with, generation = None, ""
    while True:
        version, live = _live_parts(spark, table_path)
        before = {value: live[value] for value in touched if value in live}
        if before != merged_with:
            current = _read_parts(spark, table_path, batch.schema, partition_col, before)
            known = _rows_per_part(current, partition_col) if before else {}
            sizes = {value: n + known.get(value, 0) for value, n in touched.items()}
            merged = _merged(spark, current.unionByName(batch), sizes, keys, precedence, partition_col)
            merged_with, generation = before, _write_generation(merged, table_path, partition_col)
        live |= dict.fromkeys(touched, generation)
        if _commit(spark, table_path, version + 1, live, kind):
            break
    if len(set(live.values())) > most_generations:
        compact(spark, table_path, batch.schema, keys, partition_col)


def compact(spark: SparkSession, table_path: str, schema: T.StructType, keys: Sequence[str] = COUNTY_KEYS,
            partition_col: str = "date") -> None:
    """Bring the table's current rows together in one generation, so reading it opens few files.

    Partitions that a merge changes meanwhile keep the merge's rows.
    """
    _, found = _live_parts(spark, table_path)
    if len(set(found.values())) < 2:
        return
    rows = _read_parts(spark, table_path, schema, partition_col, found)
    # Ranges of (partition, key) spread a busy partition value over several tasks, each with few folders to write.
    dealt = rows.repartitionByRange(shuffle_partitions(spark), partition_col, *keys)
    generation = _write_generation(dealt, table_path, partition_col)
    while True:
        version, live = _live_parts(spark, table_path)
        live |= {value: generation for value, old in found.items() if live[value] == old}
        if _commit(spark, table_path, version + 1, live, schema[partition_col].dataType):
            return


def read_current(spark: SparkSession, table_path: str, schema: T.StructType, partition_col: str = "date") -> DataFrame:
    """The current table with its columns in ``schema`` order, as of the last finished merge."""
    _, live = _live_parts(spark, table_path)
    return _read_parts(spark, table_path, schema, partition_col, live)
