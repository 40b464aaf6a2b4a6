"""Continuous ingest of feed files as they land.

Each landed Parquet file holds whole feed files (all lines of a ``source_file``), so a
micro-batch always sees complete files and can bind them by their own headers with the same
parser as the batch ingest.  The file source records which files each batch took in the
checkpoint before the batch runs; a restart resumes after the last committed batch and never
hands a file to two batches.  Each batch writes its parsed rows and quarantine entries into
its own ``batch_id`` partition with dynamic overwrite, so replaying an interrupted batch
replaces its partial output instead of appending a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from outbreak_lens.operators.merge import create_if_missing
from outbreak_lens.sources import feeds

LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("received_at", T.TimestampType()),
])


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows as its own partition, in place of an earlier run of the same batch."""
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def start_feed_stream(spark: SparkSession, landing: str, rows_path: str, quarantine_path: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_partition(feeds.feed_file_rows(batch), rows_path, batch_id)
            write_batch_partition(feeds.quarantined_files(batch), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    writer = (lines.writeStream.foreachBatch(ingest_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


ROWS_SCHEMA = ("source_file string, line_no int, date date, country string, confirmed bigint, "
               "deaths bigint, recovered bigint, active bigint, new_cases bigint, "
               "new_deaths bigint, new_recovered bigint, who_region string, batch_id bigint")
QUARANTINE_SCHEMA = "source_file string, missing_columns array<string>, batch_id bigint"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    create_if_missing(spark, path, schema, "batch_id")
    return spark.read.schema(schema).parquet(path)


def staged_feed_rows(spark: SparkSession, rows_path: str) -> DataFrame:
    """All rows appended so far, in the parsed column order."""
    return _read_or_empty(spark, rows_path, ROWS_SCHEMA).select(*feeds.PARSED_COLUMNS)


def quarantine_list(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Every quarantined file so far, with the declared columns its header lacks."""
    return _read_or_empty(spark, quarantine_path, QUARANTINE_SCHEMA).select(
        "source_file", "missing_columns")


def run_feed_stream(spark: SparkSession, landing: str, rows_path: str, quarantine_path: str,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every landed file, then return the staged rows."""
    start_feed_stream(spark, landing, rows_path, quarantine_path, checkpoint,
                      max_files_per_trigger).awaitTermination()
    return staged_feed_rows(spark, rows_path)
