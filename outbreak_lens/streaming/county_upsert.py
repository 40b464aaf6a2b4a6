"""Streaming upsert of county reports into the current table.

County report files land in a folder in arrival order.  A file-source stream picks them up in
micro-batches; each batch is merged into the current table with the same
latest-received-wins rule as the batch merge.  Progress lives in the checkpoint folder, so a
restarted stream resumes after the last committed batch.  A batch that was running when the
stream stopped is replayed with the same files, and because the merge is a per-key maximum,
replaying it changes nothing: no report is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from outbreak_lens.operators.merge import read_current, upsert_latest

COUNTY_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("iso2", T.StringType()),
    T.StructField("iso3", T.StringType()), T.StructField("code3", T.IntegerType()),
    T.StructField("fips", T.StringType()), T.StructField("county", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("combined_key", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("confirmed", T.LongType()), T.StructField("deaths", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])


def start_county_upsert(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``landing`` into the current table at ``table_path``."""
    reader = spark.readStream.schema(COUNTY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, batch, table_path)

    writer = (stream.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_county_upsert(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything that has landed, then return the current table."""
    query = start_county_upsert(spark, landing, table_path, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    return read_current(spark, table_path, COUNTY_SCHEMA)
