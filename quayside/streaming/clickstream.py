"""Clickstream streams: curation into Parquet and event counts.

``curate_clickstream`` streams landed click files into a curated table
partitioned by landing date, with the event time parsed.  The file sink and
the checkpoint together commit each batch exactly once: a restart resumes
after the last committed batch, so rows are neither lost nor repeated.  No
watermark is set and nothing is dropped for lateness; events days older than
their landing date are kept.

``ClickCounts`` keeps per (dt, event_type, device_type) counts of events and
distinct sessions up to date.  Distinct counts are not additive across
batches, so each batch stores its partial aggregate per session
``(dt, event_type, device_type, session_id, events)`` under its batch id (a
retried batch overwrites its own partition), and the counts are read as a
two-level aggregation over the partials.  Partials are far smaller than the
events, and a hot group is spread over its sessions before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import parse_event_ts
from quayside.streaming.raw_stream import dataset_stream, run_available

CURATED_COLUMNS = ["session_id", "customer_id", "event_time", "event_type", "page_url",
                   "device_type", "dt"]
CURATED_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("dt", T.DateType()),
])
PARTIAL_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("events", T.LongType()),
    T.StructField("dt", T.DateType()),
    T.StructField("run_id", T.LongType()),
])


def curated_clicks(clicks: DataFrame) -> DataFrame:
    """Click rows with ``event_time`` parsed (null when the text does not
    match ``yyyy-MM-dd HH:mm:ss.SSS``)."""
    return clicks.select(
        "session_id", "customer_id",
        parse_event_ts("event_timestamp").alias("event_time"),
        "event_type", "page_url", "device_type", "dt")


def curate_clickstream(spark: SparkSession, raw_root: str, out_path: str,
                       checkpoint: str) -> None:
    """Move every click file that arrived since the last run into the
    curated table (Parquet partitioned by ``dt``)."""
    clicks = dataset_stream(spark, raw_root, "clickstream")
    writer = (curated_clicks(clicks).writeStream.format("parquet")
              .option("path", out_path).partitionBy("dt").outputMode("append"))
    run_available(writer, checkpoint)


def read_curated_clicks(spark: SparkSession, out_path: str) -> DataFrame:
    """The curated click table (only files committed by the stream)."""
    return spark.read.schema(CURATED_SCHEMA).parquet(out_path).select(*CURATED_COLUMNS)


class ClickCounts:
    """Events and distinct sessions per landing date, event type and device."""

    def __init__(self, spark: SparkSession, raw_root: str, state_root: str):
        self.spark = spark
        self.raw_root = raw_root
        root = state_root.rstrip("/")
        self.checkpoint = f"{root}/checkpoint"
        self.partials = f"{root}/session_partials"

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy("dt", "event_type", "device_type", "session_id")
                   .agg(F.count(F.lit(1)).alias("events"))
                   .withColumn("run_id", F.lit(batch_id).cast("bigint")))
        # Grouping has spread the sessions evenly, so they are not moved again to be written.
        (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt", "run_id").parquet(self.partials))

    def run(self) -> None:
        clicks = dataset_stream(self.spark, self.raw_root, "clickstream")
        run_available(clicks.writeStream.foreachBatch(self._process), self.checkpoint)

    def read(self) -> DataFrame:
        partials = self.spark.read.schema(PARTIAL_SCHEMA).parquet(self.partials)
        per_session = partials.groupBy("dt", "event_type", "device_type", "session_id") \
            .agg(F.sum("events").alias("events"))
        return per_session.groupBy("dt", "event_type", "device_type").agg(
            F.sum("events").cast("bigint").alias("events"),
            F.count("session_id").cast("bigint").alias("sessions"))
