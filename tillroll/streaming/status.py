"""Streaming jobs over the status-change feed.

The feed is delivered at least once, so copies of an event (same event id)
must be dropped. Without a watermark every seen event id stays in state,
which is what "a copy may arrive however late" requires; the state grows
with the number of distinct events, so it belongs in the RocksDB state store
on a cluster. The watermarked variant trades that for bounded state: it
closes each hour after a lateness allowance and drops events arriving later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import (from_wall_clock_micros,
                                        wall_clock_micros)
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming.sinks import read_latest_batch, write_batch

HOURLY_COUNTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("events", T.LongType()),
])

def as_instant(wall_clock: str) -> Column:
    """A wall-clock timestamp as an instant, reading the wall clock as UTC.

    Watermarks need instants; this mapping is independent of the session
    time zone and keeps whole hours whole."""
    return F.timestamp_micros(wall_clock_micros(wall_clock))


def as_wall_clock(instant: Column) -> Column:
    """Inverse of :func:`as_instant`."""
    return from_wall_clock_micros(F.unix_micros(instant))


def read_feed(spark: SparkSession, source_dir: str,
              files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["order_status_log"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool):
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="1 minute"))


# --- Deduplicated pass-through ---------------------------------------------

def dedup_events(feed: DataFrame) -> DataFrame:
    """Drop redelivered copies: each event id passes once, however late a
    copy arrives."""
    return feed.dropDuplicates(["event_id"])


def start_status_dedup(spark: SparkSession, source_dir: str, sink_dir: str,
                       checkpoint: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Append each distinct event once to the Parquet table ``sink_dir``.

    The file sink records committed batches in its own log, and the seen
    event ids live in the checkpointed state, so a restart resumes without
    duplicates or gaps."""
    writer = (dedup_events(read_feed(spark, source_dir, files_per_batch))
              .writeStream.outputMode("append").format("parquet")
              .option("path", sink_dir)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_dedup_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows the dedup job has committed (the file sink's log is honoured)."""
    return spark.read.schema(SCHEMAS["order_status_log"]).parquet(sink_dir)


# --- Hourly counts, every event counted -----------------------------------

def hourly_status_counts_stream(feed: DataFrame) -> DataFrame:
    """Distinct events per hour of change time and status, no event dropped
    for lateness: the hour windows stay open in state."""
    w = F.window("changed_at", "1 hour")
    return (dedup_events(feed)
            .groupBy(w.alias("w"), "new_status")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "new_status",
                    "events"))


def start_hourly_status_counts(spark: SparkSession, source_dir: str,
                               output: str, checkpoint: str,
                               files_per_batch: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Publish the complete hourly counts after every batch to ``output``."""
    stream = hourly_status_counts_stream(
        read_feed(spark, source_dir, files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    writer = (stream.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_latest_batch(spark, output, HOURLY_COUNTS_SCHEMA)


# --- Hourly counts closed by a watermark -----------------------------------

def hourly_status_counts_watermarked_stream(feed: DataFrame,
                                            lateness: str = "2 hours"
                                            ) -> DataFrame:
    """Hourly status counts that are final once the watermark -- the latest
    change time seen minus ``lateness`` -- passes the end of the hour.

    Events older than the watermark are dropped, and state (window counts
    and the ids used to drop copies) is released as hours close, so memory
    stays bounded however long the stream runs."""
    timed = feed.withColumn("__t", as_instant("changed_at"))
    w = F.window("__t", "1 hour")
    return (timed.withWatermark("__t", lateness)
            .dropDuplicates(["event_id", "__t"])
            .groupBy(w.alias("w"), "new_status")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(as_wall_clock(F.col("w.start")).alias("window_start"),
                    as_wall_clock(F.col("w.end")).alias("window_end"),
                    "new_status", "events"))


def start_hourly_status_counts_watermarked(
        spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
        lateness: str = "2 hours", files_per_batch: int | None = None,
        available_now: bool = True) -> StreamingQuery:
    """Append each closed hour's counts once to the Parquet table
    ``sink_dir``."""
    stream = hourly_status_counts_watermarked_stream(
        read_feed(spark, source_dir, files_per_batch), lateness)
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("path", sink_dir)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_watermarked_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema(HOURLY_COUNTS_SCHEMA).parquet(sink_dir)

