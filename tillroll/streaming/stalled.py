"""Alerts for orders that wait for payment too long, kept right as events come.

The stream keeps the distinct events of each order in its checkpointed state.
Every batch publishes, for the orders it touched, when they waited for payment
and what ended the wait. An alert follows from the newest word on its order and
from the latest change seen in the whole stream: it appears once the limit has
passed and goes away, or is corrected, when a late event shows another course.
So neither the order of arrival nor the cut into batches changes the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import micros_between
from tillroll.streaming.sinks import read_all_batches, write_batch
from tillroll.streaming.status import read_feed

WAITING = "PENDING_PAYMENT"
WAITS_SCHEMA = ("order_id bigint, last_change timestamp_ntz, waits array<struct<"
                "event_id: bigint, since: timestamp_ntz, until: timestamp_ntz>>,"
                " batch bigint")


def order_waits(feed: DataFrame) -> DataFrame:
    """Each order's latest change and its waits for payment: the event, its
    time and the time of the event that follows (null for the last one).
    Copies of an event are equal and count once."""
    events = F.array_sort(F.collect_set(
        F.struct("changed_at", "event_id", "new_status")))
    grouped = feed.groupBy("order_id").agg(events.alias("events"))
    waits = F.transform("events", lambda e, i: F.struct(
        e["event_id"].alias("event_id"), e["changed_at"].alias("since"),
        F.get("events", i + 1)["changed_at"].alias("until"),
        e["new_status"].alias("status")))
    waits = F.filter(waits, lambda w: w["status"] == WAITING)
    return grouped.select(
        "order_id", F.element_at("events", -1)["changed_at"]
        .alias("last_change"),
        F.transform(waits, lambda w: F.struct(
            w["event_id"].alias("event_id"), w["since"].alias("since"),
            w["until"].alias("until"))).alias("waits"))


def start_stalled_orders(spark: SparkSession, source_dir: str, output: str,
                         checkpoint: str, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Publish the waits of changed orders to ``output`` after every batch. A
    batch repeated after a failure replaces its own files."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch", F.lit(batch_id).cast("bigint")),
                    output, batch_id)

    writer = (order_waits(read_feed(spark, source_dir, files_per_batch))
              .writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="1 minute")).start()


def read_stalled_orders(spark: SparkSession, output: str,
                        limit_hours: int = 24) -> DataFrame:
    """The alerts that stand now: order_id, event_id, waiting_since and
    moved_at (null while the order still waits)."""
    published = read_all_batches(spark, output, WAITS_SCHEMA)
    newest = published.groupBy("order_id").agg(
        F.max_by("waits", "batch").alias("waits"))
    latest = published.agg(F.max("last_change").alias("now"))
    limit = F.lit(limit_hours * 3_600_000_000)
    return (newest.select("order_id", F.explode("waits").alias("wait"))
            .join(F.broadcast(latest), F.lit(True))  # one row
            .where(micros_between("wait.since", F.coalesce("wait.until",
                                                           "now")) > limit)
            .select("order_id", "wait.event_id",
                    F.col("wait.since").alias("waiting_since"),
                    F.col("wait.until").alias("moved_at")))
