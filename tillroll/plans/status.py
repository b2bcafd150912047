"""Status-change feed queries: current status, merges, timings, transitions.

The feed is redelivered at least once: rows sharing an event id are
identical copies. The latest event of an order is taken with a max over a
(changed_at, event_id) struct, an aggregate that combines inside each task
before the shuffle, so neither copies nor busy orders cost a sort per order.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (SETTLED_STATUSES, micros_between,
                                        wall_clock_micros)
from tillroll.operators.sequences import consecutive_pairs
from tillroll.sources import files
from tillroll.sources.tables import SCHEMAS, ShopTables

MICROS_PER_HOUR = 3_600_000_000


CURRENT_ORDER_STATUS_SQL = """
SELECT order_id, arg_max(new_status, (changed_at, event_id)) AS status,
       MAX(changed_at) AS changed_at,
       arg_max(event_id, (changed_at, event_id)) AS event_id
FROM order_status_log GROUP BY 1
"""


def current_order_status(log: DataFrame) -> DataFrame:
    """The latest event of every order id in the feed: latest changed_at,
    ties broken by the larger event id; arrival order and copies do not
    matter."""
    latest = F.max(F.struct("changed_at", "event_id", "new_status"))
    return (log.groupBy("order_id").agg(latest.alias("__e"))
            .select("order_id", F.col("__e.new_status").alias("status"),
                    F.col("__e.changed_at").alias("changed_at"),
                    F.col("__e.event_id").alias("event_id")))


def current_order_status_from(spark: SparkSession, base: str) -> DataFrame:
    return current_order_status(ShopTables(spark, base).status_log)


MERGE_STATUS_CHANGES_SQL = """
WITH cur AS (
  SELECT order_id, arg_max(new_status, (changed_at, event_id)) AS status
  FROM order_status_log GROUP BY 1
)
SELECT o.order_id, o.order_date, o.order_customer_id,
       COALESCE(c.status, o.order_status) AS order_status
FROM shop_orders o LEFT JOIN cur c ON c.order_id = o.order_id
"""


def merge_status_changes(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Every order row as stored, with its status replaced by the order's
    current feed status when the feed has events for it. The row count is
    unchanged; merging the same feed again changes nothing."""
    current = current_order_status(log).select(
        "order_id", F.col("status").alias("__status"))
    return (orders.join(current, "order_id", "left")
            .select("order_id", "order_date", "order_customer_id",
                    F.coalesce("__status", "order_status")
                    .alias("order_status")))


def merge_status_changes_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return merge_status_changes(t.orders, t.status_log)


# --- Versioned table: readers see one committed version, never a mix -------

def _versions(spark: SparkSession, table: str) -> list[int]:
    out = []
    for name in files.list_subfolders(spark, table):
        if name.startswith("version="):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


def current_version_path(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest committed version of a versioned table.

    A version counts once Spark's commit has written its _SUCCESS marker; a
    run stopped midway leaves an uncommitted folder that readers ignore."""
    for v in reversed(_versions(spark, table)):
        path = posixpath.join(table, f"version={v:06d}")
        if files.has_success_marker(spark, path):
            return path
    return None


def next_version_path(spark: SparkSession, table: str) -> str:
    """Folder for the next version, past any uncommitted one."""
    number = max(_versions(spark, table), default=0) + 1
    return posixpath.join(table, f"version={number:06d}")


def read_versioned_orders(spark: SparkSession, table: str) -> DataFrame:
    path = current_version_path(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table}")
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(path)


def merge_status_changes_into(spark: SparkSession, table: str,
                              log: DataFrame,
                              initial_orders: DataFrame | None = None) -> str:
    """Upsert the feed into a versioned orders table and return the folder
    of the new version.

    The merge reads the current version and writes the result as the next
    version; the switch happens when Spark commits (the _SUCCESS marker), so
    readers see the old table or the new one, never a mix. A rerun with the
    same feed writes an identical version; a run stopped midway leaves an
    uncommitted folder and can simply be started again. ``initial_orders``
    seeds an empty table."""
    base = (initial_orders if current_version_path(spark, table) is None
            else read_versioned_orders(spark, table))
    if base is None:
        raise FileNotFoundError(f"{table} has no version and no seed")
    path = next_version_path(spark, table)
    merge_status_changes(base, log).write.mode("errorifexists").parquet(path)
    return path


ORDER_FULFILLMENT_TIME_SQL = """
WITH placed AS (
  SELECT order_id, MIN(order_date) AS placed_at FROM shop_orders
  WHERE order_date IS NOT NULL GROUP BY 1
), settled AS (
  SELECT order_id, MIN(changed_at) AS settled_at FROM order_status_log
  WHERE new_status IN ('COMPLETE', 'CLOSED') GROUP BY 1
)
SELECT p.order_id, p.placed_at, s.settled_at,
       (epoch_us(s.settled_at) - epoch_us(p.placed_at)) / 3600000000.0 AS hours
FROM placed p JOIN settled s ON s.order_id = p.order_id
"""


def order_fulfillment_time(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Hours from placing an order (its earliest date) to its first settled
    status change; negative if the data says so."""
    placed = (orders.where(F.col("order_date").isNotNull())
              .groupBy("order_id").agg(F.min("order_date")
                                       .alias("placed_at")))
    settled = (log.where(F.col("new_status").isin(*SETTLED_STATUSES))
               .groupBy("order_id").agg(F.min("changed_at")
                                        .alias("settled_at")))
    return placed.join(settled, "order_id").select(
        "order_id", "placed_at", "settled_at",
        (micros_between("placed_at", "settled_at") / F.lit(
            float(MICROS_PER_HOUR))).alias("hours"))


def order_fulfillment_time_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return order_fulfillment_time(t.orders, t.status_log)


LATE_STATUS_EVENTS_SQL = """
SELECT DISTINCT event_id, order_id, new_status, changed_at, received_at,
       (epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0 AS delay_seconds
FROM order_status_log
WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000
"""


def late_status_events(log: DataFrame, max_delay_seconds: float = 3600.0
                       ) -> DataFrame:
    """Events that reached the store more than ``max_delay_seconds`` after
    they happened, one row per event id, with the delay in seconds."""
    delay = micros_between("changed_at", "received_at")
    limit = int(round(max_delay_seconds * 1_000_000))
    return (log.where(delay > F.lit(limit))
            .dropDuplicates(["event_id"])
            .select("event_id", "order_id", "new_status", "changed_at",
                    "received_at",
                    (micros_between("changed_at", "received_at")
                     / F.lit(1_000_000.0)).alias("delay_seconds")))


def late_status_events_from(spark: SparkSession, base: str) -> DataFrame:
    return late_status_events(ShopTables(spark, base).status_log)


STATUS_TRANSITION_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_status_log),
p AS (
  SELECT LAG(new_status) OVER (PARTITION BY order_id ORDER BY changed_at, event_id) AS from_status,
         new_status AS to_status,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY changed_at, event_id) AS rn
  FROM e
)
SELECT from_status, to_status, COUNT(*) AS transitions FROM p WHERE rn > 1 GROUP BY 1, 2
"""


def status_transition_counts(log: DataFrame, bucket_days: int = 7
                             ) -> DataFrame:
    """How often an order's status is followed by another (or the same) one,
    ordering each order's distinct events by changed_at, then event id.

    Consecutive events come from :func:`consecutive_pairs` over week buckets
    of changed_at, so an order with very many events is still spread over
    several tasks."""
    events = log.dropDuplicates(["event_id"]).select(
        "order_id", "event_id", "new_status", "changed_at")
    day = 86_400_000_000
    bucket = F.floor(wall_clock_micros("changed_at") / F.lit(bucket_days * day))
    pairs = consecutive_pairs(events, key="order_id",
                              order_by=["changed_at", "event_id"],
                              values=["new_status"], bucket=bucket)
    return (pairs.groupBy(F.col("prev_new_status").alias("from_status"),
                          F.col("next_new_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def status_transition_counts_from(spark: SparkSession, base: str
                                  ) -> DataFrame:
    return status_transition_counts(ShopTables(spark, base).status_log)


DAILY_STATUS_BACKLOG_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_status_log),
days AS (SELECT unnest(generate_series(
  (SELECT MIN(changed_at)::DATE::TIMESTAMP FROM e),
  (SELECT MAX(changed_at)::DATE::TIMESTAMP FROM e), INTERVAL 1 DAY))::DATE AS status_date),
last AS (
  SELECT order_id, changed_at::DATE AS since,
         arg_max(new_status, (changed_at, event_id)) AS status FROM e GROUP BY 1, 2
), spans AS (
  SELECT *, LEAD(since) OVER (PARTITION BY order_id ORDER BY since) AS until FROM last
)
SELECT status_date, status, COUNT(*) AS orders
FROM days JOIN spans ON since <= status_date AND (until IS NULL OR status_date < until)
GROUP BY 1, 2
"""


def daily_status_backlog(log: DataFrame) -> DataFrame:
    """How many orders stood in each status at the end of every calendar day
    from the first event to the last.

    Each order is reduced to its last event of a day. That adds one to its
    status from this day on and takes one from the status before, so the
    backlog is a running total over the calendar: rows grow with the changes,
    never with orders times days. Arrival order and copies do not matter."""
    day = F.to_date("changed_at").alias("day")
    last = (log.groupBy("order_id", day).agg(
                F.max(F.struct("changed_at", "event_id", "new_status"))
                .alias("e"))
            .select("order_id", "day", F.col("e.new_status").alias("status")))
    # An order has at most one row a day here.
    before = F.lag("status").over(
        Window.partitionBy("order_id").orderBy("day"))
    changes = (last.withColumn("before", before)
               .select("day", F.explode(F.array(
                   F.struct("status", F.lit(1).alias("change")),
                   F.struct(F.col("before").alias("status"),
                            F.lit(-1).alias("change")))).alias("c"))
               .where("c.status is not null")
               .groupBy("day", "c.status").agg(F.sum("c.change")
                                               .alias("change")))
    ends = log.agg(F.to_date(F.max("changed_at")).alias("final"))
    calendar = (changes.groupBy("status").agg(F.min("day").alias("first"))
                .join(F.broadcast(ends), F.lit(True))  # one row
                .select("status", F.explode(F.sequence("first", "final"))
                        .alias("day")))
    running = Window.partitionBy("status").orderBy("day")
    return (calendar.join(changes, ["status", "day"], "left")
            .withColumn("orders", F.sum(F.coalesce("change", F.lit(0)))
                        .over(running))
            .where("orders > 0")
            .select(F.col("day").alias("status_date"), "status", "orders"))


def daily_status_backlog_from(spark: SparkSession, base: str) -> DataFrame:
    return daily_status_backlog(ShopTables(spark, base).status_log)
