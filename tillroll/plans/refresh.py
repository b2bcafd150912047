"""Stored daily revenue, brought up to date day by day.

A status change that arrives late can settle an order of any earlier day, or
undo it. Only orders with new events can have changed, so the days to recompute
follow from those events. The orders and lines of all other days are left alone,
and their stored revenue is carried over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import calendar_date, is_settled
from tillroll.operators.lineage import materialise
from tillroll.plans.revenue import daily_revenue_unsorted
from tillroll.plans.status import (current_version_path, merge_status_changes,
                                   next_version_path)
from tillroll.session import work_path
from tillroll.sources.tables import ShopTables

STORED = "order_date date, revenue decimal(28,2), refreshed boolean"

DAILY_REVENUE_REFRESH_SQL = """
WITH old AS (SELECT order_id, arg_max(new_status, (changed_at, event_id)) AS status
             FROM order_status_log WHERE received_at < TIMESTAMP '2023-12-15' GROUP BY 1),
new AS (SELECT order_id, arg_max(new_status, (changed_at, event_id)) AS status
        FROM order_status_log GROUP BY 1),
o AS (
  SELECT s.order_id, CAST(s.order_date AS DATE) AS order_date,
    COALESCE(COALESCE(old.status, s.order_status) IN ('COMPLETE', 'CLOSED'), FALSE) AS was,
    COALESCE(COALESCE(new.status, s.order_status) IN ('COMPLETE', 'CLOSED'), FALSE) AS settled
  FROM shop_orders s LEFT JOIN old ON old.order_id = s.order_id
  LEFT JOIN new ON new.order_id = s.order_id WHERE s.order_date IS NOT NULL
), d AS (SELECT order_date, bool_or(was <> settled) AS refreshed FROM o GROUP BY 1)
SELECT o.order_date, CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue,
       any_value(d.refreshed) AS refreshed
FROM o JOIN order_items i ON i.order_item_order_id = o.order_id
JOIN d ON d.order_date = o.order_date WHERE o.settled GROUP BY 1
"""


def _publish(spark: SparkSession, table: str, daily: DataFrame) -> str:
    """Write ``daily``, one row a day, as the next version of ``table``."""
    path = next_version_path(spark, table)
    daily.coalesce(1).write.parquet(path)
    return path


def read_daily_revenue(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version: order_date, revenue and whether the last
    refresh recomputed the day."""
    path = current_version_path(spark, table)
    if path is None:
        raise FileNotFoundError(f"no stored revenue under {table}")
    return spark.read.schema(STORED).parquet(path)


def store_daily_revenue(spark: SparkSession, table: str, orders: DataFrame,
                        items: DataFrame, log: DataFrame) -> str:
    """Compute the revenue of all days, with the statuses that ``log`` gives,
    and store it as a version of ``table``."""
    daily = daily_revenue_unsorted(merge_status_changes(orders, log), items)
    return _publish(spark, table, daily.withColumn("refreshed", F.lit(False)))


def changed_days(orders: DataFrame, log: DataFrame, since: str) -> DataFrame:
    """order_date of every day with an order row that events received from
    ``since`` on have settled or unsettled."""
    start = F.lit(since).cast("timestamp_ntz")
    event = F.struct("changed_at", "event_id", "new_status")
    fresh = log.where(F.col("received_at") >= start).select("order_id")
    statuses = (log.join(fresh.distinct(), "order_id", "left_semi")
                .groupBy("order_id")
                .agg(F.max(event).alias("now"),
                     F.max(F.when(F.col("received_at") < start, event))
                     .alias("before")))

    def settled(known: str) -> Column:
        status = F.coalesce(f"{known}.new_status", "order_status")
        return F.coalesce(is_settled(status), F.lit(False))

    return (orders.where(F.col("order_date").isNotNull())
            .join(statuses, "order_id")
            .where(settled("now") != settled("before"))
            .select(calendar_date("order_date").alias("order_date")).distinct())


def refresh_daily_revenue(spark: SparkSession, table: str, orders: DataFrame,
                          items: DataFrame, log: DataFrame,
                          since: str) -> str | None:
    """Bring ``table`` up to date with the events received from ``since`` on.

    Changed days are recomputed; a day without settled sales left goes, and all
    other rows are carried over. Readers see the old version until the new one
    is complete. Returns its folder, or None if nothing changed, as when the
    same events are applied again.

    What reaches the Spark driver is one date for each changed day. Their span
    is pushed to the scan of the orders."""
    days = [r[0] for r in changed_days(orders, log, since).collect()]
    if not days:
        return None
    stored = read_daily_revenue(spark, table)
    end = max(days) + dt.timedelta(days=1)
    touched = orders.where(
        (F.col("order_date") >= F.lit(min(days)).cast("timestamp_ntz"))
        & (F.col("order_date") < F.lit(end).cast("timestamp_ntz"))
        & calendar_date("order_date").isin(days))
    events = log.join(touched.select("order_id"), "order_id", "left_semi")
    current = materialise(merge_status_changes(touched, events)
                          .where(is_settled("order_status")))
    lines = items.join(
        current.select(F.col("order_id").alias("order_item_order_id")),
        "order_item_order_id", "left_semi")
    daily = materialise(
        stored.where(~F.col("order_date").isin(days))
        .withColumn("refreshed", F.lit(False))
        .unionByName(daily_revenue_unsorted(current, lines)
                     .withColumn("refreshed", F.lit(True))))
    if daily.exceptAll(stored).isEmpty() and stored.exceptAll(daily).isEmpty():
        return None
    return _publish(spark, table, daily)


def daily_revenue_refresh_from(spark: SparkSession, base: str,
                               since: str = "2023-12-15 00:00:00"
                               ) -> DataFrame:
    """Store the revenue known before ``since`` in a new table, refresh it with
    all later events and return its rows."""
    t = ShopTables(spark, base)
    table = work_path(spark, "daily-revenue")
    earlier = t.status_log.where(
        F.col("received_at") < F.lit(since).cast("timestamp_ntz"))
    store_daily_revenue(spark, table, t.orders, t.items, earlier)
    refresh_daily_revenue(spark, table, t.orders, t.items, t.status_log, since)
    return read_daily_revenue(spark, table)
