"""Joins between orders and their lines.

Both sides are large, so these are shuffle joins on the order id, which is
nearly unique. Joins to a dimension (products, categories) are plain joins
where they are used: Spark broadcasts the dimension when its size in bytes
allows, and otherwise splits a hot key -- one product on a tenth of all lines --
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_settled

def settled_orders(orders: DataFrame, *cols: str) -> DataFrame:
    """Settled order rows (status exactly COMPLETE or CLOSED) with a date.

    Repeated order rows are kept: each copy counts, as stored."""
    return (orders.where(is_settled("order_status")
                         & F.col("order_date").isNotNull())
            .select("order_id", *cols))


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join of order rows with their item lines on the order id.

    A repeated order row or item row yields a row for each pairing;
    unmatched rows on either side drop."""
    return orders.join(items, orders["order_id"] == items["order_item_order_id"],
                       "inner")


def items_per_order(items: DataFrame, *aggs: Column) -> DataFrame:
    """Pre-aggregate item lines to one row per order id before a join.

    Summing first shrinks the shuffled side to one row per order and leaves
    it hash-partitioned by order id, so the following join on order id needs
    no second exchange for it."""
    return (items.groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(*aggs))
