"""A tiny hand-made shop, small enough to check results by hand.

Orders: 3 is pending, 5 has a lower-case status, 6 lies just past the month
boundary, 7 has no lines. Lines: 3 and 4 tie in revenue, 7 and 8 would expose
binary floating point, 11 names an unknown product, 12 an unknown order.
Products: 20 and 30 share a name; 50 is never sold.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ORDERS = [
    (1, ts("2014-01-01 00:00:00"), 101, "COMPLETE"),
    (2, ts("2014-01-01 00:00:00"), 102, "CLOSED"),
    (3, ts("2014-01-01 00:00:00"), 103, "PENDING"),
    (4, ts("2014-01-31 00:00:00"), 101, "COMPLETE"),
    (5, ts("2014-01-31 00:00:00"), 104, "complete"),
    (6, ts("2014-02-01 00:00:00"), 105, "CLOSED"),
    (7, ts("2014-01-15 00:00:00"), 106, "COMPLETE"),
]

ITEMS = [
    (1, 1, 10, 1, Decimal("100.00"), Decimal("100.00")),
    (2, 2, 10, 1, Decimal("100.00"), Decimal("100.00")),
    (3, 2, 20, 3, Decimal("150.00"), Decimal("50.00")),
    (4, 2, 30, 2, Decimal("150.00"), Decimal("75.00")),
    (5, 1, 40, 1, Decimal("0.10"), Decimal("0.10")),
    (6, 3, 10, 5, Decimal("500.00"), Decimal("100.00")),
    (7, 4, 40, 1, Decimal("0.10"), Decimal("0.10")),
    (8, 4, 40, 2, Decimal("0.20"), Decimal("0.10")),
    (9, 5, 20, 1, Decimal("50.00"), Decimal("50.00")),
    (10, 6, 10, 1, Decimal("100.00"), Decimal("100.00")),
    (11, 6, 99, 1, Decimal("9.99"), Decimal("9.99")),
    (12, 8, 10, 1, Decimal("100.00"), Decimal("100.00")),
]

PRODUCTS = [
    (10, 1, "Tent", None, Decimal("100.00"), ""),
    (20, 1, "Lamp", None, Decimal("50.00"), ""),
    (30, 2, "Lamp", None, Decimal("75.00"), ""),
    (40, 2, "Peg", None, Decimal("0.10"), ""),
    (50, 3, "Stove, large", None, Decimal("80.00"), ""),
]


def frame(spark: SparkSession, table: str, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table])


def shop(spark: SparkSession) -> dict[str, DataFrame]:
    return {"orders": frame(spark, "shop_orders", ORDERS),
            "items": frame(spark, "order_items", ITEMS),
            "products": frame(spark, "products", PRODUCTS)}


def write_shop(spark: SparkSession, base: str,
               extra: dict[str, list] | None = None) -> str:
    """Write the fixture as Parquet tables below ``base``."""
    tables = {"shop_orders": ORDERS, "order_items": ITEMS,
              "products": PRODUCTS, **(extra or {})}
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.parquet(
            f"{base}/{name}.parquet")
    return base
