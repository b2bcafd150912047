"""Order-table queries: filters, previews, status reports and exports.

Filters are written as predicates on stored columns wherever the semantics
allow, so Spark pushes them into the Parquet scan: a month or day prefix
becomes a timestamp range, a status test an equality.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import (REVENUE, SETTLED_STATUSES,
                                        apply_function, calendar_date,
                                        clean_status, date_text, exact_sum,
                                        month_text, parity_filter, recode)
from tillroll.operators.joins import items_per_order
from tillroll.operators.ranking import order_nulls_first
from tillroll.sources.tables import SCHEMAS, ShopTables

ORDER_COLUMNS = ["order_id", "order_date", "order_customer_id",
                 "order_status"]

ORDERS_WITH_STATUS_SQL = """
SELECT * FROM shop_orders WHERE order_status = 'COMPLETE'
"""


def orders_with_status(orders: DataFrame, status: str = "COMPLETE"
                       ) -> DataFrame:
    """Order rows whose status equals ``status`` exactly (case, spaces and
    Unicode matter); NULL never matches."""
    return orders.where(F.col("order_status") == F.lit(status))


def orders_with_status_from(spark: SparkSession, base: str) -> DataFrame:
    return orders_with_status(ShopTables(spark, base).orders)


_DAY_PREFIX = re.compile(r"^(\d{4})(?:-(0[1-9]|1[0-2])(?:-(\d{2}))?)?$")


def _prefix_range(prefix: str) -> tuple[str, str] | None:
    """Half-open timestamp range selected by a year, month or day prefix, or
    None when the prefix is not one of those forms."""
    import datetime as dt
    m = _DAY_PREFIX.match(prefix)
    if not m:
        return None
    year, mon, day = m.group(1), m.group(2), m.group(3)
    y = int(year)
    if mon is None:
        return f"{y:04d}-01-01", f"{y + 1:04d}-01-01"
    mo = int(mon)
    if day is None:
        ny, nm = (y + 1, 1) if mo == 12 else (y, mo + 1)
        return f"{y:04d}-{mo:02d}-01", f"{ny:04d}-{nm:02d}-01"
    try:
        start = dt.date(y, mo, int(day))
    except ValueError:
        return None
    return start.isoformat(), (start + dt.timedelta(days=1)).isoformat()


def date_starts_with(ts: str, prefix: str) -> Column:
    """The timestamp's 'yyyy-MM-dd HH:mm:ss' text starts with ``prefix``.

    A year, month or day prefix is turned into a range on the stored
    timestamp, which Parquet can skip row groups by; any other prefix is
    tested on the text. NULL timestamps never match."""
    rng = _prefix_range(prefix)
    if rng is not None:
        start, end = rng
        return ((F.col(ts) >= F.lit(start).cast("timestamp_ntz"))
                & (F.col(ts) < F.lit(end).cast("timestamp_ntz")))
    return date_text(ts).startswith(prefix)


ORDERS_IN_PERIOD_SQL = """
SELECT * FROM shop_orders
WHERE starts_with(strftime(order_date, '%Y-%m-%d %H:%M:%S'), '2023-11')
"""


def orders_in_period(orders: DataFrame, prefix: str = "2023-11"
                     ) -> DataFrame:
    """Order rows whose date text starts with ``prefix``: '2023', '2023-11'
    and '2023-11-24' select a year, a month and a day."""
    return orders.where(date_starts_with("order_date", prefix))


def orders_in_period_from(spark: SparkSession, base: str) -> DataFrame:
    return orders_in_period(ShopTables(spark, base).orders)


ORDERS_DATE_CONTAINS_SQL = """
SELECT * FROM shop_orders
WHERE contains(strftime(order_date, '%Y-%m-%d %H:%M:%S'), '-24 ')
"""


def orders_date_contains(orders: DataFrame, fragment: str = "-24 "
                         ) -> DataFrame:
    """Order rows whose 'yyyy-MM-dd HH:mm:ss' date text contains
    ``fragment`` anywhere; with '-24 ' every order placed on a 24th."""
    return orders.where(date_text("order_date").contains(fragment))


def orders_date_contains_from(spark: SparkSession, base: str) -> DataFrame:
    return orders_date_contains(ShopTables(spark, base).orders)


ORDERS_BY_ID_PARITY_SQL = """
SELECT * FROM shop_orders WHERE ((order_id % 2) + 2) % 2 = 0
"""


def orders_by_id_parity(orders: DataFrame, remainder: int = 0) -> DataFrame:
    """Order rows with even (0) or odd (1) ids; -3 is odd."""
    return orders.where(parity_filter("order_id", remainder))


def orders_by_id_parity_from(spark: SparkSession, base: str) -> DataFrame:
    return orders_by_id_parity(ShopTables(spark, base).orders)


PREVIEW_FIRST_ORDERS_SQL = """
SELECT * FROM shop_orders
ORDER BY order_id NULLS FIRST, order_date NULLS FIRST,
         order_customer_id NULLS FIRST, order_status NULLS FIRST
LIMIT 10
"""


def preview_first_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` order rows by id, then date, customer and status, each
    ascending with NULLs first -- a repeatable preview. Spark runs it as a
    distributed top-k: each task keeps ``n`` rows."""
    return orders.orderBy(*order_nulls_first(*ORDER_COLUMNS)).limit(n)


def preview_first_orders_from(spark: SparkSession, base: str) -> DataFrame:
    return preview_first_orders(ShopTables(spark, base).orders)


ORDER_ITEMS_WITH_ORDERS_SQL = """
SELECT o.order_id, o.order_date, o.order_customer_id, o.order_status,
       i.order_item_id, i.order_item_product_id, i.order_item_quantity,
       i.order_item_subtotal
FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
"""


def order_items_with_orders(orders: DataFrame, items: DataFrame
                            ) -> DataFrame:
    """The flat order-line table: every pairing of an order row with an
    item line of the same order id, all statuses."""
    joined = orders.join(
        items, orders["order_id"] == items["order_item_order_id"])
    return joined.select(*ORDER_COLUMNS, "order_item_id",
                         "order_item_product_id", "order_item_quantity",
                         "order_item_subtotal")


def order_items_with_orders_from(spark: SparkSession, base: str
                                 ) -> DataFrame:
    t = ShopTables(spark, base)
    return order_items_with_orders(t.orders, t.items)


ORDER_STATUS_PROFILE_SQL = """
SELECT order_status AS raw_status,
       upper(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) AS clean_status,
       COUNT(*) AS orders
FROM shop_orders GROUP BY 1
"""


def order_status_profile(orders: DataFrame) -> DataFrame:
    """Each raw status spelling (NULL included), its trimmed upper-case form
    and how many rows carry it."""
    return (orders.groupBy(F.col("order_status").alias("raw_status"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .select("raw_status", clean_status("raw_status")
                    .alias("clean_status"), "orders"))


def order_status_profile_from(spark: SparkSession, base: str) -> DataFrame:
    return order_status_profile(ShopTables(spark, base).orders)


ORDER_STATUS_RECODE_SQL = """
SELECT order_status,
       CASE WHEN order_status IN ('COMPLETE', 'CLOSED') THEN 'settled'
            ELSE 'other' END AS status_group,
       COUNT(*) AS orders
FROM shop_orders GROUP BY 1
"""


def order_status_recode(orders: DataFrame) -> DataFrame:
    """Each raw status with its group -- 'settled' for exactly COMPLETE or
    CLOSED, otherwise the default 'other' -- and its row count."""
    mapping = {s: "settled" for s in SETTLED_STATUSES}
    return (orders.groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("orders"))
            .select("order_status",
                    recode("order_status", mapping, "other")
                    .alias("status_group"), "orders"))


def order_status_recode_from(spark: SparkSession, base: str) -> DataFrame:
    return order_status_recode(ShopTables(spark, base).orders)


REVENUE_BY_STATUS_SQL = """
WITH per_order AS (
  SELECT order_item_order_id AS order_id, COUNT(*) AS n,
         SUM(order_item_subtotal) AS rev
  FROM order_items GROUP BY 1
)
SELECT o.order_status, COUNT(DISTINCT o.order_id) AS orders,
       CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS item_rows,
       CAST(SUM(p.rev) AS DECIMAL(28,2)) AS revenue
FROM shop_orders o LEFT JOIN per_order p ON p.order_id = o.order_id
GROUP BY 1
"""


def revenue_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per raw status (spellings not merged, NULL one value): distinct
    orders, joined item rows (a repeated order row doubles its lines) and
    revenue (NULL without lines)."""
    per_order = items_per_order(
        items, F.count(F.lit(1)).alias("lines"),
        F.sum("order_item_subtotal").alias("order_revenue"))
    joined = orders.select("order_id", "order_status").join(
        per_order, "order_id", "left")
    per_status_order = joined.groupBy("order_status", "order_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("order_revenue").alias("order_revenue"))
    return per_status_order.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint")
        .alias("item_rows"),
        exact_sum("order_revenue").alias("revenue"))


def revenue_by_status_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return revenue_by_status(t.orders, t.items)


# The status columns of the daily pivot, in output order, each counting rows
# whose status equals the upper-case value exactly.
PIVOT_STATUSES = ("COMPLETE", "CLOSED", "PENDING", "PENDING_PAYMENT",
                  "PROCESSING", "ON_HOLD", "CANCELED", "PAYMENT_REVIEW",
                  "SUSPECTED_FRAUD")

DAILY_STATUS_PIVOT_SQL = (
    "SELECT CAST(order_date AS DATE) AS order_date, "
    + ", ".join(f"COUNT(*) FILTER (WHERE order_status = '{s}') AS {s.lower()}"
                for s in PIVOT_STATUSES)
    + ", COUNT(*) - COUNT(*) FILTER (WHERE order_status IN ("
    + ", ".join(f"'{s}'" for s in PIVOT_STATUSES)
    + ")) AS other FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1")


def daily_status_pivot(orders: DataFrame,
                       statuses: tuple[str, ...] = PIVOT_STATUSES
                       ) -> DataFrame:
    """Per calendar day, the count of rows holding each status (one column
    per status) and 'other' for every remaining row, NULL and odd spellings
    included. Conditional counts in one aggregate: no pivot pre-pass to find
    the values."""
    counts = [F.count_if(F.col("order_status") == F.lit(s)).alias(s.lower())
              for s in statuses]
    known = F.count_if(F.col("order_status").isin(*statuses))
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(calendar_date("order_date").alias("order_date"))
            .agg(*counts, (F.count(F.lit(1)) - known).alias("other")))


def daily_status_pivot_from(spark: SparkSession, base: str) -> DataFrame:
    return daily_status_pivot(ShopTables(spark, base).orders)


def stratified_order_sample(orders: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A repeatable random sample with the same fraction from every status.

    Every row is kept independently with probability ``fraction``, which
    draws the same fraction from each status stratum without first listing the
    strata. The draw is a hash of the row's values, the number of its copy and
    the seed, so the same rows give the same sample however they are stored. Copies are
    numbered in blocks, so a row stored very often makes no huge array."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    draw = F.pmod(F.xxhash64(*orders.columns, "__copy", F.lit(seed)),
                  F.lit(1_000_000_007)) / 1_000_000_007
    return (orders.groupBy(*orders.columns).agg(F.count("*").alias("__copies"))
            .withColumn("__block", F.explode(F.sequence(
                F.lit(0), F.expr("(__copies - 1) div 4096"))))
            .withColumn("__copy", F.explode(F.sequence(
                F.col("__block") * 4096 + 1,
                F.least("__copies", F.col("__block") * 4096 + 4096))))
            .where(draw < fraction).select(*orders.columns))


def stratified_order_sample_from(spark: SparkSession, base: str) -> DataFrame:
    return stratified_order_sample(ShopTables(spark, base).orders)


def with_caller_function(df: DataFrame, out: str, fn: Callable[..., Column],
                         *cols: str) -> DataFrame:
    """Add column ``out`` = ``fn`` of one or two columns of any table."""
    return df.withColumn(out, apply_function(fn, *cols))


def apply_caller_function_from(spark: SparkSession, base: str) -> DataFrame:
    """Example use on order lines: a function of two columns (quantity times
    unit price) and of one (the subtotal doubled)."""
    items = ShopTables(spark, base).items
    with_value = with_caller_function(
        items, "list_value", lambda q, p: (q * p).cast(REVENUE),
        "order_item_quantity", "order_item_product_price")
    return with_caller_function(with_value, "double_subtotal",
                                lambda s: s * 2, "order_item_subtotal")


ORDERS_BY_MONTH_EXPORT_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_month, COUNT(*) AS rows
FROM shop_orders GROUP BY 1
"""


def export_orders_by_month(orders: DataFrame, path: str,
                           partitions: int | None = None) -> None:
    """Write the orders as Parquet, one folder per order month.

    Rows are range-partitioned on (month, order id) first: a month's rows
    sit in a few neighbouring tasks, so each month gets a few large files,
    and a busy month is split over several tasks instead of one. Rows
    without a date go to the partition Spark names for NULL. With dynamic
    partition overwrite, a rewrite replaces only the months present in
    ``orders`` and leaves the other months' folders untouched."""
    spark = orders.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (orders.withColumn("order_month", month_text("order_date"))
     .repartitionByRange(n, "order_month", "order_id")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_month").parquet(path))


def read_orders_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back; the month is read as text, never re-typed."""
    schema = T.StructType(SCHEMAS["shop_orders"].fields
                          + [T.StructField("order_month", T.StringType())])
    return spark.read.schema(schema).parquet(path)


def partition_row_counts(exported: DataFrame) -> DataFrame:
    """Rows per written month partition (NULL for the undated one)."""
    return exported.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("rows"))


def orders_by_month_export(spark: SparkSession, orders: DataFrame,
                           path: str) -> DataFrame:
    """Export ``orders`` by month to ``path`` and report each partition's row
    count, read back from what was written."""
    export_orders_by_month(orders, path)
    return partition_row_counts(read_orders_by_month(spark, path))




def orders_by_month_export_from(spark: SparkSession, base: str) -> DataFrame:
    """Export the orders table to a new folder below the shared checkpoint
    folder and report the rows of each written month partition."""
    from tillroll.session import work_path
    orders = ShopTables(spark, base).orders
    return orders_by_month_export(spark, orders,
                                  work_path(spark, "orders_by_month"))
