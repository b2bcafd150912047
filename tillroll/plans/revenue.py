"""Revenue queries: per day, day and product, month, order, and top sellers.

Revenue is always the exact DECIMAL sum of the stored line subtotal, never
quantity times price, and never a float. "Settled" orders are those whose
status is exactly COMPLETE or CLOSED. Rows count as stored: a repeated order
row or item row counts each time, which mirrors what a join does.

Plan shape: order lines are summed per order id before the join wherever the
query only needs order-level sums. The partial aggregate runs map-side, the
shuffle carries one row per order, and the join on order id reuses that hash
partitioning. Later aggregates (per day, per month) shrink the data further
before their own small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (REVENUE, calendar_date, exact_sum,
                                        in_month, month_text, parse_month)
from tillroll.operators.joins import (items_per_order, order_lines,
                                      settled_orders)
from tillroll.operators.lineage import materialise
from tillroll.sources.tables import ShopTables

# ---------------------------------------------------------------------------
# Revenue per day

DAILY_REVENUE_SQL = """
SELECT CAST(o.order_date AS DATE) AS order_date,
       CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM shop_orders o
JOIN order_items i ON i.order_item_order_id = o.order_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED') AND o.order_date IS NOT NULL
GROUP BY 1
ORDER BY 1
"""


def daily_revenue_unsorted(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Settled revenue per calendar day, without the final sort."""
    per_order = items_per_order(
        items, F.sum("order_item_subtotal").alias("order_revenue"))
    settled = settled_orders(orders, "order_date")
    return (settled.join(per_order, "order_id")
            .groupBy(calendar_date("order_date").alias("order_date"))
            .agg(exact_sum("order_revenue").alias("revenue")))


def daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Settled revenue per calendar day, in date order.

    A day has a row only when at least one item joins a settled order; its
    revenue is NULL only when every joined subtotal is NULL."""
    return daily_revenue_unsorted(orders, items).orderBy("order_date")


def daily_revenue_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return daily_revenue(t.orders, t.items)


# ---------------------------------------------------------------------------
# Revenue per day and product

DAILY_PRODUCT_REVENUE_SQL = """
SELECT CAST(o.order_date AS DATE) AS order_date,
       i.order_item_product_id,
       CAST(ROUND(SUM(i.order_item_subtotal), 2) AS DECIMAL(28,2)) AS revenue
FROM shop_orders o
JOIN order_items i ON i.order_item_order_id = o.order_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED') AND o.order_date IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 3 DESC
"""


def daily_product_revenue_unsorted(orders: DataFrame,
                                   items: DataFrame) -> DataFrame:
    settled = settled_orders(orders, "order_date")
    lines = order_lines(settled, items.select(
        "order_item_order_id", "order_item_product_id", "order_item_subtotal"))
    return (lines.groupBy(calendar_date("order_date").alias("order_date"),
                          "order_item_product_id")
            .agg(F.round(F.sum("order_item_subtotal"), 2).cast(REVENUE)
                 .alias("revenue")))


def daily_product_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Settled revenue per calendar day and product id, rounded to cents,
    sorted by day, then revenue descending. Products are identified by id;
    ids missing from the catalogue still get rows."""
    return daily_product_revenue_unsorted(orders, items).orderBy(
        F.asc("order_date"), F.desc("revenue"))


def daily_product_revenue_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return daily_product_revenue(t.orders, t.items)


# The same job written in Spark SQL over DataFrame arguments, so it cannot
# clash with views a caller has registered.
DAILY_PRODUCT_REVENUE_SPARK_SQL = """
SELECT to_date(o.order_date) AS order_date,
       i.order_item_product_id,
       CAST(round(sum(i.order_item_subtotal), 2) AS DECIMAL(28,2)) AS revenue
FROM {orders} o
JOIN {items} i ON i.order_item_order_id = o.order_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED') AND o.order_date IS NOT NULL
GROUP BY to_date(o.order_date), i.order_item_product_id
ORDER BY order_date, revenue DESC
"""


def daily_product_revenue_sql(spark: SparkSession, orders: DataFrame,
                              items: DataFrame) -> DataFrame:
    """:func:`daily_product_revenue` expressed in SQL; same rows and order."""
    return spark.sql(DAILY_PRODUCT_REVENUE_SPARK_SQL, orders=orders,
                     items=items)


def daily_product_revenue_sql_from(spark: SparkSession,
                                   base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return daily_product_revenue_sql(spark, t.orders, t.items)


# ---------------------------------------------------------------------------
# Top N products of each day, ties kept

TOP_N_DAILY_PRODUCTS_SQL = """
SELECT order_date, order_item_product_id, revenue FROM (
  SELECT *, RANK() OVER (PARTITION BY order_date
                         ORDER BY revenue DESC NULLS LAST) AS rnk
  FROM (""" + DAILY_PRODUCT_REVENUE_SQL.replace("ORDER BY 1, 3 DESC", "") + """)
) WHERE rnk <= 5
ORDER BY order_date, revenue DESC NULLS LAST, order_item_product_id
"""

TOP_N_DAILY_PRODUCTS_RANKED_SQL = """
SELECT order_date, order_item_product_id, revenue, CAST(rnk AS INTEGER) AS rnk
FROM (
  SELECT *, RANK() OVER (PARTITION BY order_date
                         ORDER BY revenue DESC NULLS LAST) AS rnk
  FROM (""" + DAILY_PRODUCT_REVENUE_SQL.replace("ORDER BY 1, 3 DESC", "") + """)
) WHERE rnk <= 5
ORDER BY order_date, revenue DESC NULLS LAST, order_item_product_id
"""


def top_n_daily_products(orders: DataFrame, items: DataFrame,
                         n: int = 5) -> DataFrame:
    """Each day's products ranked at most ``n`` by revenue, ties kept.

    Equal revenues share a rank and the next rank skips (1, 2, 2, 4), so a
    day can return more than ``n`` rows; NULL revenue ranks last. The window
    is partitioned by day, so each window task holds one day's products (a
    bound set by the catalogue, not by order volume), and Spark inserts a
    per-partition group limit before the shuffle for small ``n``."""
    ranked = daily_product_revenue_unsorted(orders, items).withColumn(
        "rnk", F.rank().over(Window.partitionBy("order_date")
                             .orderBy(F.desc_nulls_last("revenue"))))
    return (ranked.where(F.col("rnk") <= F.lit(n))
            .orderBy(F.asc("order_date"), F.desc_nulls_last("revenue"),
                     F.asc("order_item_product_id"))
            .drop("rnk"))


def top_n_daily_products_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return top_n_daily_products(t.orders, t.items)


TOP_N_DAILY_PRODUCTS_SPARK_SQL = """
SELECT order_date, order_item_product_id, revenue, rnk
FROM (
  SELECT order_date, order_item_product_id, revenue,
         rank() OVER (PARTITION BY order_date
                      ORDER BY revenue DESC NULLS LAST) AS rnk
  FROM {daily}
)
WHERE rnk <= :n
ORDER BY order_date, revenue DESC NULLS LAST, order_item_product_id
"""


def top_n_daily_products_ranked(spark: SparkSession, orders: DataFrame,
                                items: DataFrame, n: int = 5) -> DataFrame:
    """The SQL form of the top-N job, keeping the rank; ``n`` is bound as a
    run-time parameter rather than pasted into the text."""
    daily = daily_product_revenue_sql(spark, orders, items)
    return spark.sql(TOP_N_DAILY_PRODUCTS_SPARK_SQL, args={"n": int(n)},
                     daily=daily)


def top_n_daily_products_ranked_from(spark: SparkSession,
                                     base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return top_n_daily_products_ranked(spark, t.orders, t.items)


# ---------------------------------------------------------------------------
# Revenue per product in one month, all statuses

def month_orders(orders: DataFrame, month: str) -> DataFrame:
    """Order rows of any status placed in calendar month 'yyyy-MM'."""
    return orders.where(in_month("order_date", month))


def month_items(orders: DataFrame, items: DataFrame, month: str) -> DataFrame:
    """Item rows whose order id is among the month's orders.

    A semi join: each item row appears once even when its order id is stored
    twice in the orders table."""
    ids = month_orders(orders, month).select(
        F.col("order_id").alias("order_item_order_id"))
    return items.join(ids, "order_item_order_id", "left_semi")


def month_product_revenue(orders: DataFrame, items: DataFrame,
                          month: str) -> DataFrame:
    """Revenue per product id over the month's item rows (no names)."""
    return (month_items(orders, items, month)
            .groupBy(F.col("order_item_product_id").alias("product_id"))
            .agg(exact_sum("order_item_subtotal").alias("revenue")))


MONTHLY_PRODUCT_REVENUE_SQL = """
WITH month_ids AS (
  SELECT order_id FROM shop_orders
  WHERE order_date >= TIMESTAMP '2023-11-01' AND order_date < TIMESTAMP '2023-12-01'
), rev AS (
  SELECT order_item_product_id AS product_id,
         CAST(SUM(order_item_subtotal) AS DECIMAL(28,2)) AS revenue
  FROM order_items
  WHERE order_item_order_id IN (SELECT order_id FROM month_ids)
  GROUP BY 1
)
SELECT p.product_id, p.product_name, r.revenue
FROM rev r JOIN products p ON p.product_id = r.product_id
"""


def monthly_product_revenue(orders: DataFrame, items: DataFrame,
                            products: DataFrame,
                            month: str = "2023-11") -> DataFrame:
    """Revenue per product in one month over all statuses, with names.

    Revenue is summed per product id first and names are attached after, so
    the name join sees one row per sold product instead of every line (no
    skew from a hot product). A product id listed twice gives two rows with
    the same revenue; sold ids absent from the catalogue drop."""
    parse_month(month)
    revenue = month_product_revenue(orders, items, month)
    names = products.select("product_id", "product_name")
    return revenue.join(names, "product_id").select(
        "product_id", "product_name", "revenue")


def monthly_product_revenue_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return monthly_product_revenue(t.orders, t.items, t.products)


MONTHLY_PRODUCT_REVENUE_COUNTED_SQL = """
WITH month_rows AS (
  SELECT order_id FROM shop_orders
  WHERE order_date >= TIMESTAMP '2023-11-01' AND order_date < TIMESTAMP '2023-12-01'
), m_items AS (
  SELECT * FROM order_items
  WHERE order_item_order_id IN (SELECT order_id FROM month_rows)
), rev AS (
  SELECT order_item_product_id AS product_id,
         CAST(SUM(order_item_subtotal) AS DECIMAL(28,2)) AS revenue
  FROM m_items GROUP BY 1
)
SELECT p.product_id, p.product_name, r.revenue,
       (SELECT COUNT(*) FROM month_rows) AS month_orders,
       (SELECT COUNT(*) FROM m_items) AS month_items
FROM rev r JOIN products p ON p.product_id = r.product_id
"""


def counted_month_revenue(orders: DataFrame, items: DataFrame,
                          products: DataFrame, month: str,
                          ) -> tuple[DataFrame, dict[str, int]]:
    """Named revenue per product, and the month's counts: month_orders (order
    rows, repeats counted) and month_items (item rows of those orders).

    Orders and items are joined once: item rows are counted along with the sum
    of their product, and one row for each product is stored. Counting by
    aggregation, a retried task cannot count twice, and a month without sales
    has counts too."""
    sold = materialise(
        month_items(orders, items, month)
        .groupBy(F.col("order_item_product_id").alias("product_id"))
        .agg(exact_sum("order_item_subtotal").alias("revenue"),
             F.count(F.lit(1)).alias("lines")))
    counts = {"month_orders": month_orders(orders, month).count(),
              "month_items": sold.agg(F.sum("lines")).first()[0] or 0}
    names = products.select("product_id", "product_name")
    return sold.join(names, "product_id").select(
        "product_id", "product_name", "revenue"), counts


def monthly_product_revenue_counted(orders: DataFrame, items: DataFrame,
                                    products: DataFrame,
                                    month: str = "2023-11") -> DataFrame:
    """Monthly product revenue, each row carrying the month's order and item
    counts (see :func:`counted_month_revenue`)."""
    sold, counts = counted_month_revenue(orders, items, products, month)
    return sold.select("*", *(F.lit(n).cast("bigint").alias(name)
                              for name, n in counts.items()))


def monthly_product_revenue_counted_from(spark: SparkSession,
                                         base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return monthly_product_revenue_counted(t.orders, t.items, t.products)


MONTHLY_PRODUCT_REVENUE_STRICT_SQL = """
WITH month_ids AS (
  SELECT order_id FROM shop_orders
  WHERE order_date >= TIMESTAMP '2023-11-01' AND order_date < TIMESTAMP '2023-12-01'
), rev AS (
  SELECT order_item_product_id AS product_id,
         CAST(SUM(order_item_subtotal) AS DECIMAL(28,2)) AS revenue
  FROM order_items
  WHERE order_item_order_id IN (SELECT order_id FROM month_ids)
  GROUP BY 1
)
SELECT p.product_id, p.product_name, r.revenue
FROM rev r JOIN products p ON p.product_id = r.product_id
"""


# Sold product ids of the month that a strict lookup rejects: not in the
# catalogue, or listed more than once.
UNRESOLVED_MONTH_PRODUCTS_SQL = """
WITH month_ids AS (
  SELECT order_id FROM shop_orders
  WHERE order_date >= TIMESTAMP '2023-11-01' AND order_date < TIMESTAMP '2023-12-01'
), sold AS (
  SELECT DISTINCT order_item_product_id AS product_id FROM order_items
  WHERE order_item_order_id IN (SELECT order_id FROM month_ids)
)
SELECT s.product_id, COUNT(p.product_id) AS listings
FROM sold s LEFT JOIN products p ON p.product_id = s.product_id
GROUP BY 1 HAVING COUNT(p.product_id) <> 1
"""


class UnknownProductError(ValueError):
    """A sold product id is missing from, or listed twice in, the catalogue."""


def strict_product_lookup(revenue: DataFrame, products: DataFrame,
                          latest_by: str | None = None) -> DataFrame:
    """Attach names to per-product revenue through a strict lookup.

    Each sold product id must be listed exactly once; an id with no listing
    raises an error naming it when the result is computed. A table has no
    "last" row, so several listings of one id are an error too -- unless
    ``latest_by`` names a catalogue column that orders them, in which case
    the listing with the largest value supplies the name. The grouped
    catalogue has one row per product and goes through Spark's own
    size-checked broadcast choice."""
    name = (F.max_by("product_name", latest_by) if latest_by
            else F.min("product_name"))
    listings = (products.groupBy("product_id")
                .agg(F.count(F.lit(1)).alias("listings"),
                     name.alias("product_name")))
    joined = revenue.join(listings, "product_id", "left")
    bad = F.col("listings").isNull()
    if not latest_by:
        bad = bad | (F.col("listings") != 1)
    message = F.concat(
        F.lit("product id "), F.col("product_id").cast("string"),
        F.when(F.col("listings").isNull(), F.lit(" is not in the catalogue"))
        .otherwise(F.concat(F.lit(" is listed "),
                            F.col("listings").cast("string"),
                            F.lit(" times"))))
    return joined.select(
        "product_id",
        F.when(bad, F.raise_error(message).cast("string"))
        .otherwise(F.col("product_name")).alias("product_name"),
        "revenue")


def unresolved_products(revenue: DataFrame, products: DataFrame) -> DataFrame:
    """Sold product ids that a strict lookup rejects, with their listings."""
    listings = products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("listings"))
    return (revenue.select("product_id").join(listings, "product_id", "left")
            .where(F.col("listings").isNull() | (F.col("listings") != 1)))


def monthly_product_revenue_strict(orders: DataFrame, items: DataFrame,
                                   products: DataFrame,
                                   month: str = "2023-11") -> DataFrame:
    """Monthly product revenue named by a strict lookup: computing the result
    fails if any sold product id is unknown or ambiguous."""
    parse_month(month)
    return strict_product_lookup(
        month_product_revenue(orders, items, month), products)


def monthly_product_revenue_strict_from(spark: SparkSession,
                                        base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return monthly_product_revenue_strict(t.orders, t.items, t.products)


# ---------------------------------------------------------------------------
# Per order

REVENUE_PER_ORDER_SQL = """
SELECT order_item_order_id AS order_id,
       CAST(SUM(order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM order_items GROUP BY 1 ORDER BY 1
"""


def revenue_per_order(items: DataFrame) -> DataFrame:
    """Revenue per order id from the item lines alone, in order-id order,
    whether or not the order exists and whatever its status."""
    return (items.groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(exact_sum("order_item_subtotal").alias("revenue"))
            .orderBy("order_id"))


def revenue_per_order_from(spark: SparkSession, base: str) -> DataFrame:
    return revenue_per_order(ShopTables(spark, base).items)


ORDER_DETAIL_SQL = """
SELECT * FROM order_items WHERE order_item_order_id = 2 ORDER BY order_item_id
"""


def order_detail(items: DataFrame, order_id: int = 2) -> DataFrame:
    """All stored lines of one order, by item id; repeats stay repeated."""
    return (items.where(F.col("order_item_order_id") == F.lit(order_id))
            .orderBy("order_item_id"))


def order_detail_from(spark: SparkSession, base: str) -> DataFrame:
    return order_detail(ShopTables(spark, base).items)


ORDER_TOTAL_SQL = """
SELECT CAST(2 AS BIGINT) AS order_id,
       CAST(COALESCE(SUM(order_item_subtotal), 0) AS DECIMAL(28,2)) AS total
FROM order_items WHERE order_item_order_id = 2
"""


def order_total(items: DataFrame, order_id: int = 2) -> DataFrame:
    """Exactly one row: the order's total charged, 0.00 without lines."""
    return (items.where(F.col("order_item_order_id") == F.lit(order_id))
            .agg(F.lit(order_id).cast("bigint").alias("order_id"),
                 F.coalesce(F.sum("order_item_subtotal"),
                            F.lit(0).cast(REVENUE)).cast(REVENUE)
                 .alias("total")))


def order_total_from(spark: SparkSession, base: str) -> DataFrame:
    return order_total(ShopTables(spark, base).items)


TOTAL_REVENUE_SQL = """
SELECT CAST(SUM(order_item_subtotal) AS DECIMAL(28,2)) AS total,
       COUNT(*) AS item_rows
FROM order_items
"""


def total_revenue(items: DataFrame) -> DataFrame:
    """One row: the sum of every stored subtotal and the number of lines."""
    return items.agg(exact_sum("order_item_subtotal").alias("total"),
                     F.count(F.lit(1)).alias("item_rows"))


def total_revenue_from(spark: SparkSession, base: str) -> DataFrame:
    return total_revenue(ShopTables(spark, base).items)


# ---------------------------------------------------------------------------
# Per month

def settled_order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per settled, dated order row with lines: its date, customer,
    id, summed subtotal and line count."""
    per_order = items_per_order(
        items, F.sum("order_item_subtotal").alias("order_revenue"),
        F.count(F.lit(1)).alias("lines"))
    return settled_orders(orders, "order_date", "order_customer_id").join(
        per_order, "order_id")


MONTHLY_REVENUE_SQL = """
SELECT strftime(o.order_date, '%Y-%m') AS order_month,
       CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue,
       COUNT(DISTINCT o.order_id) AS orders
FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED') AND o.order_date IS NOT NULL
GROUP BY 1
"""


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Settled revenue and distinct settled orders per 'yyyy-MM' month.

    Aggregated in two steps -- per (month, order), then per month -- so the
    distinct count needs no separate distinct pass."""
    per_order = (settled_order_values(orders, items)
                 .groupBy(month_text("order_date").alias("order_month"),
                          "order_id")
                 .agg(F.sum("order_revenue").alias("order_revenue")))
    return per_order.groupBy("order_month").agg(
        exact_sum("order_revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"))


def monthly_revenue_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return monthly_revenue(t.orders, t.items)


AVERAGE_ORDER_VALUE_BY_MONTH_SQL = """
SELECT order_month, revenue, orders,
       CAST(revenue AS DOUBLE) / orders AS avg_order_value
FROM (""" + MONTHLY_REVENUE_SQL + """)
"""


def average_order_value_by_month(orders: DataFrame,
                                 items: DataFrame) -> DataFrame:
    """Monthly settled revenue divided by the month's distinct orders."""
    return monthly_revenue(orders, items).withColumn(
        "avg_order_value",
        F.col("revenue").cast("double") / F.col("orders"))


def average_order_value_by_month_from(spark: SparkSession,
                                      base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return average_order_value_by_month(t.orders, t.items)


MONTHLY_REVENUE_GROWTH_SQL = """
WITH m AS (""" + MONTHLY_REVENUE_SQL + """)
SELECT m.order_month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE)
       END AS growth
FROM m LEFT JOIN m p
  ON strptime(p.order_month || '-01', '%Y-%m-%d')
     = strptime(m.order_month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH
"""


def monthly_revenue_growth(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month's revenue and growth.

    The previous month is the row whose month number is exactly one less --
    a range frame over month numbers -- so a month without sales leaves a gap
    (NULL) instead of comparing with an older month. The window runs over
    the monthly rows, one per calendar month."""
    month_no = (F.year(F.to_date(F.concat("order_month", F.lit("-01")))) * 12
                + F.month(F.to_date(F.concat("order_month", F.lit("-01")))))
    prev_w = Window.orderBy("__m").rangeBetween(-1, -1)
    monthly = monthly_revenue(orders, items).withColumn("__m", month_no)
    with_prev = monthly.withColumn(
        "prev_revenue", F.max("revenue").over(prev_w))
    growth = F.when(
        F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), None
    ).otherwise((F.col("revenue") - F.col("prev_revenue")).cast("double")
                / F.col("prev_revenue").cast("double"))
    return with_prev.select("order_month", "revenue", "prev_revenue",
                            growth.alias("growth"))


def monthly_revenue_growth_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return monthly_revenue_growth(t.orders, t.items)


# ---------------------------------------------------------------------------
# Daily series

DAILY_REVENUE_RUNNING_TOTAL_SQL = """
WITH d AS (""" + DAILY_REVENUE_SQL.replace("ORDER BY 1", "") + """)
SELECT order_date, revenue,
       CAST(SUM(revenue) OVER (ORDER BY order_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS running_total
FROM d
"""


def daily_revenue_running_total(orders: DataFrame,
                                items: DataFrame) -> DataFrame:
    """Daily revenue with its running total since the first day.

    The window runs over the daily rows only -- one row per calendar day, a
    bound set by the calendar, not by the order volume -- so a single
    ordered window task is cheap."""
    w = (Window.orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily_revenue_unsorted(orders, items).withColumn(
        "running_total", F.sum("revenue").over(w).cast("decimal(38,2)"))


def daily_revenue_running_total_from(spark: SparkSession,
                                     base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return daily_revenue_running_total(t.orders, t.items)


DAILY_REVENUE_MOVING_AVERAGE_SQL = """
WITH d AS (""" + DAILY_REVENUE_SQL.replace("ORDER BY 1", "") + """)
SELECT order_date, revenue,
       CAST(COALESCE(SUM(revenue) OVER (ORDER BY order_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW), 0)
            AS DOUBLE) / 7 AS avg_7d
FROM d
"""


def daily_revenue_moving_average(orders: DataFrame,
                                 items: DataFrame) -> DataFrame:
    """Daily revenue with a trailing seven-calendar-day average.

    The frame is a range of day numbers, so missing days count as zero
    instead of pulling in older rows; the sum is always divided by 7."""
    day_no = F.unix_date("order_date")
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily_revenue_unsorted(orders, items).withColumn(
        "avg_7d",
        F.coalesce(F.sum("revenue").over(w), F.lit(0)).cast("double") / 7.0)


def daily_revenue_moving_average_from(spark: SparkSession,
                                      base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return daily_revenue_moving_average(t.orders, t.items)


# ---------------------------------------------------------------------------
# Approximate statistics

APPROX_MEDIAN_ORDER_VALUE_BY_MONTH_SQL = """
WITH v AS (
  SELECT strftime(o.order_date, '%Y-%m') AS order_month, o.order_id,
         SUM(i.order_item_subtotal) AS order_value
  FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
  WHERE o.order_status IN ('COMPLETE', 'CLOSED') AND o.order_date IS NOT NULL
  GROUP BY 1, 2
  HAVING SUM(i.order_item_subtotal) IS NOT NULL
)
SELECT order_month, COUNT(*) AS orders,
       CAST(quantile_disc(order_value, 0.5) AS DECIMAL(28,2)) AS median_order_value
FROM v GROUP BY 1
"""


def approx_median_order_value_by_month(orders: DataFrame, items: DataFrame,
                                       accuracy: int = 10_000) -> DataFrame:
    """Approximate median settled order value per month.

    An order's value is its summed subtotals (orders whose subtotals are all
    NULL are left out). ``percentile_approx`` keeps a bounded sketch per
    month, merged across tasks, with rank error at most n / ``accuracy``."""
    values = (settled_order_values(orders, items)
              .groupBy(month_text("order_date").alias("order_month"),
                       "order_id")
              .agg(F.sum("order_revenue").alias("order_value"))
              .where(F.col("order_value").isNotNull()))
    return values.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("order_value", 0.5, accuracy).cast(REVENUE)
        .alias("median_order_value"))


def approx_median_order_value_by_month_from(spark: SparkSession,
                                            base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return approx_median_order_value_by_month(t.orders, t.items)


EXACT_DAILY_DISTINCT_CUSTOMERS_SQL = """
SELECT CAST(order_date AS DATE) AS order_date,
       COUNT(DISTINCT order_customer_id) AS customers
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
"""


def approx_daily_distinct_customers(orders: DataFrame,
                                    rsd: float = 0.02) -> DataFrame:
    """Approximate distinct ordering customers per day, all statuses.

    HyperLogLog++ sketches are built per task and merged, so the cost is one
    pass with a fixed-size state per day, however many customers there are.
    A day with no known customer gives 0."""
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(calendar_date("order_date").alias("order_date"))
            .agg(F.approx_count_distinct("order_customer_id", rsd)
                 .alias("customers")))


def approx_daily_distinct_customers_from(spark: SparkSession,
                                         base: str) -> DataFrame:
    return approx_daily_distinct_customers(ShopTables(spark, base).orders)
