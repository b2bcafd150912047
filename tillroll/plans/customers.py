"""Customer queries: lifetime value, top customers, RFM, cohorts, geography.

Customer-level sums are built in two steps: line subtotals are summed per
order before the join to orders, then per customer. Both aggregates combine
partially inside each task before shuffling, so a wholesale account with a
large share of all orders costs no more than any other key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (exact_sum, is_settled, month_text,
                                        wall_clock_micros)
from tillroll.operators.joins import items_per_order
from tillroll.operators.ranking import top_n_with_ties
from tillroll.operators.sequences import consecutive_pairs
from tillroll.sources.tables import ShopTables

_MICROS_PER_DAY = 86_400_000_000


CUSTOMER_REVENUE_SQL = """
SELECT o.order_customer_id AS customer_id,
       COUNT(DISTINCT o.order_id) AS settled_orders,
       CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue,
       MIN(o.order_date) AS first_order, MAX(o.order_date) AS last_order
FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED') AND o.order_customer_id IS NOT NULL
GROUP BY 1
"""


def customer_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lifetime settled revenue, settled order count and first and last order
    time per customer id, whether or not the id is in the customer table.

    Orders without a date still count towards revenue and order count; they
    only never set the first or last order time."""
    values = settled_order_values_any_date(orders, items)
    per_order = (values.groupBy(F.col("order_customer_id")
                                .alias("customer_id"), "order_id")
                 .agg(F.sum("order_revenue").alias("order_revenue"),
                      F.min("order_date").alias("first_date"),
                      F.max("order_date").alias("last_date")))
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("settled_orders"),
        exact_sum("order_revenue").alias("revenue"),
        F.min("first_date").alias("first_order"),
        F.max("last_date").alias("last_order"))


def settled_order_values_any_date(orders: DataFrame,
                                  items: DataFrame) -> DataFrame:
    """Settled order rows with a known customer, joined to their per-order
    line sums; undated orders are kept."""
    per_order = items_per_order(
        items, F.sum("order_item_subtotal").alias("order_revenue"))
    settled = orders.where(is_settled("order_status")
                           & F.col("order_customer_id").isNotNull()).select(
        "order_id", "order_date", "order_customer_id")
    return settled.join(per_order, "order_id")


def customer_revenue_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return customer_revenue(t.orders, t.items)


TOP_CUSTOMERS_SQL = """
WITH r AS (
  SELECT o.order_customer_id AS customer_id,
         CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
  FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
  WHERE o.order_status IN ('COMPLETE', 'CLOSED') AND o.order_customer_id IS NOT NULL
  GROUP BY 1 HAVING SUM(i.order_item_subtotal) IS NOT NULL
), k AS (SELECT *, CAST(RANK() OVER (ORDER BY revenue DESC) AS INTEGER) AS rnk FROM r)
SELECT k.customer_id, c.customer_fname, c.customer_lname, k.revenue, k.rnk
FROM k LEFT JOIN customers c ON c.customer_id = k.customer_id
WHERE k.rnk <= 10
"""


def top_customers(orders: DataFrame, items: DataFrame, customers: DataFrame,
                  n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest settled revenue, ties at the cut
    kept, with their names (NULL when the id is not in ``customers``).

    The ranking is global but never gathered in one task: see
    :func:`tillroll.operators.ranking.top_n_with_ties`."""
    revenue = (settled_order_values_any_date(orders, items)
               .groupBy(F.col("order_customer_id").alias("customer_id"))
               .agg(exact_sum("order_revenue").alias("revenue"))
               .where(F.col("revenue").isNotNull()))
    top = top_n_with_ties(revenue, "revenue", n, "rnk")
    names = customers.select("customer_id", "customer_fname",
                             "customer_lname")
    return top.join(names, "customer_id", "left").select(
        "customer_id", "customer_fname", "customer_lname", "revenue", "rnk")


def top_customers_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return top_customers(t.orders, t.items, t.customers)


CUSTOMER_RECENCY_FREQUENCY_MONETARY_SQL = """
SELECT o.order_customer_id AS customer_id,
       CAST(DATE '2024-01-01' - MAX(CAST(o.order_date AS DATE)) AS INTEGER) AS recency_days,
       COUNT(DISTINCT o.order_id) AS frequency,
       CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS monetary
FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED') AND o.order_customer_id IS NOT NULL
GROUP BY 1
"""


def customer_recency_frequency_monetary(
        orders: DataFrame, items: DataFrame,
        as_of: dt.date | str = "2024-01-01") -> DataFrame:
    """Recency (days from the last order date to ``as_of``), frequency
    (distinct settled orders with lines) and monetary value per customer."""
    lifetime = customer_revenue(orders, items)
    return lifetime.select(
        "customer_id",
        F.datediff(F.lit(str(as_of)).cast("date"),
                   F.to_date("last_order")).cast("int").alias("recency_days"),
        F.col("settled_orders").alias("frequency"),
        F.col("revenue").alias("monetary"))


def customer_recency_frequency_monetary_from(spark: SparkSession,
                                             base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return customer_recency_frequency_monetary(t.orders, t.items)


CUSTOMER_COHORT_RETENTION_SQL = """
WITH s AS (
  SELECT order_customer_id AS c, date_trunc('month', order_date) AS m
  FROM shop_orders
  WHERE order_status IN ('COMPLETE', 'CLOSED') AND order_customer_id IS NOT NULL
    AND order_date IS NOT NULL
), f AS (SELECT c, MIN(m) AS cohort FROM s GROUP BY c),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY cohort)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', f.cohort, s.m) AS INTEGER) AS months_since,
       COUNT(DISTINCT s.c) AS active_customers,
       ANY_VALUE(sizes.cohort_size) AS cohort_size
FROM s JOIN f ON f.c = s.c JOIN sizes ON sizes.cohort = f.cohort
GROUP BY 1, 2
"""


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per cohort (month of first settled order) and month.

    One scan of the orders: activity is reduced to distinct (customer,
    month) pairs; a customer's cohort is the minimum month over the
    customer's own pairs, and a cohort's size is its month-0 count. Both
    windows hold at most one row per calendar month, so neither a busy
    customer nor a large cohort lands in one task."""
    active = (orders.where(F.col("order_status").isin("COMPLETE", "CLOSED")
                           & F.col("order_customer_id").isNotNull()
                           & F.col("order_date").isNotNull())
              .select(F.col("order_customer_id").alias("customer_id"),
                      F.trunc(F.to_date("order_date"), "month")
                      .alias("month"))
              .distinct())
    with_cohort = active.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counts = with_cohort.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month") == F.col("cohort"),
                        F.col("active_customers"))).over(
        Window.partitionBy("cohort"))
    return counts.select(
        month_text("cohort").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "active_customers", size.alias("cohort_size"))


def customer_cohort_retention_from(spark: SparkSession,
                                   base: str) -> DataFrame:
    return customer_cohort_retention(ShopTables(spark, base).orders)


STATE_REVENUE_SQL = """
SELECT c.customer_state, COUNT(DISTINCT c.customer_id) AS customers,
       CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM shop_orders o
JOIN order_items i ON i.order_item_order_id = o.order_id
JOIN customers c ON c.customer_id = o.order_customer_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED')
GROUP BY 1
"""


def state_revenue(orders: DataFrame, items: DataFrame,
                  customers: DataFrame) -> DataFrame:
    """Settled revenue and buying customers per customer state.

    Revenue is summed per customer before the join to the customer table,
    which then sees one row per buying customer on each side: no key is hot,
    so a plain join is right (Spark broadcasts the smaller side when its
    measured size allows, and otherwise sort-merges)."""
    per_customer = (settled_order_values_any_date(orders, items)
                    .groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(F.sum("order_revenue").alias("revenue")))
    states = customers.select("customer_id", "customer_state")
    return (per_customer.join(states, "customer_id")
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("customers"),
                 exact_sum("revenue").alias("revenue")))


def state_revenue_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return state_revenue(t.orders, t.items, t.customers)


REPEAT_PURCHASE_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT order_customer_id AS c, order_date AS t FROM shop_orders
  WHERE order_customer_id IS NOT NULL AND order_date IS NOT NULL
), g AS (
  SELECT c, t, t - LAG(t) OVER (PARTITION BY c ORDER BY t) AS gap FROM d
), n AS (
  SELECT order_customer_id AS c, COUNT(DISTINCT order_id) AS orders FROM shop_orders
  WHERE order_customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
)
SELECT g.c AS customer_id, ANY_VALUE(n.orders) AS orders,
       CASE WHEN COUNT(*) > 1 THEN
         (epoch(MAX(t)) - epoch(MIN(t))) / 86400.0 / (COUNT(*) - 1) END AS mean_gap_days,
       MAX(epoch(gap)) / 86400.0 AS max_gap_days
FROM g JOIN n ON n.c = g.c GROUP BY g.c
"""


def repeat_purchase_gaps(orders: DataFrame,
                         bucket_days: int = 7) -> DataFrame:
    """Mean and longest gap, in days, between a customer's consecutive
    distinct order times, any status; both NULL with one distinct time.

    Consecutive gaps come from :func:`tillroll.operators.sequences.
    consecutive_pairs`, which orders each customer's times inside week-long
    buckets and stitches the buckets together, so even an account holding a
    large share of all orders is spread over many tasks."""
    rows = orders.where(F.col("order_customer_id").isNotNull()
                        & F.col("order_date").isNotNull()).select(
        F.col("order_customer_id").alias("customer_id"), "order_id",
        "order_date")
    times = rows.select("customer_id", "order_date").distinct().withColumn(
        "t", wall_clock_micros("order_date"))
    pairs = consecutive_pairs(
        times, key="customer_id", order_by=["t"], values=["t"],
        bucket=F.floor(F.col("t") / F.lit(bucket_days * _MICROS_PER_DAY)))
    # Consecutive gaps add up to the span from the first to the last time,
    # so the pairs alone give both the mean and the longest gap.
    gap = F.col("next_t") - F.col("prev_t")
    gaps = pairs.groupBy("customer_id").agg(
        F.sum(gap).alias("span"), F.count(F.lit(1)).alias("n_gaps"),
        F.max(gap).alias("max_gap"))
    counts = rows.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"))
    day = float(_MICROS_PER_DAY)
    return (counts.join(gaps, "customer_id", "left")
            .select("customer_id", "orders",
                    (F.col("span") / day / F.col("n_gaps"))
                    .alias("mean_gap_days"),
                    (F.col("max_gap") / day).alias("max_gap_days")))


def repeat_purchase_gaps_from(spark: SparkSession, base: str) -> DataFrame:
    return repeat_purchase_gaps(ShopTables(spark, base).orders)


