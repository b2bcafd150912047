"""Where revenue growth comes from, and how many customers any period had."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import REVENUE, calendar_date
from tillroll.operators.joins import items_per_order, settled_orders
from tillroll.session import work_path
from tillroll.sources import files
from tillroll.sources.tables import ShopTables

MONTHLY_REVENUE_BRIDGE_SQL = """
WITH m AS (
  SELECT o.order_customer_id AS c, date_trunc('month', o.order_date)::DATE AS m,
         SUM(COALESCE(i.order_item_subtotal, 0)) AS r
  FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
  WHERE o.order_status IN ('COMPLETE', 'CLOSED') AND o.order_date IS NOT NULL
    AND o.order_customer_id IS NOT NULL GROUP BY 1, 2
), months AS (
  SELECT unnest(generate_series((SELECT MIN(m) FROM m)::TIMESTAMP,
                                (SELECT MAX(m) FROM m)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS m
), firsts AS (SELECT c, MIN(m) AS first FROM m GROUP BY 1
), grid AS (
  SELECT months.m, f.first, cur.r AS r, prev.r AS p
  FROM months JOIN firsts f ON f.first <= months.m
  LEFT JOIN m cur ON cur.c = f.c AND cur.m = months.m
  LEFT JOIN m prev ON prev.c = f.c AND prev.m = months.m - INTERVAL 1 MONTH
)
SELECT strftime(m, '%Y-%m') AS order_month, COALESCE(SUM(p), 0) AS previous_revenue,
  COALESCE(SUM(r) FILTER (WHERE first = m), 0) AS new_customers,
  COALESCE(SUM(r) FILTER (WHERE first < m AND p IS NULL), 0) AS returning_customers,
  COALESCE(SUM(r - p) FILTER (WHERE r > p), 0) AS growth,
  COALESCE(SUM(r - p) FILTER (WHERE r < p), 0) AS decline,
  COALESCE(SUM(-p) FILTER (WHERE r IS NULL AND p IS NOT NULL), 0) AS lost_customers,
  COALESCE(SUM(r), 0) AS revenue
FROM grid GROUP BY 1
"""

PARTS = ["new_customers", "returning_customers", "growth", "decline",
         "lost_customers"]


def monthly_revenue_bridge(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Settled revenue of every month, and what changed it since the month
    before: new and returning customers, growth and decline of customers of
    both months, and customers lost. previous_revenue plus the five parts is
    revenue.

    A customer has a row for each active month only; a loss is booked from the
    last active month forward, so idle months cost nothing."""
    sums = items_per_order(items, F.sum("order_item_subtotal").alias("value"))
    month = F.trunc("order_date", "month")
    active = (settled_orders(orders, "order_date", "order_customer_id")
              .where(F.col("order_customer_id").isNotNull())
              .join(sums, "order_id")
              .groupBy("order_customer_id", month.alias("month"))
              .agg(F.coalesce(F.sum("value"), F.lit(0)).cast(REVENUE)
                   .alias("now")))
    # At most one row for each calendar month of a customer.
    turns = Window.partitionBy("order_customer_id").orderBy("month")
    seen = active.select(
        "month", "now", F.lag("now").over(turns).alias("old"),
        F.lag("month").over(turns).alias("last"),
        F.lead("month").over(turns).alias("next"))
    change = F.col("now") - F.col("old")
    kind = (F.when(F.col("last").isNull(), "new_customers")
            .when(F.col("last") < F.add_months("month", -1),
                  "returning_customers")
            .when(change > 0, "growth").otherwise("decline"))
    value = F.when(kind.isin("growth", "decline"), change).otherwise(
        F.col("now"))
    following = F.add_months("month", 1)
    stays = F.coalesce(F.col("next") == following, F.lit(False))
    booked = (seen.select(F.explode(F.array(
                  F.struct("month", F.lit("revenue").alias("kind"),
                           F.col("now").alias("value")),
                  F.struct(following.alias("month"),
                           F.lit("previous_revenue").alias("kind"),
                           F.col("now").alias("value")),
                  F.struct("month", kind.alias("kind"), value.alias("value")),
                  F.struct(following.alias("month"),
                           F.lit("lost_customers").alias("kind"),
                           F.when(~stays, -F.col("now")).alias("value"))))
                  .alias("b")).select("b.*"))
    columns = ["previous_revenue", *PARTS, "revenue"]
    monthly = booked.groupBy("month").agg(*(
        F.sum(F.when(F.col("kind") == c, F.col("value"))).alias(c)
        for c in columns))
    calendar = active.agg(F.explode(F.sequence(
        F.min("month"), F.max("month"), F.expr("interval 1 month")))
        .alias("month"))
    return calendar.join(monthly, "month", "left").select(
        F.substring(F.col("month").cast("string"), 1, 7).alias("order_month"),
        *(F.coalesce(F.col(c), F.lit(0)).cast(REVENUE).alias(c)
          for c in columns))


def monthly_revenue_bridge_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return monthly_revenue_bridge(t.orders, t.items)


# --- Distinct customers of any period ----------------------------------------

# 2^14 registers: a standard error below 1 %, some ten kilobytes for a busy day.
SKETCH_SIZE = 14


def add_daily_sketches(spark: SparkSession, orders: DataFrame,
                       path: str) -> None:
    """Append one sketch of the ordering customers for every day that the
    table at ``path`` does not hold yet. Stored days stay as they are."""
    known = orders.where(F.col("order_date").isNotNull()
                         & F.col("order_customer_id").isNotNull())
    days = known.withColumn("day", calendar_date("order_date"))
    if files.path_exists(spark, path):
        days = days.join(F.broadcast(spark.read.parquet(path).select("day")),
                         "day", "left_anti")  # one row for each calendar day
    (days.groupBy("day").agg(F.hll_sketch_agg(
        "order_customer_id", F.lit(SKETCH_SIZE)).alias("customers"))
     .write.mode("append").parquet(path))


def distinct_customers(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (period_start, period_end, both included) with the estimated
    number of different customers, from stored daily sketches alone."""
    return (periods.withColumn("day", F.explode(F.sequence("period_start",
                                                           "period_end")))
            .join(sketches, "day").groupBy("period_start", "period_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))
                 .alias("customers")))


def calendar_periods(sketches: DataFrame) -> DataFrame:
    """Every calendar month, quarter and year that holds a stored day."""
    spans = {"month": 1, "quarter": 3, "year": 12}
    return sketches.select(F.explode(F.array(*(
        F.struct(F.trunc("day", unit).alias("period_start"),
                 F.date_sub(F.add_months(F.trunc("day", unit), months), 1)
                 .alias("period_end"))
        for unit, months in spans.items()))).alias("p")).select(
        "p.*").distinct()


def distinct_customers_by_period_from(spark: SparkSession, base: str
                                      ) -> DataFrame:
    """Store the daily sketches in a new folder and answer every month,
    quarter and year from them."""
    path = work_path(spark, "daily-customers")
    add_daily_sketches(spark, ShopTables(spark, base).orders, path)
    sketches = spark.read.parquet(path)
    return distinct_customers(sketches, calendar_periods(sketches))
