"""The clean order-line table that reports share."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import is_settled
from tillroll.plans.status import current_order_status
from tillroll.session import work_path
from tillroll.sources.tables import ShopTables

BUCKETS = 64

SALES_FACT_TABLE_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT order_id, MIN(order_date) AS ordered_at, MIN(order_customer_id) AS customer_id,
             bool_or(upper(trim(order_status)) IN ('COMPLETE', 'CLOSED')) AS stored
      FROM shop_orders GROUP BY 1),
l AS (SELECT order_id, arg_max(new_status, (changed_at, event_id)) AS status
      FROM order_status_log GROUP BY 1),
p AS (SELECT product_id, MIN(product_category_id) AS category_id FROM products GROUP BY 1)
SELECT i.order_item_id, i.order_item_order_id AS order_id, o.ordered_at, o.customer_id,
       c.customer_state,
       COALESCE(upper(trim(l.status)) IN ('COMPLETE', 'CLOSED'), o.stored, FALSE) AS settled,
       i.order_item_product_id AS product_id, p.category_id, d.department_name,
       i.order_item_quantity AS quantity, i.order_item_subtotal AS subtotal
FROM i LEFT JOIN o ON o.order_id = i.order_item_order_id
LEFT JOIN l ON l.order_id = i.order_item_order_id
LEFT JOIN p ON p.product_id = i.order_item_product_id
LEFT JOIN categories g ON g.category_id = p.category_id
LEFT JOIN departments d ON d.department_id = g.category_department_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
"""


def _is_finished(status: str) -> Column:
    return is_settled(F.upper(F.trim(F.col(status))))


def sales_facts(t: ShopTables) -> DataFrame:
    """One row for each order line, copies removed, with the order's date,
    customer and settled state, the product's category and department and the
    customer's state. A line whose order or product is unknown stays, with
    nulls. Repeated rows of any large table change nothing.

    What is known of an order, its customer's state included, is brought into one
    row an order before lines are joined to it, so lines are never shuffled by
    customer. Each table of the catalogue is joined on its own: Spark then knows
    its size and need not shuffle lines to attach a small one."""
    products = t.products.groupBy("product_id").agg(
        F.min("product_category_id").alias("category_id"))
    categories = t.categories.select(
        "category_id", F.col("category_department_id").alias("department_id"))
    latest = current_order_status(t.status_log).select(
        "order_id", _is_finished("status").alias("changed"))
    orders = (t.orders.groupBy("order_id").agg(
        F.min("order_date").alias("ordered_at"),
        F.min("order_customer_id").alias("customer_id"),
        F.max(_is_finished("order_status")).alias("stored"))
        .join(latest, "order_id", "full")
        .join(t.customers.select("customer_id", "customer_state"),
              "customer_id", "left")
        .select("order_id", "ordered_at", "customer_id", "customer_state",
                F.coalesce("changed", "stored").alias("settled")))
    return (t.items.dropDuplicates(["order_item_id"])
            .withColumnRenamed("order_item_order_id", "order_id")
            .withColumnRenamed("order_item_product_id", "product_id")
            .join(products, "product_id", "left")
            .join(orders, "order_id", "left")
            .join(categories, "category_id", "left")
            .join(t.departments, "department_id", "left")
            .select("order_item_id", "order_id", "ordered_at", "customer_id",
                    "customer_state",
                    F.coalesce("settled", F.lit(False)).alias("settled"),
                    "product_id", "category_id", "department_name",
                    F.col("order_item_quantity").alias("quantity"),
                    F.col("order_item_subtotal").alias("subtotal")))


def write_sales_facts(t: ShopTables, table: str, path: str,
                      buckets: int = BUCKETS) -> DataFrame:
    """Write the facts as ``table``, stored at ``path`` and bucketed by order
    id, so that reports group and join by order without a shuffle. A rerun
    replaces the table."""
    (sales_facts(t).repartition(buckets, "order_id").write.mode("overwrite")
     .bucketBy(buckets, "order_id").sortBy("order_id")
     .option("path", path).saveAsTable(table))
    return t.spark.table(table)


def sales_fact_table_from(spark: SparkSession, base: str) -> DataFrame:
    """Write the table in a new folder and return its rows."""
    path = work_path(spark, "sales-facts")
    name = posixpath.basename(path).replace("-", "_")
    return write_sales_facts(ShopTables(spark, base), name, path)
