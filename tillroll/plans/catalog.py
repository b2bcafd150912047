"""Catalogue queries: categories, departments, product ranking and hygiene.

Line revenue is first summed per product id, then joined to the catalogue.
The join therefore sees one row per sold product, which removes the skew of
a hot product (one product sits on a tenth of all lines) and keeps the
dimension joins small. A product id listed twice in the catalogue counts once
per listing, as a join of the stored rows would count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import REVENUE, compare, exact_sum
from tillroll.functions.text import name_key
from tillroll.operators.ranking import top_n_per_group
from tillroll.sources.tables import ShopTables


def settled_product_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Settled revenue per product id over order rows as stored (any date)."""
    settled = orders.where(F.col("order_status").isin("COMPLETE", "CLOSED")
                           ).select(F.col("order_id")
                                    .alias("order_item_order_id"))
    order_copies = settled.groupBy("order_item_order_id").agg(
        F.count(F.lit(1)).alias("copies"))
    lines = items.select("order_item_order_id", "order_item_product_id",
                         "order_item_subtotal").join(order_copies,
                                                     "order_item_order_id")
    return lines.groupBy(F.col("order_item_product_id").alias("product_id")
                         ).agg(F.sum(F.col("order_item_subtotal")
                                     * F.col("copies")).alias("revenue"))


def category_lines(orders: DataFrame, items: DataFrame, products: DataFrame,
                   categories: DataFrame) -> DataFrame:
    """Per-product settled revenue labelled with each listing's category."""
    revenue = settled_product_revenue(orders, items)
    listed = revenue.join(products.select("product_id", "product_category_id"),
                          "product_id")
    cats = categories.select(
        F.col("category_id").alias("product_category_id"), "category_name",
        F.col("category_department_id").alias("department_id"))
    return listed.join(cats, "product_category_id")


CATEGORY_REVENUE_ROLLUP_SQL = """
SELECT d.department_id, d.department_name, c.category_id, c.category_name,
       CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM shop_orders o
JOIN order_items i ON i.order_item_order_id = o.order_id
JOIN products p ON p.product_id = i.order_item_product_id
JOIN categories c ON c.category_id = p.product_category_id
JOIN departments d ON d.department_id = c.category_department_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED')
GROUP BY GROUPING SETS ((d.department_id, d.department_name, c.category_id, c.category_name),
                        (d.department_id, d.department_name), ())
"""


def category_revenue_rollup(orders: DataFrame, items: DataFrame,
                            products: DataFrame, categories: DataFrame,
                            departments: DataFrame) -> DataFrame:
    """Settled revenue per (department, category), a subtotal per department
    (category columns NULL) and a grand total (all four columns NULL).

    One aggregate with grouping sets computes all three levels in one pass."""
    lines = category_lines(orders, items, products, categories)
    depts = departments.select("department_id", "department_name")
    joined = lines.join(depts, "department_id")
    return (joined.groupingSets(
        [["department_id", "department_name", "product_category_id",
          "category_name"],
         ["department_id", "department_name"], []],
        "department_id", "department_name", "product_category_id",
        "category_name")
        .agg(exact_sum("revenue").alias("revenue"))
        .select("department_id", "department_name",
                F.col("product_category_id").alias("category_id"),
                "category_name", "revenue"))


def category_revenue_rollup_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return category_revenue_rollup(t.orders, t.items, t.products,
                                   t.categories, t.departments)


CATEGORY_SHARE_OF_REVENUE_SQL = """
WITH r AS (
  SELECT c.category_id, c.category_name,
         CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
  FROM shop_orders o
  JOIN order_items i ON i.order_item_order_id = o.order_id
  JOIN products p ON p.product_id = i.order_item_product_id
  JOIN categories c ON c.category_id = p.product_category_id
  WHERE o.order_status IN ('COMPLETE', 'CLOSED')
  GROUP BY 1, 2
)
SELECT category_id, category_name, revenue,
       CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) AS share
FROM r
"""


def category_share_of_revenue(orders: DataFrame, items: DataFrame,
                              products: DataFrame,
                              categories: DataFrame) -> DataFrame:
    """Each category's settled revenue and its share of the total.

    The total is a window over the per-category rows -- one row per
    category, a bound set by the catalogue -- so it never sees line data."""
    per_cat = (category_lines(orders, items, products, categories)
               .groupBy(F.col("product_category_id").alias("category_id"),
                        "category_name")
               .agg(exact_sum("revenue").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy()).cast("double")
    return per_cat.select("category_id", "category_name", "revenue",
                          (F.col("revenue").cast("double") / total)
                          .alias("share"))


def category_share_of_revenue_from(spark: SparkSession,
                                   base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return category_share_of_revenue(t.orders, t.items, t.products,
                                     t.categories)


PRODUCT_RANK_IN_CATEGORY_SQL = """
WITH r AS (
  SELECT p.product_category_id AS category_id, p.product_id,
         CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
  FROM shop_orders o
  JOIN order_items i ON i.order_item_order_id = o.order_id
  JOIN products p ON p.product_id = i.order_item_product_id
  WHERE o.order_status IN ('COMPLETE', 'CLOSED')
  GROUP BY 1, 2
), k AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY category_id ORDER BY revenue DESC)
                 AS INTEGER) AS product_rank
  FROM r WHERE revenue IS NOT NULL
)
SELECT * FROM k WHERE product_rank <= 3
"""


def product_rank_in_category(orders: DataFrame, items: DataFrame,
                             products: DataFrame, k: int = 3) -> DataFrame:
    """The best-selling products of each category by settled revenue,
    dense-ranked (1, 2, 2, 3), keeping every product ranked at most ``k``.

    The window is partitioned by category over per-product rows, so a window
    task holds one category's products."""
    revenue = settled_product_revenue(orders, items)
    per_cat = (revenue.join(products.select("product_id",
                                            "product_category_id"),
                            "product_id")
               .groupBy(F.col("product_category_id").alias("category_id"),
                        "product_id")
               .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
               .where(F.col("revenue").isNotNull()))
    return top_n_per_group(per_cat, ["category_id"], "revenue", k,
                           "product_rank", dense=True).withColumn(
        "product_rank", F.col("product_rank").cast("int"))


def product_rank_in_category_from(spark: SparkSession,
                                  base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return product_rank_in_category(t.orders, t.items, t.products)


PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_id, COUNT(*) AS listings FROM products
WHERE product_id NOT IN (SELECT order_item_product_id FROM order_items)
GROUP BY 1
"""


def products_never_sold(products: DataFrame, items: DataFrame) -> DataFrame:
    """Catalogue product ids named on no order line, with their listings."""
    sold = items.select(F.col("order_item_product_id").alias("product_id")
                        ).distinct()
    return (products.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("listings"))
            .join(sold, "product_id", "left_anti"))


def products_never_sold_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return products_never_sold(t.products, t.items)


UNKNOWN_PRODUCT_ITEMS_SQL = """
SELECT order_item_product_id AS product_id,
       COUNT(DISTINCT order_item_id) AS lines,
       CAST(SUM(order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM order_items
WHERE order_item_product_id NOT IN (SELECT product_id FROM products)
GROUP BY 1
"""


def unknown_product_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids sold on order lines but absent from the catalogue, with
    their distinct line count and revenue (repeated rows counted).

    Spark broadcasts the catalogue's ids where their size allows it, so the
    hot product's lines are then never shuffled."""
    known = products.select("product_id").distinct()
    unknown = items.withColumnRenamed(
        "order_item_product_id", "product_id").join(
        known, "product_id", "left_anti")
    per_line = unknown.groupBy("product_id", "order_item_id").agg(
        F.sum("order_item_subtotal").alias("line_revenue"))
    return per_line.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("line_revenue").alias("revenue"))


def unknown_product_items_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return unknown_product_items(t.items, t.products)


DUPLICATE_PRODUCT_IDS_SQL = """
SELECT product_id, COUNT(*) AS listings,
       list_sort(list(DISTINCT product_name) FILTER (WHERE product_name IS NOT NULL)) AS names
FROM products GROUP BY 1 HAVING COUNT(*) > 1
"""


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    """Product ids listed more than once, with their distinct names as
    stored, sorted by code point."""
    return (products.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.array_sort(F.collect_set("product_name")).alias("names"))
            .where(F.col("listings") > 1))


def duplicate_product_ids_from(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_product_ids(ShopTables(spark, base).products)


PRODUCT_NAME_GROUPS_SQL = """
WITH k AS (
  SELECT DISTINCT lower(regexp_replace(regexp_replace(nfc_normalize(product_name),
           '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS name_key, product_id
  FROM products WHERE product_name IS NOT NULL
)
SELECT name_key, list_sort(list(product_id)) AS product_ids, COUNT(*) AS id_count
FROM k GROUP BY 1 HAVING COUNT(*) >= 2
"""


def product_name_groups(products: DataFrame) -> DataFrame:
    """Name keys (case, spacing and Unicode form ignored) shared by at least
    two distinct product ids, with those ids ascending."""
    keyed = (products.where(F.col("product_name").isNotNull())
             .select(name_key("product_name").alias("name_key"),
                     "product_id").distinct())
    return (keyed.groupBy("name_key")
            .agg(F.array_sort(F.collect_list("product_id"))
                 .alias("product_ids"),
                 F.count(F.lit(1)).alias("id_count"))
            .where(F.col("id_count") >= 2))


def product_name_groups_from(spark: SparkSession, base: str) -> DataFrame:
    return product_name_groups(ShopTables(spark, base).products)


ITEM_PRICE_VS_CATALOG_SQL = """
WITH p AS (
  SELECT product_id, ANY_VALUE(product_price) AS list_price FROM products
  GROUP BY 1 HAVING COUNT(*) = 1
), i AS (SELECT DISTINCT * FROM order_items)
SELECT i.order_item_id, i.order_item_product_id,
       i.order_item_product_price AS charged, p.list_price,
       CASE WHEN p.list_price IS NULL THEN NULL
            WHEN i.order_item_product_price > p.list_price THEN 'greater'
            WHEN i.order_item_product_price < p.list_price THEN 'less'
            ELSE 'equal' END AS comparison
FROM i JOIN p ON p.product_id = i.order_item_product_id
"""


def item_price_vs_catalog(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line's charged unit price against the catalogue price:
    'greater', 'less' or 'equal' (NULL without a list price). Only products
    listed exactly once take part; repeated item rows give one row."""
    single = (products.groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("__n"),
                   F.min("product_price").alias("list_price"))
              .where(F.col("__n") == 1).drop("__n")
              .withColumnRenamed("product_id", "order_item_product_id"))
    lines = items.select("order_item_id", "order_item_product_id",
                         F.col("order_item_product_price").alias("charged")
                         ).dropDuplicates(["order_item_id"])
    return (lines.join(single, "order_item_product_id")
            .select("order_item_id", "order_item_product_id", "charged",
                    "list_price",
                    compare("charged", "list_price").alias("comparison")))


def item_price_vs_catalog_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return item_price_vs_catalog(t.items, t.products)

