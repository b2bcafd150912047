"""Data-quality queries: orphans, duplicates, gaps, null profiles.

These reports read whole tables and reduce them with aggregates and anti
joins; none of them gathers a group of rows in one place. Duplicate records
of one customer are merged through a connected-components job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import strip_white
from tillroll.operators.graph import connected_components, star_edges
from tillroll.operators.lineage import materialise
from tillroll.operators.sequences import consecutive_pairs
from tillroll.sources.tables import SCHEMAS, SHOP_TABLES, ShopTables

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, MIN(order_date) AS order_date FROM shop_orders
WHERE order_id NOT IN (SELECT order_item_order_id FROM order_items)
GROUP BY 1
"""


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct order ids with no order line, with their earliest date.

    Both sides are reduced to one row per order id before the anti join,
    and both reductions are partitioned by order id, so the join adds no
    further exchange."""
    ids = orders.groupBy("order_id").agg(F.min("order_date")
                                         .alias("order_date"))
    with_lines = items.select(
        F.col("order_item_order_id").alias("order_id")).distinct()
    return ids.join(with_lines, "order_id", "left_anti")


def orders_without_items_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return orders_without_items(t.orders, t.items)


ORPHAN_ORDER_ITEMS_SQL = """
SELECT DISTINCT order_item_id, order_item_order_id, order_item_product_id,
       order_item_subtotal
FROM order_items
WHERE order_item_order_id NOT IN (SELECT order_id FROM shop_orders)
"""


def orphan_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines whose order id is missing from the orders table, one row
    per item id (repeated item rows are identical)."""
    known = orders.select(F.col("order_id").alias("order_item_order_id")
                          ).distinct()
    return (items.join(known, "order_item_order_id", "left_anti")
            .dropDuplicates(["order_item_id"])
            .select("order_item_id", "order_item_order_id",
                    "order_item_product_id", "order_item_subtotal"))


def orphan_order_items_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return orphan_order_items(t.orders, t.items)


DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, COUNT(*) AS copies,
       COUNT(DISTINCT (order_id, order_date, order_customer_id, order_status)) AS versions
FROM shop_orders GROUP BY 1 HAVING COUNT(*) > 1
"""


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids stored more than once: how many rows (copies) and how many
    distinct rows (versions; NULLs compare equal)."""
    per_version = orders.groupBy(*orders.columns).agg(
        F.count(F.lit(1)).alias("n"))
    return (per_version.groupBy("order_id")
            .agg(F.sum("n").alias("copies"),
                 F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1))


def duplicate_order_ids_from(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_order_ids(ShopTables(spark, base).orders)


DEDUP_ORDER_ITEMS_SQL = """
SELECT DISTINCT * FROM order_items
"""


def dedup_order_items(items: DataFrame) -> DataFrame:
    """Each order line once: rows sharing an item id are redelivered copies.
    Nothing else is dropped -- orphans, unknown products, NULLs and returns
    stay. Duplicates are removed inside each task before the shuffle."""
    return items.dropDuplicates(["order_item_id"])


def dedup_order_items_from(spark: SparkSession, base: str) -> DataFrame:
    return dedup_order_items(ShopTables(spark, base).items)


def write_dedup_order_items(items: DataFrame, path: str,
                            mode: str = "errorifexists") -> None:
    """Write the deduplicated lines as a Parquet table; running it again on
    its own output yields the same rows."""
    dedup_order_items(items).write.mode(mode).parquet(path)


LINE_AMOUNT_MISMATCHES_SQL = """
SELECT DISTINCT order_item_id, order_item_order_id, order_item_quantity,
       order_item_product_price, order_item_subtotal,
       CAST(order_item_quantity * order_item_product_price AS DECIMAL(29,2)) AS expected,
       CAST(order_item_subtotal - order_item_quantity * order_item_product_price
            AS DECIMAL(30,2)) AS difference
FROM order_items
WHERE order_item_quantity IS NOT NULL AND order_item_subtotal IS NOT NULL
  AND order_item_subtotal <> order_item_quantity * order_item_product_price
"""


def line_amount_mismatches(items: DataFrame) -> DataFrame:
    """Lines whose stored subtotal differs from quantity times unit price,
    computed exactly in decimals, with the expected amount and the
    difference; one row per item id."""
    expected = (F.col("order_item_quantity").cast("decimal(10,0)")
                * F.col("order_item_product_price")).cast("decimal(29,2)")
    return (items.where(F.col("order_item_quantity").isNotNull()
                        & F.col("order_item_subtotal").isNotNull())
            .withColumn("expected", expected)
            .where(F.col("order_item_subtotal") != F.col("expected"))
            .dropDuplicates(["order_item_id"])
            .select("order_item_id", "order_item_order_id",
                    "order_item_quantity", "order_item_product_price",
                    "order_item_subtotal", "expected",
                    (F.col("order_item_subtotal") - F.col("expected"))
                    .cast("decimal(30,2)").alias("difference")))


def line_amount_mismatches_from(spark: SparkSession, base: str) -> DataFrame:
    return line_amount_mismatches(ShopTables(spark, base).items)


ORDER_ID_GAPS_SQL = """
WITH s AS (SELECT DISTINCT order_id FROM shop_orders),
n AS (SELECT order_id, LEAD(order_id) OVER (ORDER BY order_id) AS nxt FROM s)
SELECT order_id + 1 AS gap_start, nxt - 1 AS gap_end, nxt - order_id - 1 AS missing
FROM n WHERE nxt > order_id + 1
"""


def order_id_gaps(orders: DataFrame) -> DataFrame:
    """Runs of order ids missing between the smallest and largest stored id.

    The ids are dealt into ranges of about equal numbers of ids, however dense
    or sparse they are, and stored with the number of their range. Consecutive
    ids are then paired within ranges by :func:`consecutive_pairs`; only the
    ends of the ranges meet in one task."""
    ids = materialise(orders.select("order_id").distinct()
                      .repartitionByRange("order_id")
                      .withColumn("range", F.spark_partition_id()))
    pairs = consecutive_pairs(ids, key=None, order_by=["order_id"],
                              values=["order_id"], bucket=F.col("range"))
    return (pairs.where(F.col("next_order_id") > F.col("prev_order_id") + 1)
            .select((F.col("prev_order_id") + 1).alias("gap_start"),
                    (F.col("next_order_id") - 1).alias("gap_end"),
                    (F.col("next_order_id") - F.col("prev_order_id") - 1)
                    .alias("missing")))


def order_id_gaps_from(spark: SparkSession, base: str) -> DataFrame:
    return order_id_gaps(ShopTables(spark, base).orders)


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM shop_orders),
n AS (SELECT order_item_order_id AS order_id, COUNT(*) AS c FROM order_items GROUP BY 1)
SELECT COALESCE(n.c, 0) AS lines, COUNT(*) AS orders
FROM ids LEFT JOIN n ON n.order_id = ids.order_id GROUP BY 1
"""


def basket_size_distribution(orders: DataFrame, items: DataFrame
                             ) -> DataFrame:
    """How many distinct orders have 0, 1, 2, ... stored order lines; lines
    of unknown orders are ignored."""
    ids = orders.select("order_id").distinct()
    counts = items.groupBy(F.col("order_item_order_id").alias("order_id")
                           ).agg(F.count(F.lit(1)).alias("lines"))
    return (ids.join(counts, "order_id", "left")
            .groupBy(F.coalesce("lines", F.lit(0)).cast("bigint")
                     .alias("lines"))
            .agg(F.count(F.lit(1)).alias("orders")))


def basket_size_distribution_from(spark: SparkSession, base: str
                                  ) -> DataFrame:
    t = ShopTables(spark, base)
    return basket_size_distribution(t.orders, t.items)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and NULL count of every column of one table, in one scan:
    a single aggregate computes all counts, then ``stack`` turns the one
    wide row into one row per column."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}")
        for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c.lower()}', __n{i}" for i, c in enumerate(cols))
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, null_count)"),
        F.col("__rows").alias("row_count")).select(
        "table_name", "column_name", "row_count", "null_count")


def table_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and NULL counts for every column of every table given."""
    out = None
    for name, df in tables.items():
        prof = null_profile(df, name.lower())
        out = prof if out is None else out.unionByName(prof)
    return out


TABLE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, "
    f"COUNT(*) - COUNT({c}) AS null_count FROM {t}"
    for t in SHOP_TABLES for c in SCHEMAS[t].fieldNames())


def table_null_profile_from(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return table_null_profile({name: t[name] for name in SHOP_TABLES})



def duplicate_customer_clusters(customers: DataFrame) -> DataFrame:
    """Customer records that belong to one person.

    Two records are linked when their e-mails match after trimming and
    lower-casing, or when first name, last name, street and zip code are all
    present and equal as stored. Links chain, so clusters are connected
    components; each record of a cluster of two or more gets the cluster's
    smallest customer id and the cluster size."""
    email = F.lower(strip_white("customer_email"))
    address_parts = ["customer_fname", "customer_lname", "customer_street",
                     "customer_zipcode"]
    address = F.when(
        F.greatest(*[F.col(c).isNull().cast("int") for c in address_parts])
        == 0,
        F.to_json(F.struct(*address_parts)))
    keyed = customers.select("customer_id", email.alias("email_key"),
                             address.alias("address_key"))
    edges = star_edges(keyed, "customer_id", "email_key").unionByName(
        star_edges(keyed, "customer_id", "address_key"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(
        F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component")
            .where(F.col("cluster_size") >= 2)
            .select(F.col("node").alias("customer_id"),
                    F.col("component").alias("cluster_id"), "cluster_size"))


def duplicate_customer_clusters_from(spark: SparkSession, base: str
                                     ) -> DataFrame:
    return duplicate_customer_clusters(ShopTables(spark, base).customers)
