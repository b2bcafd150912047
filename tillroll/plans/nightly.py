"""The nightly run: all sales reports from one load of the text extracts.

Each feed's folder is read and split once. The typed rows and the reason why a
line is refused are stored together, so the quarantine table and every report
come from the same load, and a line is in exactly one of the two.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_sum, format_line, parse_month
from tillroll.operators.lineage import materialise
from tillroll.operators.ranking import rank_in_group
from tillroll.plans import extracts, revenue
from tillroll.sources import files

FEEDS = ("orders", "order_items", "products")
REPORTS = ("quarantine", "daily_revenue", "daily_product_revenue",
           "top_products", "monthly_product_revenue")
# Widest amount whose sum of any number of lines Spark still types exactly.
AMOUNT = "decimal(27,2)"


def read_feed_lines(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """feed, file_name and value of every line in the feed's folder."""
    return (spark.read.option("lineSep", "\n").text(posixpath.join(base, feed))
            .select(F.lit(feed).alias("feed"),
                    F.col("_metadata.file_name").alias("file_name"), "value"))


def load_feed(classified: DataFrame, fields: list[Column]) -> DataFrame:
    """Store the lines of one feed: typed ``fields``, and for a refused line
    its ``reason`` and text."""
    refused = F.when(F.col("reason").isNotNull(), F.col("value"))
    return materialise(classified.select("feed", "file_name", "reason",
                                         refused.alias("value"), *fields))


def nightly_sales_reports(spark: SparkSession, base: str, output: str,
                          n: int = 5, month: str = "2023-11",
                          overwrite: bool = False) -> DataFrame:
    """Write the sales reports below ``output`` from the folders orders,
    order_items and products below ``base``:

    * quarantine: refused lines that are not blank, with file and reason;
    * daily_revenue: 'yyyy-MM-dd,revenue' lines in date order;
    * daily_product_revenue: headerless CSV by day and falling revenue;
    * top_products: the ``n`` best products of each day with their rank, ties
      kept;
    * monthly_product_revenue: 'name<TAB>revenue' lines of ``month``, orders of
      any status.

    Inputs and options are checked, and all lines loaded, before any output is
    touched. Existing reports are refused unless ``overwrite`` is set; then each
    is replaced in turn.

    Returns the settled revenue of every day and product with its rank."""
    parse_month(month)
    inputs = [posixpath.join(base, feed) for feed in FEEDS]
    files.require_inputs(spark, *inputs)
    files.refuse_overlap(spark, output, *inputs)
    places = {name: posixpath.join(output, name) for name in REPORTS}
    if not overwrite:
        for path in places.values():
            if files.path_exists(spark, path):
                raise FileExistsError(f"output already exists: {path}")

    lines = {feed: read_feed_lines(spark, base, feed) for feed in FEEDS}
    loaded = {
        "orders": load_feed(extracts.classify_order_lines(lines["orders"]),
                            extracts.order_fields()),
        "order_items": load_feed(
            extracts.classify_item_lines(lines["order_items"],
                                         quantity_bits=64),
            extracts.item_fields(AMOUNT)),
        "products": load_feed(
            extracts.classify_product_lines(lines["products"]),
            extracts.product_fields())}
    orders, items, products = (
        loaded[feed].where(F.col("reason").isNull()) for feed in FEEDS)
    sold = materialise(rank_in_group(
        revenue.daily_product_revenue_unsorted(orders, items),
        ["order_date"], "revenue"))

    mode = "overwrite" if overwrite else "errorifexists"
    refused = [df.where(F.col("reason").isNotNull())
               .select("feed", "file_name", "value", "reason")
               for df in loaded.values()]
    (refused[0].unionByName(refused[1]).unionByName(refused[2])
     .write.mode(mode).parquet(places["quarantine"]))
    files.write_text_lines(
        sold.groupBy("order_date").agg(exact_sum("revenue").alias("revenue")),
        format_line(",", "order_date", "revenue"), places["daily_revenue"],
        mode, order_by=[F.col("order_date")])
    ranked = sold.orderBy("order_date", "rnk", "order_item_product_id")
    files.write_csv(ranked.drop("rnk"), places["daily_product_revenue"], mode)
    files.write_csv(ranked.where(F.col("rnk") <= n), places["top_products"],
                    mode)
    # A product line delivered twice names the product once.
    names = products.select("product_id", "product_name").distinct()
    files.write_text_lines(
        revenue.monthly_product_revenue(orders, items, names, month),
        format_line("\t", "product_name", "revenue"),
        places["monthly_product_revenue"], mode)
    return sold
