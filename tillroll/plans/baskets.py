"""Market-basket queries: products bought together.

A basket is the set of distinct products on the lines of one order id. Sets
bought together often are mined with Spark MLlib's parallel FP-growth, which
builds conditional pattern trees per item group instead of listing every
pair or triple inside every basket, so a very large basket does not explode
into all its subsets.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.lineage import materialise
from tillroll.sources.tables import ShopTables

BASKETS_PER_TASK = 200_000


def baskets(items: DataFrame) -> DataFrame:
    """One row per order id of the lines, with its distinct product ids.

    The product sets are built with a partial aggregate, so repeated lines
    are merged inside each task before the shuffle."""
    return items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.array_sort(F.collect_set("order_item_product_id")).alias("items"))


def frequent_sets(basket_df: DataFrame, min_count: int) -> DataFrame:
    """Product sets contained in at least ``min_count`` baskets, with their
    basket count (``freq``) and items ascending."""
    # FP-growth reads the baskets several times (counts, frequent items,
    # conditional trees): compute them once. They are spread over all cores, and
    # over more tasks as they grow.
    basket_df = materialise(basket_df)
    n = basket_df.count()
    groups = max(basket_df.sparkSession.sparkContext.defaultParallelism,
                 n // BASKETS_PER_TASK)
    if n == 0 or min_count > n:
        return basket_df.sparkSession.createDataFrame(
            [], "items array<bigint>, freq bigint")
    # Half a basket below the threshold keeps floating point from rounding
    # the count FP-growth derives from the support up past ``min_count``.
    support = max(min_count - 0.5, 0.0) / n
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0,
                     numPartitions=groups).fit(basket_df.repartition(groups))
    return (model.freqItemsets
            .where(F.col("freq") >= F.lit(min_count))
            .select(F.array_sort("items").alias("items"),
                    F.col("freq").cast("bigint").alias("freq")))


def frequent_itemsets(items: DataFrame, min_support: float = 0.01
                      ) -> DataFrame:
    """Every product set, of any size, bought together in at least
    ``min_support`` of all baskets (orders with lines)."""
    basket_df = baskets(items)
    n = items.select("order_item_order_id").distinct().count()
    return frequent_sets(basket_df, max(1, math.ceil(Decimal(str(min_support)) * n)))


def frequent_itemsets_from(spark: SparkSession, base: str) -> DataFrame:
    return frequent_itemsets(ShopTables(spark, base).items)


PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p
           FROM order_items)
SELECT x.p AS product_a, y.p AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p
GROUP BY 1, 2 HAVING COUNT(*) >= 20
"""


def product_pairs_bought_together(items: DataFrame, min_orders: int = 20
                                  ) -> DataFrame:
    """Pairs of different products found together in at least
    ``min_orders`` baskets; product_a is the smaller id.

    A product on fewer lines than that is in no such pair, and its lines are
    dropped before baskets are formed. The products that stay are stored first:
    Spark then knows the size of that list and sends it to the lines while it is
    small, so lines are shuffled once, by order."""
    frequent = materialise(
        items.groupBy("order_item_product_id").count()
        .where(F.col("count") >= min_orders).select("order_item_product_id"))
    sets = baskets(items.join(frequent, "order_item_product_id"))
    first = (sets.where(F.size("items") > 1)
             .select("items", F.posexplode("items").alias("place", "product_a")))
    later = F.slice("items", F.col("place") + 2, F.size("items"))
    return (first.select("product_a", F.explode(later).alias("product_b"))
            .groupBy("product_a", "product_b")
            .agg(F.count("*").alias("orders"))
            .where(F.col("orders") >= min_orders))


def product_pairs_bought_together_from(spark: SparkSession, base: str
                                       ) -> DataFrame:
    return product_pairs_bought_together(ShopTables(spark, base).items)
