"""Different routes to one answer agree, and settings do not change answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.plans import revenue
from tillroll.sources.tables import ShopTables


@pytest.fixture(scope="module")
def shop(spark, data_root):
    return ShopTables(spark, f"{data_root}/odd")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_day_and_product_revenue_sums_to_daily_revenue(shop):
    by_product = (revenue.daily_product_revenue(shop.orders, shop.items)
                  .groupBy("order_date")
                  .agg(F.sum("revenue").cast("decimal(28,2)").alias("r")))
    assert rows(by_product) == rows(revenue.daily_revenue(shop.orders,
                                                          shop.items))


def test_top_n_equals_ranked_without_rank(spark, shop):
    plain = revenue.top_n_daily_products(shop.orders, shop.items, 3)
    ranked = revenue.top_n_daily_products_ranked(spark, shop.orders,
                                                 shop.items, 3)
    assert plain.collect() == ranked.drop("rnk").collect()


def test_month_variants_agree(spark, shop):
    base = revenue.monthly_product_revenue(shop.orders, shop.items,
                                           shop.products, "2023-03")
    counted = revenue.monthly_product_revenue_counted(
        shop.orders, shop.items, shop.products, "2023-03")
    assert rows(base) == rows(counted.select("product_id", "product_name",
                                             "revenue"))
    single = shop.products.dropDuplicates(["product_id"])
    known = shop.items.join(single.select(
        F.col("product_id").alias("order_item_product_id")),
        "order_item_product_id", "left_semi")
    strict = revenue.monthly_product_revenue_strict(
        shop.orders, known, single, "2023-03")
    plain = revenue.monthly_product_revenue(shop.orders, known, single,
                                            "2023-03")
    assert rows(strict) == rows(plain)


# New York skips 02:00-03:00 on 2022-03-13; the tables hold such times.
@pytest.mark.parametrize("zone,partitions", [("America/New_York", "3"),
                                             ("Asia/Kathmandu", "31")])
def test_settings_do_not_change_results(spark, shop, zone, partitions):
    from tillroll.plans import customers, orders, status
    queries = [
        lambda: revenue.daily_revenue(shop.orders, shop.items),
        lambda: revenue.monthly_revenue(shop.orders, shop.items),
        lambda: customers.repeat_purchase_gaps(shop.orders),
        lambda: status.late_status_events(shop.status_log),
        lambda: status.order_fulfillment_time(shop.orders, shop.status_log),
        lambda: orders.orders_date_contains(shop.orders, "-13 02:"),
        lambda: orders.orders_in_period(shop.orders, "2022-03-13 0"),
        lambda: customers.customer_cohort_retention(shop.orders),
    ]
    before = [rows(q()) for q in queries]
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        after = [rows(q()) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert after == before
