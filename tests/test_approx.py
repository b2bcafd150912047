"""Approximate and random queries within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillroll.plans import orders as order_plans
from tillroll.plans import revenue
from tillroll.sources.tables import ShopTables


def test_daily_distinct_customers_within_ten_percent(spark, data_root):
    for folder in ("sf0.01", "odd"):
        orders = ShopTables(spark, f"{data_root}/{folder}").orders
        approx = revenue.approx_daily_distinct_customers(orders)
        exact = (orders.where(F.col("order_date").isNotNull())
                 .groupBy(F.to_date("order_date").alias("order_date"))
                 .agg(F.count_distinct("order_customer_id").alias("exact")))
        rows = approx.join(exact, "order_date", "full").collect()
        assert rows
        for r in rows:
            lo, hi = math.floor(r["exact"] * 0.9), math.ceil(r["exact"] * 1.1)
            assert lo <= r["customers"] <= hi
            assert (r["customers"] == 0) == (r["exact"] == 0)


def test_median_order_value_rank_error(spark, data_root):
    from tests.oracle import duckdb_rows
    base = f"{data_root}/sf0.01"
    shop = ShopTables(spark, base)
    got = {r["order_month"]: (r["orders"], r["median_order_value"]) for r in
           revenue.approx_median_order_value_by_month(shop.orders,
                                                      shop.items).collect()}
    values = duckdb_rows(base, """
        SELECT strftime(o.order_date, '%Y-%m'), list_sort(list(v))
        FROM (SELECT o.order_id, o.order_date, SUM(i.order_item_subtotal) v
              FROM shop_orders o JOIN order_items i
                ON i.order_item_order_id = o.order_id
              WHERE o.order_status IN ('COMPLETE', 'CLOSED')
                AND o.order_date IS NOT NULL
              GROUP BY o.order_id, o.order_date) o
        WHERE v IS NOT NULL GROUP BY 1""")
    assert len(values) == len(got)
    for month, sorted_values in values:
        n, median = got[month]
        assert n == len(sorted_values)
        target = math.ceil(n / 2)
        positions = [i + 1 for i, v in enumerate(sorted_values) if v == median]
        assert any(abs(p - target) <= 0.01 * n for p in positions)


def test_stratified_sample_bounds_and_repeatability(spark, data_root):
    orders = ShopTables(spark, f"{data_root}/sf0.1").orders
    fraction = 0.01
    sample = order_plans.stratified_order_sample(orders, fraction, seed=42)
    kept = {r[0]: r[1] for r in sample.groupBy("order_status").count()
            .collect()}
    for r in orders.groupBy("order_status").count().collect():
        n, k = r["count"], kept.get(r["order_status"], 0)
        bound = 4 * math.sqrt(n * fraction * (1 - fraction)) + 3
        assert abs(k - n * fraction) <= bound
    for partitions in (1, 4, 12):
        again = order_plans.stratified_order_sample(
            orders.repartition(partitions), fraction, seed=42)
        assert sorted(map(tuple, sample.collect()), key=repr) == sorted(
            map(tuple, again.collect()), key=repr)
    # Every sampled row is an input row.
    assert sample.exceptAll(orders).count() == 0


def test_sample_numbers_very_many_copies(spark):
    orders = spark.range(20_000).selectExpr("7L AS order_id",
                                            "'CLOSED' AS order_status")
    assert order_plans.stratified_order_sample(orders, 1.0).count() == 20_000
    assert 800 < order_plans.stratified_order_sample(orders, 0.05).count() < 1200
