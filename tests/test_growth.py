"""Distinct customers from stored sketches, against exact counts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tillroll.plans import facts, growth
from tillroll.sources.tables import ShopTables


def exact_counts(orders, periods):
    rows = {(r[0].date(), r[1]) for r in orders.select(
        "order_date", "order_customer_id").dropna().collect()}
    return {(p.period_start, p.period_end): len(
        {c for day, c in rows if p.period_start <= day <= p.period_end})
        for p in periods}


def test_any_period_is_answered_within_five_percent(spark, sf01):
    orders = ShopTables(spark, sf01).orders
    got = growth.distinct_customers_by_period_from(spark, sf01).collect()
    assert len(got) == 24 + 8 + 2
    want = exact_counts(orders, got)
    for r in got:
        exact = want[r.period_start, r.period_end]
        assert abs(r.customers - exact) <= 0.05 * exact + 1


def test_new_days_are_added_and_old_ones_stay(spark, sf01):
    orders = ShopTables(spark, sf01).orders
    path = tempfile.mkdtemp(prefix="tillroll-days-") + "/days"
    early = orders.where("order_date < '2022-03-01'")
    growth.add_daily_sketches(spark, early, path)
    before = spark.read.parquet(path).inputFiles()
    growth.add_daily_sketches(spark, orders.where(
        "order_date < '2022-05-01'"), path)
    growth.add_daily_sketches(spark, early, path)
    days = spark.read.parquet(path)
    assert set(before) < set(days.inputFiles())
    assert days.count() == days.select("day").distinct().count() == 120
    period = spark.sql("select date'2022-02-10' as period_start, "
                       "date'2022-03-20' as period_end")
    got = growth.distinct_customers(days, period).collect()
    exact = exact_counts(orders, got)[got[0].period_start, got[0].period_end]
    assert abs(got[0].customers - exact) <= 0.05 * exact + 1


def test_fact_table_is_replaced_and_joins_without_a_shuffle(spark, sf01):
    path = tempfile.mkdtemp(prefix="tillroll-facts-") + "/facts"
    t = ShopTables(spark, sf01)
    first = facts.write_sales_facts(t, "facts_test", path, 8).count()
    again = facts.write_sales_facts(t, "facts_test", path, 8)
    assert again.count() == first
    per_order = again.groupBy("order_id").agg(F.sum("subtotal").alias("value"))
    plan = per_order._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    spark.sql("DROP TABLE facts_test")


def test_facts_of_orders_with_gaps(spark):
    """Order 8 has a status but no header, line 13 is of an order and a product
    that nothing is known of, customer 102 and category 3 are not listed."""
    from tests.fixtures import ITEMS, ORDERS, PRODUCTS, ts, write_shop
    day = ts("2014-03-01")
    base = tempfile.mkdtemp(prefix="tillroll-facts-") + "/shop"
    write_shop(spark, base, {
        "shop_orders": [*ORDERS, ORDERS[0], (1, None, 100, None),
                        (9, None, None, " closed ")],
        "order_items": [*ITEMS, ITEMS[0], (13, 10, 11, None, None, None),
                        (14, 9, 50, 1, None, None)],
        "products": [*PRODUCTS, (10, 2, "Tent", None, None, "")],
        "categories": [(1, 5, "Camping"), (2, 6, "Small")],
        "departments": [(5, "Outdoor")],
        "customers": [(100, *[None] * 5, "TX", None, None),
                      (103, *[None] * 5, "CA", None, None)],
        "order_status_log": [(1, 8, "CLOSED", day, day, "web"),
                             (2, 1, "PENDING", day, day, "web"),
                             (2, 1, "PENDING", day, day, "web")]})
    got = {r.order_item_id: (r.customer_id, r.customer_state, r.settled,
                             r.category_id, r.department_name)
           for r in facts.sales_facts(ShopTables(spark, base)).collect()}
    assert len(got) == len(ITEMS) + 2
    assert got[1] == (100, "TX", False, 1, "Outdoor")
    assert got[4] == (102, None, True, 2, None)
    assert got[6] == (103, "CA", False, 1, "Outdoor")
    assert got[12] == (None, None, True, 1, "Outdoor")
    assert got[13] == (None, None, False, None, None)
    assert got[14] == (None, None, True, 3, None)
