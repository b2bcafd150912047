"""The physical plans have the shape the queries are designed for."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tillroll.plans import (baskets, catalog, customers, facts, orders,
                            quality, revenue)
from tillroll.sources.tables import ShopTables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def shop(spark, data_root):
    return ShopTables(spark, f"{data_root}/sf0.01")


def test_settled_filter_reaches_the_scan(shop):
    text = plan(revenue.daily_revenue(shop.orders, shop.items))
    assert "PushedFilters: [In(order_status, [CLOSED,COMPLETE])" in text


def test_month_becomes_a_pushed_range(shop):
    text = plan(revenue.monthly_product_revenue(shop.orders, shop.items,
                                                shop.products, "2023-11"))
    assert "GreaterThanOrEqual(order_date,2023-11-01T00:00)" in text
    assert "LessThan(order_date,2023-12-01T00:00)" in text


def test_period_prefix_becomes_a_pushed_range(shop):
    text = plan(orders.orders_in_period(shop.orders, "2023-11-24"))
    assert "GreaterThanOrEqual(order_date,2023-11-24T00:00)" in text


def test_scans_read_only_needed_columns(shop):
    text = plan(revenue.daily_revenue(shop.orders, shop.items))
    assert ("ReadSchema: struct<order_item_order_id:bigint,"
            "order_item_subtotal:decimal(18,2)>") in text


def test_line_sums_are_partial_before_the_shuffle(shop):
    text = plan(revenue.daily_revenue(shop.orders, shop.items))
    assert "partial_sum(order_item_subtotal" in text


def test_catalogue_joins_leave_the_choice_to_spark(spark, shop):
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        text = plan(catalog.item_price_vs_catalog(shop.items, shop.products))
    finally:
        spark.conf.set(key, old)
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_product_pairs_shuffle_lines_once(shop):
    text = plan(baskets.product_pairs_bought_together(shop.items))
    assert "BroadcastHashJoin" in text and text.count(
        "Arguments: hashpartitioning(") == 2


def test_sales_facts_never_shuffle_lines_by_customer(spark, shop):
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        text = plan(facts.sales_facts(shop))
    finally:
        spark.conf.set(key, old)
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\n"
                          r"Arguments: hashpartitioning\(customer_id", text)
    assert len(shuffled) == 2 and "order_item_id" not in str(shuffled)


def test_top_n_limits_each_day_before_the_window_shuffle(shop):
    df = revenue.top_n_daily_products(shop.orders, shop.items, 5)
    assert "WindowGroupLimit" in plan(df)


@pytest.mark.parametrize("make", [
    lambda s: revenue.daily_revenue(s.orders, s.items),
    lambda s: revenue.top_n_daily_products(s.orders, s.items),
    lambda s: customers.customer_revenue(s.orders, s.items),
    lambda s: catalog.category_share_of_revenue(s.orders, s.items,
                                                s.products, s.categories),
    lambda s: quality.order_id_gaps(s.orders),
])
def test_no_python_in_the_plan(shop, make):
    text = plan(make(shop))
    assert "EvalPython" not in text and "PythonUDF" not in text
