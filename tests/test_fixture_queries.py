"""Expected results on the hand-made shop, derived by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.fixtures import shop
from tillroll.plans import orders as order_plans
from tillroll.plans import revenue

D = Decimal


@pytest.fixture(scope="module")
def t(spark):
    return shop(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_revenue_values_and_order(t):
    got = rows(revenue.daily_revenue(t["orders"], t["items"]))
    assert got == [(dt.date(2014, 1, 1), D("500.10")),
                   (dt.date(2014, 1, 31), D("0.30")),
                   (dt.date(2014, 2, 1), D("109.99"))]


def test_daily_product_revenue_is_sorted_by_day_then_revenue(t):
    got = rows(revenue.daily_product_revenue(t["orders"], t["items"]))
    assert [r[0] for r in got] == sorted(r[0] for r in got)
    day1 = [r for r in got if r[0] == dt.date(2014, 1, 1)]
    assert [r[2] for r in day1] == [D("200.00"), D("150.00"), D("150.00"),
                                    D("0.10")]
    assert {r[1] for r in got if r[0] == dt.date(2014, 2, 1)} == {10, 99}


def test_sql_form_equals_dataframe_form(spark, t):
    a = rows(revenue.daily_product_revenue(t["orders"], t["items"]))
    b = rows(revenue.daily_product_revenue_sql(spark, t["orders"], t["items"]))
    assert sorted(a) == sorted(b)
    # Registering nothing, the SQL form can run twice in one session.
    assert rows(revenue.daily_product_revenue_sql(
        spark, t["orders"], t["items"])) == b


@pytest.mark.parametrize("n,expected", [(0, 0), (1, 3), (2, 6), (3, 6),
                                        (4, 7), (-1, 0)])
def test_top_n_keeps_ties(t, n, expected):
    df = revenue.top_n_daily_products(t["orders"], t["items"], n)
    assert df.count() == expected


def test_top_n_ranked_sql_keeps_rank_and_gaps(spark, t):
    got = rows(revenue.top_n_daily_products_ranked(spark, t["orders"],
                                                   t["items"], 4))
    day1 = [(r[1], r[3]) for r in got if r[0] == dt.date(2014, 1, 1)]
    assert day1 == [(10, 1), (20, 2), (30, 2), (40, 4)]
    plain = rows(revenue.top_n_daily_products(t["orders"], t["items"], 4))
    assert [r[:3] for r in got] == plain


def test_top_n_order_breaks_ties_by_product(t):
    got = rows(revenue.top_n_daily_products(t["orders"], t["items"], 5))
    assert [r[1] for r in got[:4]] == [10, 20, 30, 40]


def test_monthly_product_revenue_all_statuses(t):
    got = sorted(rows(revenue.monthly_product_revenue(
        t["orders"], t["items"], t["products"], "2014-01")))
    assert got == [(10, "Tent", D("700.00")), (20, "Lamp", D("200.00")),
                   (30, "Lamp", D("150.00")), (40, "Peg", D("0.40"))]


def test_monthly_product_revenue_drops_unknown_products(t):
    got = rows(revenue.monthly_product_revenue(
        t["orders"], t["items"], t["products"], "2014-02"))
    assert got == [(10, "Tent", D("100.00"))]


@pytest.mark.parametrize("month", ["2014-1", "2014-13", "01-2014", "2014"])
def test_month_argument_is_validated(t, month):
    with pytest.raises(ValueError):
        revenue.monthly_product_revenue(t["orders"], t["items"],
                                        t["products"], month)


def test_strict_lookup_names_the_unknown_product(t):
    df = revenue.monthly_product_revenue_strict(
        t["orders"], t["items"], t["products"], "2014-02")
    with pytest.raises(PySparkException, match="99"):
        df.collect()


def test_strict_lookup_rejects_duplicate_listing(spark, t):
    dup = t["products"].unionByName(t["products"].where("product_id = 10"))
    df = revenue.monthly_product_revenue_strict(t["orders"], t["items"], dup,
                                                "2014-01")
    with pytest.raises(PySparkException, match="10 is listed 2 times"):
        df.collect()


def test_strict_lookup_ignores_unsold_duplicates(t):
    dup = t["products"].unionByName(t["products"].where("product_id = 50"))
    got = sorted(rows(revenue.monthly_product_revenue_strict(
        t["orders"], t["items"], dup, "2014-01")))
    assert len(got) == 4


@pytest.mark.parametrize("month,counts", [("2014-01", (6, 9)),
                                          ("2014-02", (1, 2)),
                                          ("2015-01", (0, 0))])
def test_month_counts(t, month, counts):
    _, row = revenue.counted_month_revenue(t["orders"], t["items"],
                                           t["products"], month)
    assert (row["month_orders"], row["month_items"]) == counts


def test_counted_rows_carry_counts(t):
    got = rows(revenue.monthly_product_revenue_counted(
        t["orders"], t["items"], t["products"], "2014-01"))
    assert {(r[3], r[4]) for r in got} == {(6, 9)}


def test_revenue_per_order(t):
    got = rows(revenue.revenue_per_order(t["items"]))
    assert got == [(1, D("100.10")), (2, D("400.00")), (3, D("500.00")),
                   (4, D("0.30")), (5, D("50.00")), (6, D("109.99")),
                   (8, D("100.00"))]


def test_order_detail_and_total(t):
    assert [r[0] for r in rows(revenue.order_detail(t["items"], 2))] == [2, 3, 4]
    assert rows(revenue.order_total(t["items"], 2)) == [(2, D("400.00"))]
    assert rows(revenue.order_total(t["items"], 7)) == [(7, D("0.00"))]


def test_status_filters(t):
    got = rows(order_plans.orders_with_status(t["orders"], "COMPLETE"))
    assert sorted(r[0] for r in got) == [1, 4, 7]
    assert order_plans.orders_in_period(t["orders"], "01-31").count() == 0
    got = rows(order_plans.orders_date_contains(t["orders"], "01-31"))
    assert sorted(r[0] for r in got) == [4, 5]


@pytest.mark.parametrize("prefix,ids", [("2014", [1, 2, 3, 4, 5, 6, 7]),
                                        ("2014-01", [1, 2, 3, 4, 5, 7]),
                                        ("2014-01-31", [4, 5]),
                                        ("2014-02-30", []),
                                        ("2014-0", [1, 2, 3, 4, 5, 6, 7]),
                                        ("2014-01-31 00", [4, 5])])
def test_period_prefix(t, prefix, ids):
    got = rows(order_plans.orders_in_period(t["orders"], prefix))
    assert sorted(r[0] for r in got) == ids


def test_parity_with_negative_ids(spark):
    from tests.fixtures import frame, ts
    orders = frame(spark, "shop_orders", [
        (i, ts("2020-01-01 00:00:00"), None, "X") for i in (-3, -2, 0, 1, 2)])
    odd = rows(order_plans.orders_by_id_parity(orders, 1))
    even = rows(order_plans.orders_by_id_parity(orders, 0))
    assert sorted(r[0] for r in odd) == [-3, 1]
    assert sorted(r[0] for r in even) == [-2, 0, 2]
    with pytest.raises(ValueError):
        order_plans.orders_by_id_parity(orders, 2)


def test_null_subtotals_give_null_day(spark, t):
    from tests.fixtures import frame
    items = frame(spark, "order_items", [(1, 1, 10, 1, None, D("1.00"))])
    got = rows(revenue.daily_revenue(t["orders"], items))
    assert got == [(dt.date(2014, 1, 1), None)]


def test_repeated_rows_count_each_time(spark, t):
    orders = t["orders"].unionByName(t["orders"].where("order_id = 4"))
    items = t["items"].unionByName(t["items"].where("order_item_id = 7"))
    got = dict(rows(revenue.daily_revenue(orders, items)))
    # Order 4 stored twice doubles its lines; line 7 stored twice adds 0.10.
    assert got[dt.date(2014, 1, 31)] == D("0.80")


def test_strict_lookup_can_take_the_latest_listing(spark, t):
    from tests.fixtures import frame
    newer = frame(spark, "products", [(10, 1, "Tent XL", None, D("1.00"), "")])
    catalogue = (t["products"].withColumn("version", F.lit(1))
                 .unionByName(newer.withColumn("version", F.lit(2))))
    sold = revenue.month_product_revenue(t["orders"], t["items"], "2014-01")
    got = dict((r[0], r[1]) for r in revenue.strict_product_lookup(
        sold, catalogue, latest_by="version").collect())
    assert got[10] == "Tent XL" and got[20] == "Lamp"
    unknown = revenue.month_product_revenue(t["orders"], t["items"],
                                            "2014-02")
    with pytest.raises(PySparkException, match="99 is not in the catalogue"):
        revenue.strict_product_lookup(unknown, catalogue,
                                      latest_by="version").collect()
