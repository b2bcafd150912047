"""Refreshing stored daily revenue: days that change, vanish or stay."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from tests.fixtures import frame, shop, ts
from tillroll.plans import persons, refresh
from tillroll.plans.revenue import daily_revenue
from tillroll.plans.status import merge_status_changes
from tillroll.sources.tables import ShopTables

SINCE = "2014-03-01 00:00:00"


def event(number, order, status, received="2014-03-02 00:00:00"):
    return (number, order, status, ts("2014-02-20 00:00:00"), ts(received),
            "web")


def test_only_changed_days_are_recomputed(spark):
    t = shop(spark)
    table = tempfile.mkdtemp(prefix="tillroll-refresh-") + "/daily"
    early = [event(1, 7, "CLOSED", "2014-02-21 00:00:00")]
    # Order 6 is the only sale of its day, order 3 becomes settled, and order 4
    # goes from one settled status to another. Event 3 is delivered twice.
    late = [event(2, 6, "CANCELED"), event(3, 3, "COMPLETE"),
            event(3, 3, "COMPLETE"), event(4, 4, "CLOSED"),
            event(5, 999, "CLOSED")]
    log = frame(spark, "order_status_log", early + late)
    refresh.store_daily_revenue(spark, table, t["orders"], t["items"],
                                frame(spark, "order_status_log", early))
    assert refresh.read_daily_revenue(spark, table).count() == 3
    assert refresh.refresh_daily_revenue(spark, table, t["orders"], t["items"],
                                         log, SINCE)
    rows = refresh.read_daily_revenue(spark, table).collect()
    got = {str(r[0]): (str(r[1]), r[2]) for r in rows}
    assert got == {"2014-01-01": ("1000.10", True),
                   "2014-01-31": ("0.30", False)}
    full = daily_revenue(merge_status_changes(t["orders"], log), t["items"])
    assert sorted((r[0], r[1]) for r in rows) == sorted(
        map(tuple, full.collect()))
    # The same events again change nothing.
    assert refresh.refresh_daily_revenue(spark, table, t["orders"], t["items"],
                                         log, SINCE) is None
    # A line added to a day without new events is not read.
    more = t["items"].unionByName(frame(spark, "order_items", [
        (99, 4, 10, 1, Decimal("9.00"), Decimal("9.00"))]))
    assert refresh.refresh_daily_revenue(spark, table, t["orders"], more, log,
                                         SINCE) is None


def test_master_tables_are_replaced(spark, data_root):
    t = ShopTables(spark, f"{data_root}/sf0.001")
    output = tempfile.mkdtemp(prefix="tillroll-persons-")
    first = sorted(map(tuple, persons.write_customer_master(t, output)
                       .collect()), key=repr)
    again = persons.write_customer_master(t, output)
    assert sorted(map(tuple, again.collect()), key=repr) == first
    accounts = spark.read.parquet(f"{output}/accounts")
    assert accounts.count() == t.customers.count() == sum(r[1] for r in first)
    assert accounts.select("person_id").distinct().count() == len(first)
