"""The nightly run on small text folders. All lines are made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.test_jobs import read_lines
from tillroll.plans import nightly

ORDERS = [
    "\ufeff1,2023-11-01 00:00:00.0,7,COMPLETE",
    "2,2023-11-01 10:00:00.1234567,,CLOSED\r",
    "3,2023-11-02 00:00:00.0,7,PENDING",
    "3x,2023-11-02 00:00:00.0,7,CLOSED",
    "4,2023-11-31 00:00:00.0,7,CLOSED",
    "   ",
    "",
]
ITEMS = [
    "1,1,10,1,5.00,5.00",
    "2,1,20,1,5.0,5.0",
    "3,2,30,9999999999,2.50,2.50",
    "3,2,30,9999999999,2.50,2.50",
    "4,3,10,1,7.00,7.00",
    "5,1,10,1,NaN,5.00",
    "6,1,10,1,5.00",
]
PRODUCTS = ['10,1,"Tent, large",,5.00,', "20,1,Lamp", "20,1,Lamp", "30,1"]


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="tillroll-nightly-")
    for feed, lines in zip(nightly.FEEDS, (ORDERS, ITEMS, PRODUCTS)):
        os.makedirs(f"{root}/in/{feed}")
        with open(f"{root}/in/{feed}/part-0", "w", encoding="utf-8",
                  newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    return root


def test_every_line_is_reported_or_refused(spark, folders):
    out = f"{folders}/out"
    sold = nightly.nightly_sales_reports(spark, f"{folders}/in", out, n=1)
    got = sorted((str(r[0]), r[1], str(r[2]), r[3]) for r in sold.collect())
    assert got == [("2023-11-01", 10, "5.00", 1), ("2023-11-01", 20, "5.00", 1),
                   ("2023-11-01", 30, "5.00", 1)]
    assert read_lines(spark, f"{out}/daily_revenue") == ["2023-11-01,15.00"]
    assert read_lines(spark, f"{out}/daily_product_revenue") == [
        "2023-11-01,10,5.00", "2023-11-01,20,5.00", "2023-11-01,30,5.00"]
    assert read_lines(spark, f"{out}/top_products")[0] == "2023-11-01,10,5.00,1"
    assert sorted(read_lines(spark, f"{out}/monthly_product_revenue")) == [
        "Lamp\t5.00", "Tent, large\t12.00"]
    refused = spark.read.parquet(f"{out}/quarantine")
    assert sorted((r.feed, r.value, r.reason) for r in refused.collect()) == [
        ("order_items", "5,1,10,1,NaN,5.00", "bad_money"),
        ("order_items", "6,1,10,1,5.00", "field_count"),
        ("orders", "3x,2023-11-02 00:00:00.0,7,CLOSED", "bad_integer"),
        ("orders", "4,2023-11-31 00:00:00.0,7,CLOSED", "bad_date"),
        ("products", "30,1", "field_count")]


def test_a_missing_folder_leaves_all_reports_untouched(spark, folders):
    os.rename(f"{folders}/in/products", f"{folders}/in/elsewhere")
    with pytest.raises(FileNotFoundError):
        nightly.nightly_sales_reports(spark, f"{folders}/in",
                                      f"{folders}/out", overwrite=True)
    assert not os.path.exists(f"{folders}/out")
