"""Batch jobs: outputs read back, refusals and reruns."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import ORDERS, write_shop
from tillroll.plans import orders as order_plans
from tillroll.plans import quality, revenue, status
from tillroll.sources.tables import SCHEMAS


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="tillroll-job-")


@pytest.fixture()
def base(spark, run_dir):
    return write_shop(spark, f"{run_dir}/shop dir")


def read_lines(spark, path):
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    out = []
    for f in files:
        with open(os.path.join(path, f), encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_dedup_is_idempotent(spark, run_dir):
    items = spark.createDataFrame(
        [(1, 1, 1, 1, Decimal("1.00"), Decimal("1.00"))] * 3
        + [(2, 9, 5, -1, None, Decimal("2.00"))], SCHEMAS["order_items"])
    first = f"{run_dir}/dedup1"
    quality.write_dedup_order_items(items, first)
    once = spark.read.parquet(first)
    quality.write_dedup_order_items(once, f"{run_dir}/dedup2")
    twice = spark.read.parquet(f"{run_dir}/dedup2")
    assert once.count() == 2
    assert sorted(map(tuple, once.collect())) == sorted(
        map(tuple, twice.collect()))


def test_month_export_round_trip_and_partial_rewrite(spark, run_dir):
    from tests.fixtures import frame, ts
    out = f"{run_dir}/export"
    rows = ORDERS + [(9, None, 1, "X")]
    orders = frame(spark, "shop_orders", rows)
    counts = {r["order_month"]: r["rows"] for r in
              order_plans.orders_by_month_export(spark, orders, out).collect()}
    assert counts == {"2014-01": 6, "2014-02": 1, None: 1}
    back = order_plans.read_orders_by_month(spark, out).drop("order_month")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, orders.collect()), key=repr)
    # Rewriting February alone leaves January in place.
    feb = frame(spark, "shop_orders", [(10, ts("2014-02-03 00:00:00"), 1, "Y")])
    order_plans.export_orders_by_month(feb, out)
    counts = {r["order_month"]: r["rows"] for r in
              order_plans.partition_row_counts(
                  order_plans.read_orders_by_month(spark, out)).collect()}
    assert counts == {"2014-01": 6, "2014-02": 1, None: 1}
    feb_ids = order_plans.read_orders_by_month(spark, out).where(
        F.col("order_month") == "2014-02").select("order_id").collect()
    assert [r[0] for r in feb_ids] == [10]


def test_versioned_merge_is_repeatable(spark, run_dir):
    from tests.fixtures import frame, ts
    table = f"{run_dir}/orders_table"
    orders = frame(spark, "shop_orders", ORDERS)
    log = spark.createDataFrame([
        (1, 3, "COMPLETE", ts("2014-01-02 00:00:00"), ts("2014-01-02 00:00:00"), "web"),
        (2, 3, "CLOSED", ts("2014-01-03 00:00:00"), ts("2014-01-03 00:00:00"), "web"),
        (2, 3, "CLOSED", ts("2014-01-03 00:00:00"), ts("2014-01-03 00:00:00"), "web"),
        (3, 42, "CLOSED", ts("2014-01-03 00:00:00"), ts("2014-01-03 00:00:00"), "web"),
    ], SCHEMAS["order_status_log"])
    v1 = status.merge_status_changes_into(spark, table, log, orders)
    first = sorted(map(tuple, spark.read.parquet(v1).collect()))
    assert dict((r[0], r[3]) for r in first)[3] == "CLOSED"
    assert len(first) == len(ORDERS)
    # A run that stopped midway leaves an uncommitted version behind.
    os.makedirs(f"{table}/version=000002")
    assert status.current_version_path(spark, table) == v1
    v3 = status.merge_status_changes_into(spark, table, log)
    assert v3.endswith("version=000003")
    again = sorted(map(tuple, status.read_versioned_orders(spark, table)
                       .collect()))
    assert again == first


def test_daily_revenue_from_text_job(spark, data_root, run_dir):
    lines = f"{data_root}/sf0.001/raw_lines.parquet"
    out, quarantine = f"{run_dir}/text_daily", f"{run_dir}/quarantine"
    from tillroll.plans import extracts
    extracts.run_daily_revenue_from_text(spark, lines, out, quarantine)
    written = read_lines(spark, out)
    assert written == sorted(written)
    assert len(written) == extracts.daily_revenue_from_text_from(
        spark, f"{data_root}/sf0.001").count()
    bad = spark.read.parquet(quarantine)
    assert set(bad.columns) >= {"feed", "file_name", "line_no", "value",
                                "reason"}
    assert bad.count() == extracts.quarantine_bad_lines_from(
        spark, f"{data_root}/sf0.001").count()
    with pytest.raises(FileExistsError):
        extracts.run_daily_revenue_from_text(spark, lines, out,
                                             f"{run_dir}/quarantine_again")


REPORTS = ["daily_revenue", "daily_product_revenue", "top_n_daily_products",
           "top_n_daily_products_ranked", "monthly_product_revenue"]
