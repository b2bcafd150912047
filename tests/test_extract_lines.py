"""Parsing and validation of extract lines, one awkward case per line.

All lines here are made up for the test; several are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans import extracts
from tillroll.sources.tables import SCHEMAS

BOM = "﻿"

ORDER_LINES = [
    (1, BOM + "1,2023-01-02 03:04:05.0,7,COMPLETE", None),
    (2, "2,2023-01-02 03:04:05,,CLOSED", None),
    (3, "3,2023-01-02 03:04:05.123456,8,complete \r", None),
    (4, "#4,2023-01-02 03:04:05.0,7,COMPLETE", "bad_integer"),
    (5, "5x,2023-01-02 03:04:05.0,7,COMPLETE", "bad_integer"),
    (6, "6,2023-02-31 00:00:00.0,7,COMPLETE", "bad_date"),
    (7, "7,02/01/2023,7,COMPLETE", "bad_date"),
    (8, "8,2023-01-02 03:04:05.0,7", "field_count"),
    (9, "9,2023-01-02 03:04:05.0,7,COMPLETE,extra", "field_count"),
    (10, "   \t\r", "blank"),
    (11, "", "blank"),
    (12, "99999999999999999999,2023-01-02 03:04:05.0,7,X", "bad_integer"),
    (13, "13,2023-01-02 03:04:05.0,7x,COMPLETE", "bad_integer"),
    (14, "-14,2023-01-02 24:00:00,7,COMPLETE", "bad_date"),
    (15, "15,2023-01-02 03:04:05.0,7,PENDING" + " " * 3000, None),
]

ITEM_LINES = [
    (21, BOM + "1,1,17,2,147.90,73.95", None),
    (22, "2,1,17,-1,-73.95,73.95", None),
    (23, "3,1,17,1,73.9,73.95", None),
    (24, "4,1,17,1,NaN,73.95", "bad_money"),
    (25, "5,1,17,1,73.951,73.95", "bad_money"),
    (26, "6,1,17,3000000000,1.00,1.00", "bad_integer"),
    (27, "7,1,17,1,73.95", "field_count"),
    (28, "8,1,#17,1,73.95,73.95", "bad_integer"),
    (29, "9,1,17,1,5.,5.00", "bad_money"),
    (30, "10,1,17,1,1.00,1.00\r", None),
]

PRODUCT_LINES = [
    (41, BOM + '17,3,Tent,,99.00,', None),
    (42, '18,3,"Stove, large",,80.00,http://img', None),
    (43, '19,3,"The ""Best"" Lamp",,1.00,', None),
    (44, '20,3,Peg', None),
    (45, '21,3', "field_count"),
    (46, '#22,3,Peg', "bad_integer"),
    (47, '23,3,,', None),
    (48, '24,3," padded ",x,y,z,w', None),
]


def lines_frame(spark, feed, rows):
    data = [(lid, feed, f"{feed}/extract-00000", i + 1, value)
            for i, (lid, value, _) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["raw_lines"])


@pytest.fixture(scope="module")
def raw(spark):
    return (lines_frame(spark, "orders", ORDER_LINES)
            .unionByName(lines_frame(spark, "order_items", ITEM_LINES))
            .unionByName(lines_frame(spark, "products", PRODUCT_LINES)))


def expected_reasons():
    return {lid: reason for lid, _, reason in
            ORDER_LINES + ITEM_LINES + PRODUCT_LINES
            if reason not in (None, "blank")}


def test_quarantine_reasons(raw):
    got = {r["line_id"]: r["reason"]
           for r in extracts.quarantine_bad_lines(raw).collect()}
    assert got == expected_reasons()


def test_parse_order_lines(raw):
    got = {r["line_id"]: tuple(r)[1:]
           for r in extracts.parse_order_lines(raw).collect()}
    assert sorted(got) == [1, 2, 3, 15]
    assert got[1] == (1, dt.datetime(2023, 1, 2, 3, 4, 5), 7, "COMPLETE")
    assert got[2][2] is None
    assert got[3] == (3, dt.datetime(2023, 1, 2, 3, 4, 5, 123456), 8,
                      "complete")
    assert got[15][3] == "PENDING"


def test_parse_item_lines(raw):
    got = {r["line_id"]: tuple(r)[1:]
           for r in extracts.parse_order_item_lines(raw).collect()}
    assert sorted(got) == [21, 22, 23, 30]
    assert got[22] == (2, 1, 17, -1, Decimal("-73.95"), Decimal("73.95"))
    assert got[23][4] == Decimal("73.90")


def test_parse_product_lines_respects_quotes(raw):
    got = {r["line_id"]: (r["product_id"], r["product_name"])
           for r in extracts.parse_product_lines(raw).collect()}
    assert got == {41: (17, "Tent"), 42: (18, "Stove, large"),
                   43: (19, 'The "Best" Lamp'), 44: (20, "Peg"),
                   47: (23, ""), 48: (24, " padded ")}


def test_feed_line_counts_and_first_lines(raw):
    counts = {r["feed"]: (r["lines"], r["blank_lines"])
              for r in extracts.feed_line_counts(raw).collect()}
    assert counts == {"orders": (15, 2), "order_items": (10, 0),
                      "products": (8, 0)}
    first = {r["feed"]: r["value"]
             for r in extracts.first_line_per_file(raw).collect()}
    assert first["orders"].startswith(BOM)


def test_infer_feed_schema(raw):
    got = {(r["feed"], r["position"]): (r["inferred_type"], r["filled_values"])
           for r in extracts.infer_feed_schema(raw).collect()}
    assert got[("order_items", 3)][0] == "bigint"
    assert got[("order_items", 4)][0] == "double"
    assert got[("orders", 0)][0] == "string"
    assert got[("orders", 4)] == ("string", 1)
    assert got[("products", 1)] == ("int", 8)
    assert got[("products", 4)][0] == "string"
    assert got[("products", 0)][0] == "string"


def test_daily_revenue_from_text(spark):
    # A settled order with two valid lines, one quarantined line and one
    # line of an unsettled order (all made up for the test).
    rows_orders = [(1, "1,2023-01-02 03:04:05.0,7,COMPLETE", None),
                   (2, "2,2023-01-02 10:00:00.0,7,PENDING", None)]
    rows_items = [(3, "1,1,17,1,10.00,10.00", None),
                  (4, "2,1,18,1,2.50,2.50", None),
                  (5, "3,1,19,1,NaN,1.00", "bad_money"),
                  (6, "4,2,19,1,5.00,5.00", None)]
    raw = (lines_frame(spark, "orders", rows_orders)
           .unionByName(lines_frame(spark, "order_items", rows_items)))
    got = [tuple(r) for r in extracts.daily_revenue_from_text(raw).collect()]
    assert got == [(dt.date(2023, 1, 2), Decimal("12.50"))]


def _lines(spark, feed, *values):
    rows = [(i, feed, "f", i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["raw_lines"])


def test_quoted_names_of_any_length_and_text_after_the_quote(spark):
    long = "a,b" * 40_000
    got = {r.product_id: r.product_name for r in extracts.parse_product_lines(
        _lines(spark, "products", f'1,3,"{long}",,1.00,', '2,3,"a,b" x,,1.00,',
               '3,3,"say ""hi""",,1.00,', '4,3,"",,1.00,')).collect()}
    assert got == {1: long, 2: "a,b x", 3: 'say "hi"', 4: ""}


def test_a_line_break_inside_a_field_is_no_part_of_a_number(spark):
    got = extracts.parse_order_lines(_lines(
        spark, "orders", "123\r,2023-01-02 03:04:05,7,CLOSED",
        "123\n,2023-01-02 03:04:05,7,CLOSED"))
    assert got.count() == 0


def test_long_fractions_quantities_and_amounts_do_not_lose_revenue(spark):
    orders = _lines(spark, "orders", "1,2023-01-02 03:04:05.1234567,7,CLOSED")
    items = _lines(spark, "order_items", "1,1,17,3000000000,10.00,1.00",
                   "2,1,17,1,12345678901234567.00,1.00")
    lines = orders.unionByName(items)
    assert [r.revenue for r in extracts.daily_revenue_from_text(lines)
            .collect()] == [Decimal("12345678901234577.00")]
    # Only a quantity must fit its column; every other line has a typed row.
    bad = extracts.quarantine_bad_lines(lines).collect()
    assert [r.reason for r in bad] == ["bad_integer"]
    assert extracts.typed_order_lines(lines).count() == 1
    assert extracts.parse_order_lines(lines).count() == 0
    typed = extracts.parse_order_item_lines(lines).collect()
    assert [r.order_item_subtotal for r in typed] == [None]


def test_a_number_ends_where_its_field_ends(spark):
    """A carriage return inside the line belongs to the value before it."""
    lines = _lines(spark, "orders", "4.5\r,x", "4.5,x")
    got = {r.position: r.inferred_type
           for r in extracts.infer_feed_schema(lines).collect()}
    assert got == {0: "string", 1: "string"}


def test_an_extracted_order_is_checked_against_all_its_rows(spark):
    lines = _lines(spark, "orders", "1,2023-01-02 03:04:05.9,,A",
                   "1,2023-01-02 03:04:05.0,7,B", "2,2023-01-02 03:04:05.0,7,A",
                   "1,2023-01-02 03:04:06.0,8,a")
    rows = [(1, dt.datetime(2023, 1, 2, 3, 4, 5), None, "B"),
            (1, None, 7, "A")] + [(1, None, 7, "A")] * 50
    stored = spark.createDataFrame(rows, SCHEMAS["shop_orders"])
    got = extracts.order_extract_reconciliation(lines, stored).collect()
    assert sorted(tuple(r)[1:] for r in got) == [
        (1, True, False, False, False), (2, False, False, False, False)]
