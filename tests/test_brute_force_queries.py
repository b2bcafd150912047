"""Queries without a SQL statement, checked against plain-Python versions
computed on the same tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tillroll.plans import orders as order_plans
from tillroll.plans import quality
from tillroll.sources.tables import ShopTables


def python_clusters(rows):
    """Union-find over e-mail and full-address links."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for r in rows:
        cid = r["customer_id"]
        email = r["customer_email"]
        if email is not None:
            by_key.setdefault(("e", email.strip().lower()), []).append(cid)
        parts = (r["customer_fname"], r["customer_lname"],
                 r["customer_street"], r["customer_zipcode"])
        if all(p is not None for p in parts):
            by_key.setdefault(("a",) + parts, []).append(cid)
    for members in by_key.values():
        for other in members[1:]:
            union(members[0], other)
    groups = {}
    for cid in {r["customer_id"] for r in rows}:
        groups.setdefault(find(cid), []).append(cid)
    return {c: (min(g), len(g)) for g in groups.values() if len(g) >= 2
            for c in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_customer_clusters(spark, data_root, folder):
    customers = ShopTables(spark, f"{data_root}/{folder}").customers
    want = python_clusters(customers.collect())
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in
           quality.duplicate_customer_clusters(customers).collect()}
    assert want and got == want


def test_duplicate_clusters_follow_chains(spark):
    # Made-up customers: 1-2 share an e-mail (case and spaces differ), 2-3
    # share a full address, 4 has no links.
    import datetime as dt
    from tillroll.sources.tables import SCHEMAS
    t = dt.datetime(2022, 1, 1)
    rows = [
        (1, "Ann", "Lee", " Ann@Example.org", "1 Main St", "X", "CA", "90001", t),
        (2, "Ann", "Lee", "ann@example.org", "9 Oak Rd", "X", "CA", "90002", t),
        (3, "Ann", "Lee", None, "9 Oak Rd", "X", "CA", "90002", t),
        (4, "Bo", "Kim", None, "9 Oak Rd", "X", "CA", None, t),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["customers"])
    got = sorted(map(tuple, quality.duplicate_customer_clusters(df).collect()))
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_apply_caller_function_matches_python(spark, data_root):
    items = ShopTables(spark, f"{data_root}/sf0.001").items
    got = order_plans.apply_caller_function_from(spark, f"{data_root}/sf0.001")
    rows = got.collect()
    assert len(rows) == items.count()
    for r in rows:
        q, p, s = (r["order_item_quantity"], r["order_item_product_price"],
                   r["order_item_subtotal"])
        assert r["list_value"] == (None if q is None or p is None
                                   else Decimal(q) * p)
        assert r["double_subtotal"] == (None if s is None else s * 2)
    one = order_plans.with_caller_function(items, "neg", lambda c: -c,
                                           "order_item_quantity")
    assert {r["neg"] for r in one.where("order_item_quantity = 2").collect()} \
        == {-2}


def python_frequent_sets(baskets, min_count):
    """All sets in at least ``min_count`` baskets, by counting every subset
    of each basket's frequent items (exact: a set is frequent only if all
    its items are)."""
    from collections import Counter
    from itertools import combinations
    singles = Counter(p for b in baskets for p in b)
    keep = {p for p, c in singles.items() if c >= min_count}
    counts = Counter()
    for b in baskets:
        items = sorted(p for p in b if p in keep)
        for k in range(1, len(items) + 1):
            counts.update(combinations(items, k))
    return {s: c for s, c in counts.items() if c >= min_count}


@pytest.mark.parametrize("folder,support", [("sf0.01", 0.01),
                                            ("sf0.01", 0.002),
                                            ("odd", 0.005)])
def test_frequent_itemsets(spark, data_root, folder, support):
    import math

    from tillroll.plans import baskets as basket_plans
    items = ShopTables(spark, f"{data_root}/{folder}").items
    rows = items.select("order_item_order_id",
                        "order_item_product_id").collect()
    by_order = {}
    for o, p in rows:
        by_order.setdefault(o, set()).add(p)
    min_count = max(1, math.ceil(support * len(by_order)))
    want = python_frequent_sets(list(by_order.values()), min_count)
    got = {tuple(r["items"]): r["freq"] for r in
           basket_plans.frequent_itemsets(items, support).collect()}
    assert got == want
    assert any(len(k) >= 2 for k in got)


def test_product_pairs_count_baskets_not_lines(spark):
    """Made-up lines: repeated ones, some without an order or a product, and
    product 9, which is on enough lines but in too few baskets."""
    from tillroll.plans.baskets import product_pairs_bought_together
    from tests.fixtures import frame
    held = [(1, 5), (1, 7), (1, 7), (1, 9), (1, 9), (1, None), (2, 7), (2, 5),
            (2, 3), (3, 3), (3, 5), (None, 3), (None, 5), (None, 7), (4, 5),
            (4, 8), (5, None), (6, 7)]
    items = frame(spark, "order_items", [
        (i, order, product, 1, None, None)
        for i, (order, product) in enumerate(held)])
    pairs = product_pairs_bought_together(items, 2)
    assert pairs.dtypes == [("product_a", "bigint"), ("product_b", "bigint"),
                            ("orders", "bigint")]
    assert sorted(map(tuple, pairs.collect())) == [(3, 5, 3), (3, 7, 2),
                                                   (5, 7, 3)]
    assert product_pairs_bought_together(items.limit(0), 2).count() == 0
