"""The custom operators against brute-force versions on small inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators.graph import connected_components, star_edges
from tillroll.operators.ranking import top_n_with_ties
from tillroll.operators.sequences import consecutive_pairs
from tillroll.plans.quality import order_id_gaps


def brute_pairs(rows):
    seqs = {}
    for key, t in rows:
        seqs.setdefault(key, set()).add(t)
    out = []
    for key, ts in seqs.items():
        s = sorted(ts)
        out += [(key, a, b) for a, b in zip(s, s[1:])]
    return sorted(out)


@pytest.mark.parametrize("bucket_width", [1, 3, 10, 1000])
def test_consecutive_pairs_matches_brute_force(spark, bucket_width):
    rnd = random.Random(bucket_width)
    # One hot key with most of the rows, as a skewed sequence would have.
    rows = [(0, rnd.randint(0, 200)) for _ in range(300)]
    rows += [(k, rnd.randint(0, 50)) for k in range(1, 20) for _ in range(5)]
    df = spark.createDataFrame(rows, "k long, t long").distinct()
    pairs = consecutive_pairs(df, "k", ["t"], ["t"],
                              F.floor(F.col("t") / bucket_width))
    got = sorted(tuple(r) for r in pairs.select("k", "prev_t", "next_t")
                 .collect())
    assert got == brute_pairs(rows)


def test_consecutive_pairs_whole_table(spark):
    ids = [1, 2, 3, 7, 8, 20, 1000, 1001]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    pairs = consecutive_pairs(df, None, ["id"], ["id"],
                              F.floor(F.col("id") / 4))
    got = sorted(tuple(r) for r in pairs.collect())
    assert got == list(zip(ids, ids[1:]))


def union_find(n_nodes, edges):
    parent = list(range(n_nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for a, b in edges:
        for x in (a, b):
            comps.setdefault(find(x), set()).add(x)
    return {x: min(c) for c in comps.values() for x in c}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_matches_union_find(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)]
    # A long chain needs several propagation steps.
    edges += [(100 + i, 101 + i) for i in range(12)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"]
           for r in connected_components(df).collect()}
    assert got == union_find(200, edges)


def test_star_edges_link_to_group_minimum(spark):
    df = spark.createDataFrame(
        [(5, "a"), (3, "a"), (9, "a"), (4, None), (8, None), (7, "b")],
        "id long, g string")
    got = sorted(tuple(r) for r in star_edges(df, "id", "g").collect())
    assert got == [(5, 3), (9, 3)]


def brute_top(values, n):
    valued = [v for v in values if v[1] is not None]
    out = []
    for k, v in valued:
        rank = 1 + sum(1 for _, w in valued if w > v)
        if rank <= n:
            out.append((k, v, rank))
    return sorted(out)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 10, 50])
def test_top_n_with_ties_matches_brute_force(spark, n):
    values = [(1, 10), (2, 10), (3, 9), (4, 8), (5, 8), (6, 8), (7, None),
              (8, 1), (9, 10)]
    df = spark.createDataFrame(values, "k long, v long")
    got = sorted(tuple(r) for r in
                 top_n_with_ties(df, "v", n).select("k", "v", "rnk").collect())
    assert got == brute_top(values, n)


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(1000).select(F.col("id").alias("src"),
                                     (F.col("id") + 1).alias("dst"))
    got = connected_components(edges)
    assert got.count() == 1001
    assert got.where("component != 0").count() == 0


def test_gaps_between_dense_and_sparse_ids(spark):
    ids = sorted({*range(-5, 900), *(10_000_000 * i for i in range(1, 700)),
                  2 ** 60})
    orders = spark.createDataFrame([(i,) for i in ids + ids[:9]],
                                   "order_id long").repartition(7)
    got = sorted(map(tuple, order_id_gaps(orders).collect()))
    assert got == [(a + 1, b - 1, b - a - 1) for a, b in zip(ids, ids[1:])
                   if b > a + 1]
