"""Every query with a SQL statement of its result is compared with DuckDB.

The statements live beside the queries as ``<QUERY>_SQL`` constants; the
query's ``<query>_from(spark, base)`` function runs it on the same tables.
Both the regular tables and the deliberately messy copy (nulls, repeated
rows and keys) are checked.
"""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tillroll.plans import (baskets, catalog, customers, extracts, facts,
                            growth, orders, persons, quality, refresh, revenue,
                            status)

MODULES = [revenue, customers, catalog, orders, quality, status, extracts,
           baskets, facts, growth, persons, refresh]

# Queries whose rows come in a defined order.
ORDERED = {"daily_revenue", "daily_product_revenue", "top_n_daily_products",
           "top_n_daily_products_ranked", "revenue_per_order", "order_detail",
           "preview_first_orders"}


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.endswith("SPARK_SQL"):
                query = name[:-4].lower()
                fn = getattr(mod, f"{query}_from", None)
                if fn is not None and not query.startswith("_"):
                    out.append(pytest.param(query, fn, getattr(mod, name),
                                            id=query))
    return out


PAIRS = _pairs()


STRICT = "monthly_product_revenue_strict"


def test_every_query_module_is_covered():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,fn,sql", PAIRS)
def test_query_matches_sql(spark, data_root, folder, query, fn, sql):
    base = f"{data_root}/{folder}"
    df = fn(spark, base)
    if query == STRICT:
        _check_strict(df, base, sql)
    elif query == "daily_product_revenue":
        # Equal revenues within a day may come in either order.
        assert_same(df, base, sql)
        got = [(r[0], r[2]) for r in df.collect()]
        # Revenue descending with NULL revenue last within the day.
        assert got == sorted(got, key=lambda r: (r[0], r[1] is None,
                                                 -(r[1] or 0)))
    else:
        assert_same(df, base, sql, ordered=query in ORDERED)


def _check_strict(df, base, sql):
    """The strict lookup fails, naming a bad id, exactly when SQL finds sold
    ids without exactly one listing; otherwise its rows match."""
    from pyspark.errors import PySparkException

    from tests.oracle import duckdb_rows
    bad = [r[0] for r in duckdb_rows(base, revenue.UNRESOLVED_MONTH_PRODUCTS_SQL)]
    if not bad:
        assert_same(df, base, sql)
        return
    with pytest.raises(PySparkException) as err:
        df.collect()
    assert any(f"product id {b} " in str(err.value) for b in bad)
