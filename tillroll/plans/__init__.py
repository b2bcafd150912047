"""The shop's queries, one module per subject.

Each query has a function over DataFrames (named after the query) and a
``<query>_from(spark, base)`` companion that reads the shop tables below the
folder ``base`` and runs it with its default parameters. Where a query's
result can be stated in SQL, an ``..._SQL`` constant beside it gives that
statement (DuckDB dialect, over views named after the tables); the tests
compare the two.
"""
