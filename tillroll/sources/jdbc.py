"""Parallel reads of a table from the shop's relational database.

The read is split into ranges of a numeric key: each of ``partitions``
tasks asks the database for one range, so the load spreads over executors
and database connections instead of one connection streaming everything.
Connection details come from the caller; nothing is hard-coded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and largest ``key`` in ``table``, asked of the database with
    one small aggregate query (None when the table is empty)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b"
    row = (spark.read.format("jdbc").options(url=url, dbtable=query,
                                            **properties)
           .load().first())
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table_in_ranges(spark: SparkSession, url: str, table: str,
                         key: str, partitions: int,
                         properties: dict[str, str],
                         bounds: tuple[int, int] | None = None,
                         fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` with ``partitions`` parallel range queries on ``key``.

    Without ``bounds`` the key's range is asked of the database first. Rows
    outside the bounds are still read (by the first and last range), so the
    result is the whole table either way."""
    if bounds is None:
        bounds = key_bounds(spark, url, table, key, properties)
    reader = spark.read.format("jdbc").options(
        url=url, dbtable=table, fetchsize=str(fetch_size), **properties)
    if bounds is None:
        return reader.load()
    lo, hi = bounds
    return (reader.option("partitionColumn", key)
            .option("lowerBound", str(lo)).option("upperBound", str(hi + 1))
            .option("numPartitions", str(max(1, partitions))).load())


def orders_database_extract(spark: SparkSession, url: str,
                            properties: dict[str, str],
                            table: str = "orders", partitions: int = 16
                            ) -> DataFrame:
    """The orders table from the shop's database, read in parallel ranges of
    order id, with the library's column types."""
    df = read_table_in_ranges(spark, url, table, "order_id", partitions,
                              properties)
    return df.selectExpr("CAST(order_id AS BIGINT) AS order_id",
                         "CAST(order_date AS TIMESTAMP_NTZ) AS order_date",
                         "CAST(order_customer_id AS BIGINT) AS order_customer_id",
                         "CAST(order_status AS STRING) AS order_status")
