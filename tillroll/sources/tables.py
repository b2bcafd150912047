"""Declared schemas and readers for the shop's Parquet tables.

Tables are read with their declared schema, so a file written with another
type fails loudly instead of silently changing results. Money is
DECIMAL(18,2), ids are BIGINT and times are wall-clock TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "departments": T.StructType([
        T.StructField("department_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
    ]),
    "categories": T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("category_department_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_category_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("product_price", MONEY),
        T.StructField("product_image", T.StringType()),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_fname", T.StringType()),
        T.StructField("customer_lname", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_street", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_zipcode", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("order_customer_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
    ]),
    "order_items": T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_item_order_id", T.LongType()),
        T.StructField("order_item_product_id", T.LongType()),
        T.StructField("order_item_quantity", T.IntegerType()),
        T.StructField("order_item_subtotal", MONEY),
        T.StructField("order_item_product_price", MONEY),
    ]),
    "order_status_log": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source_system", T.StringType()),
    ]),
    "raw_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]),
}

SHOP_TABLES = tuple(SCHEMAS)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one shop table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class ShopTables:
    """Lazy accessors for the shop tables stored below one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def path(self, name: str) -> str:
        return table_path(self.base, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def items(self) -> DataFrame:
        return self["order_items"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def categories(self) -> DataFrame:
        return self["categories"]

    @property
    def departments(self) -> DataFrame:
        return self["departments"]

    @property
    def status_log(self) -> DataFrame:
        return self["order_status_log"]

    @property
    def raw_lines(self) -> DataFrame:
        return self["raw_lines"]
