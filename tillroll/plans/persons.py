"""One record for each real person behind the shop's customer accounts."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import REVENUE, strip_white
from tillroll.plans.customers import settled_order_values_any_date
from tillroll.plans.quality import duplicate_customer_clusters
from tillroll.session import work_path
from tillroll.sources.tables import ShopTables

CONTACT = ["customer_fname", "customer_lname", "customer_street",
           "customer_city", "customer_state", "customer_zipcode"]

CUSTOMER_MASTER_TABLE_SQL = """
WITH RECURSIVE k AS (
  SELECT customer_id, 'e' || lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS key
  FROM customers
  UNION ALL
  SELECT customer_id, 'a' || to_json([customer_fname, customer_lname, customer_street, customer_zipcode])
  FROM customers WHERE customer_fname IS NOT NULL AND customer_lname IS NOT NULL
    AND customer_street IS NOT NULL AND customer_zipcode IS NOT NULL
), hub AS (SELECT key, MIN(customer_id) AS hub FROM k WHERE key IS NOT NULL GROUP BY 1),
link AS (
  SELECT DISTINCT k.customer_id AS a, hub.hub AS b FROM k JOIN hub ON hub.key = k.key
  UNION SELECT hub.hub, k.customer_id FROM k JOIN hub ON hub.key = k.key
), reach AS (
  SELECT customer_id AS a, customer_id AS b FROM customers
  UNION SELECT reach.a, link.b FROM reach JOIN link ON link.a = reach.b
), person AS (SELECT a AS customer_id, MIN(b) AS person_id FROM reach GROUP BY 1),
sales AS (
  SELECT p.person_id, COUNT(DISTINCT o.order_id) AS settled_orders, SUM(i.order_item_subtotal) AS revenue
  FROM person p JOIN shop_orders o ON o.order_customer_id = p.customer_id
  JOIN order_items i ON i.order_item_order_id = o.order_id
  WHERE o.order_status IN ('COMPLETE', 'CLOSED') GROUP BY 1
), ranked AS (
  SELECT p.person_id, c.*, COUNT(*) OVER (PARTITION BY p.person_id) AS accounts,
         ROW_NUMBER() OVER (PARTITION BY p.person_id ORDER BY created_at DESC, c.customer_id DESC) AS latest
  FROM customers c JOIN person p ON p.customer_id = c.customer_id
), mail AS (
  SELECT person_id, arg_max(lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')),
                            (created_at, customer_id)) AS email
  FROM ranked WHERE customer_email IS NOT NULL GROUP BY 1
)
SELECT r.person_id, r.accounts, r.customer_fname, r.customer_lname, mail.email, r.customer_street,
       r.customer_city, r.customer_state, r.customer_zipcode,
       COALESCE(s.settled_orders, 0) AS settled_orders,
       CAST(COALESCE(s.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM ranked r LEFT JOIN mail ON mail.person_id = r.person_id
LEFT JOIN sales s ON s.person_id = r.person_id WHERE r.latest = 1
"""


def person_of_account(customers: DataFrame) -> DataFrame:
    """customer_id and person_id, the smallest id among the accounts that
    belong to one person."""
    clusters = duplicate_customer_clusters(customers)
    return (customers.select("customer_id").join(clusters, "customer_id", "left")
            .select("customer_id", F.coalesce("cluster_id", "customer_id")
                    .alias("person_id")))


def master_records(accounts: DataFrame, customers: DataFrame,
                   orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each person: number of accounts, names and address of the
    latest one, the latest known e-mail, and settled orders and revenue of all.

    Sales are summed by order first, so an order stored under two accounts of
    a person counts once, and a busy account is combined before the shuffle."""
    when = [F.col("created_at"), F.col("customer_id")]
    email = F.lower(strip_white("customer_email"))
    people = (customers.join(accounts, "customer_id").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.max(F.struct(*when, *CONTACT)).alias("latest"),
        F.max(F.when(email.isNotNull(), F.struct(*when, email.alias("email"))))
        .alias("mail")))
    sales = (settled_order_values_any_date(orders, items)
             .withColumnRenamed("order_customer_id", "customer_id")
             .join(accounts, "customer_id").groupBy("person_id", "order_id")
             .agg(F.sum("order_revenue").alias("revenue"))
             .groupBy("person_id").agg(
                 F.count(F.lit(1)).alias("settled_orders"),
                 F.sum("revenue").cast(REVENUE).alias("revenue")))
    contact = {name: F.col(f"latest.{name}").alias(name) for name in CONTACT}
    names, address = CONTACT[:2], CONTACT[2:]
    return people.join(sales, "person_id", "left").select(
        "person_id", "accounts", *(contact[c] for c in names),
        F.col("mail.email").alias("email"), *(contact[c] for c in address),
        F.coalesce("settled_orders", F.lit(0)).alias("settled_orders"),
        F.coalesce("revenue", F.lit(0).cast(REVENUE)).alias("revenue"))


def write_customer_master(t: ShopTables, output: str) -> DataFrame:
    """Write the tables ``accounts`` (customer_id, person_id) and ``persons``
    below ``output``, replacing earlier ones, and return the persons."""
    spark = t.spark
    mapping = posixpath.join(output, "accounts")
    person_of_account(t.customers).write.mode("overwrite").parquet(mapping)
    accounts = spark.read.schema("customer_id bigint, person_id bigint"
                                 ).parquet(mapping)
    persons = posixpath.join(output, "persons")
    records = master_records(accounts, t.customers, t.orders, t.items)
    records.write.mode("overwrite").parquet(persons)
    return spark.read.schema(records.schema).parquet(persons)


def customer_master_table_from(spark: SparkSession, base: str) -> DataFrame:
    """Write both tables in a new folder and return the persons."""
    return write_customer_master(ShopTables(spark, base),
                                 work_path(spark, "customer-master"))
