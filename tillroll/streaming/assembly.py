"""Orders put together while headers and lines stream in on their own.

Header and lines of an order may be days apart, in either order. The stream
keeps a small total for each order id and the ids of the lines it has counted, so
nothing waits in a join buffer and a line delivered again changes nothing. Every
batch publishes the orders that it touched; the newest word on an order counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import exact_sum
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming.sinks import read_all_batches, write_batch

ORDER = ["has_header", "order_date", "customer_id", "lines", "total"]
ORDER_SCHEMA = ("order_id bigint, has_header boolean, order_date timestamp_ntz,"
                " customer_id bigint, lines bigint, total decimal(28,2), "
                "batch bigint")


def assemble_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row for each order id in either stream: whether its header is
    there, its earliest date and smallest customer id, and the number and total
    of its distinct lines."""
    heads = headers.select(
        "order_id", F.lit(True).alias("has_header"), "order_date",
        F.col("order_customer_id").alias("customer_id"))
    amounts = lines.dropDuplicates(["order_item_id"]).select(
        F.col("order_item_order_id").alias("order_id"),
        F.lit(1).alias("line"), F.col("order_item_subtotal").alias("amount"))
    return (heads.unionByName(amounts, allowMissingColumns=True)
            .groupBy("order_id").agg(
                F.coalesce(F.max("has_header"), F.lit(False))
                .alias("has_header"),
                F.min("order_date").alias("order_date"),
                F.min("customer_id").alias("customer_id"),
                F.count("line").alias("lines"),
                F.coalesce(exact_sum("amount"), F.lit(0).cast("decimal(28,2)"))
                .alias("total")))


def start_order_assembly(spark: SparkSession, headers_dir: str, lines_dir: str,
                         output: str, checkpoint: str,
                         files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Publish new and changed orders to ``output`` after every batch. A batch
    repeated after a failure replaces its own files."""
    def read(table: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch", F.lit(batch_id).cast("bigint")),
                    output, batch_id)

    orders = assemble_orders(read("shop_orders", headers_dir),
                             read("order_items", lines_dir))
    writer = (orders.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="1 minute")).start()


def read_assembled_orders(spark: SparkSession, output: str) -> DataFrame:
    """Every order as last published; without a header or with 0 lines it is
    still incomplete."""
    newest = (read_all_batches(spark, output, ORDER_SCHEMA).groupBy("order_id")
              .agg(F.max_by(F.struct(*ORDER), "batch").alias("newest")))
    return newest.select("order_id", *(f"newest.{c}" for c in ORDER))
