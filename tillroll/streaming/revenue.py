"""Settled daily revenue kept up to date while order lines stream in.

Order lines arrive as files; the orders table is static. Each micro-batch reads
only the orders in its own range of ids, joins them with its lines and adds the
revenue to the day totals of the batch before. The result is published as a new
snapshot; readers take the newest one. A batch repeated after a failure starts
from the same earlier snapshot and replaces its own, so no line counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import exact_sum
from tillroll.plans.revenue import daily_revenue_unsorted
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming.sinks import read_latest_batch, write_batch

DAILY_TOTALS_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
])


def add_lines(totals: DataFrame, items: DataFrame,
              orders: DataFrame) -> DataFrame:
    """Day totals with the settled revenue of more order lines. Line rows count
    as stored; lines of unknown or unsettled orders drop."""
    first, last = items.agg(F.min("order_item_order_id"),
                            F.max("order_item_order_id")).first()
    near = orders.where(F.col("order_id").between(F.lit(first), F.lit(last)))
    return (totals.unionByName(daily_revenue_unsorted(near, items))
            .groupBy("order_date").agg(exact_sum("revenue").alias("revenue")))


def start_daily_revenue(spark: SparkSession, items_dir: str,
                        orders: DataFrame, output: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the job over Parquet files of order lines landing in
    ``items_dir``. Every batch publishes the complete day totals to
    ``output``; progress is kept in ``checkpoint``."""
    reader = spark.readStream.schema(SCHEMAS["order_items"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def publish(items: DataFrame, batch_id: int) -> None:
        earlier = read_latest_batch(items.sparkSession, output,
                                    DAILY_TOTALS_SCHEMA, before=batch_id)
        write_batch(add_lines(earlier, items, orders), output, batch_id)

    writer = (reader.parquet(items_dir).writeStream.foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 minute"))
    return writer.start()


def read_daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """The latest published day totals."""
    return read_latest_batch(spark, output, DAILY_TOTALS_SCHEMA)
