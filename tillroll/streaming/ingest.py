"""Continuous loading of the text extracts.

New extract lines arrive as files of ``raw_lines`` rows. Every micro-batch
is classified with the same rules as the batch parsers: valid lines become
typed rows in one table per feed, invalid non-blank lines go to a quarantine
table with their reason, and a small metrics table records how many lines of
each kind the batch held. Each output of a batch is written to that batch's
own folder with overwrite, so a replayed batch lands exactly once.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.lines import clean_line, is_blank
from tillroll.plans import extracts
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming.sinks import read_all_batches, write_batch

METRICS_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("valid_lines", T.LongType()),
    T.StructField("quarantined_lines", T.LongType()),
    T.StructField("blank_lines", T.LongType()),
])

# The typed columns of each feed's table, from the fields of a line.
FEED_TABLES = {
    "orders": extracts.order_fields,
    "order_items": extracts.item_fields,
    "products": extracts.product_fields,
}


def line_metrics(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Valid, quarantined and blank line counts per feed of a batch."""
    blanks = (lines.where(is_blank(clean_line("value")))
              .select("feed", F.lit("blank").alias("reason")))
    kinds = classified.select("feed", "reason").unionByName(blanks)
    return kinds.groupBy("feed").agg(
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "blank"))
        .alias("quarantined_lines"),
        F.count_if(F.col("reason") == "blank").alias("blank_lines"))


def load_batch(lines: DataFrame, batch_id: int, tables_dir: str) -> None:
    """Write one batch of lines to the feed tables, the quarantine table and
    the metrics table, each into the batch's own folder. Lines are split and
    checked once for all of them."""
    classified = extracts.split_and_classify(lines).persist()
    outputs = {feed: classified.where((F.col("feed") == feed)
                                      & F.col("reason").isNull())
               .select("line_id", *fields())
               for feed, fields in FEED_TABLES.items()}
    outputs["quarantine"] = classified.where(
        F.col("reason").isNotNull()).select(*extracts.REFUSED)
    outputs["_metrics"] = line_metrics(lines, classified)
    try:
        for table, rows in outputs.items():
            write_batch(rows, posixpath.join(tables_dir, table), batch_id)
    finally:
        classified.unpersist()


def start_line_ingest(spark: SparkSession, source_dir: str, tables_dir: str,
                      checkpoint: str, files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start loading ``raw_lines`` files landing in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS["raw_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(lambda df, bid: load_batch(df, bid, tables_dir))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 minute"))
    return writer.start()


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts per feed over every batch loaded so far."""
    metrics = read_all_batches(spark, posixpath.join(tables_dir, "_metrics"),
                               METRICS_SCHEMA)
    return metrics.groupBy("feed").agg(
        *[F.sum(c).cast("bigint").alias(c)
          for c in ("valid_lines", "quarantined_lines", "blank_lines")])
