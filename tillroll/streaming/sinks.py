"""Idempotent per-batch outputs for ``foreachBatch`` sinks.

A micro-batch that is replayed after a failure keeps its batch id, so
writing each batch into its own ``batch_id=N`` folder with overwrite makes
the replay rewrite exactly the same files: the sink is exactly-once without
a transactional table format.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files


def batch_folder(base: str, batch_id: int) -> str:
    return posixpath.join(base, f"batch_id={batch_id:09d}")


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing any files a
    failed earlier attempt of the same batch left there."""
    df.write.mode("overwrite").parquet(batch_folder(base, batch_id))


def committed_batches(spark: SparkSession, base: str) -> list[str]:
    """Folders of the batches whose write committed, in batch order."""
    names = sorted(n for n in files.list_subfolders(spark, base)
                   if n.startswith("batch_id="))
    out = []
    for n in names:
        path = posixpath.join(base, n)
        if files.has_success_marker(spark, path):
            out.append(path)
    return out


def read_all_batches(spark: SparkSession, base: str, schema) -> DataFrame:
    """Union of every committed batch (empty with ``schema`` if none)."""
    paths = committed_batches(spark, base)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_latest_batch(spark: SparkSession, base: str, schema,
                      before: int | None = None) -> DataFrame:
    """The newest committed batch, or the newest one below batch ``before``: the
    current snapshot of a table that is republished whole after every batch."""
    names = sorted((n for n in files.list_subfolders(spark, base)
                    if n.startswith("batch_id=")), reverse=True)
    for name in names:
        path = posixpath.join(base, name)
        if ((before is None or int(name.split("=")[1]) < before)
                and files.has_success_marker(spark, path)):
            return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
