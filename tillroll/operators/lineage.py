"""Computing a DataFrame once when several passes read it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import has_checkpoint_dir, work_path


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the result.

    The rows are written as a Parquet table below the shared checkpoint
    folder (``spark.checkpoint.dir``): the lineage is cut, and a lost executor
    re-reads files instead of recomputing everything before. Without such a
    folder the rows are persisted in executor memory and disk."""
    spark = df.sparkSession
    if not has_checkpoint_dir(spark):
        return df.persist()
    path = work_path(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
