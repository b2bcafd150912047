"""File-system checks and writers used by the batch jobs.

Jobs resolve every input before touching output, refuse to replace an
existing output unless asked, and never write into a folder that overlaps one
of their inputs. Paths go through Hadoop's FileSystem, the same layer Spark
reads and writes with, so they work on HDFS, object stores and local disks.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority included)."""
    fs, hpath = _hadoop_path(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Raise FileNotFoundError naming the first input that does not exist."""
    for p in paths:
        if not path_exists(spark, p):
            raise FileNotFoundError(f"input does not exist: {p}")


def refuse_overlap(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise ValueError if ``output`` equals, contains or lies inside an input."""
    out = qualified(spark, output) + "/"
    for p in inputs:
        inp = qualified(spark, p) + "/"
        if out.startswith(inp) or inp.startswith(out):
            raise ValueError(f"output {output} overlaps input {p}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subfolders of ``path`` (empty if it is missing)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath)
            if s.isDirectory()]


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS exists)."""
    return path_exists(spark, posixpath.join(path, "_SUCCESS"))


def write_text_lines(df: DataFrame, line: Column, path: str,
                     mode: str = "errorifexists",
                     order_by: list[Column] | None = None) -> None:
    """Write one text line per row of ``df``, the line given by ``line``.

    With ``order_by`` the rows are range-partitioned and sorted first, so the
    part files, read in name order, hold the lines in that order. The default
    mode refuses an existing folder; "overwrite" replaces it, which is not
    atomic: a failed overwrite loses the old output."""
    if order_by:
        df = df.orderBy(*order_by)
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              header: bool = False) -> None:
    """Write comma-separated files; headerless by default."""
    df.write.mode(mode).option("header", header).csv(path)
