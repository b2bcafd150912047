"""Consecutive pairs in ordered sequences, without one task per hot key.

Questions such as "time between a customer's consecutive orders", "how often
does one status follow another" or "which ids are missing between stored ids"
need each element next to its successor. The textbook plan -- a window
partitioned by the sequence key -- puts every element of one key into one
task, so a key holding a third of the data would hold a third of the job.

:func:`consecutive_pairs` instead splits every sequence into buckets of its
ordering value (for example weeks of a timestamp, or ranges of an id):

1. inside each (key, bucket) a window pairs every element with the one
   before it; a bucket is small by construction;
2. each (key, bucket) is summarised by its first and last element;
3. a second window over those summaries -- one row per non-empty bucket, a
   number bounded by the sequence's span, not its volume -- pairs the last
   element of each bucket with the first element of the next.

The union of both pair sets is exactly the set of consecutive pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "__seq_key"
_BUCKET = "__seq_bucket"


def consecutive_pairs(df: DataFrame, key: str | None, order_by: list[str],
                      values: list[str], bucket: Column) -> DataFrame:
    """Each element paired with the element just before it in its sequence.

    ``key`` names the sequence (None: the whole table is one sequence);
    ``order_by`` must order the elements of a sequence strictly; ``bucket``
    is a column non-decreasing in that order. Returns the key column (when
    given) and ``prev_<v>`` and ``next_<v>`` for every ``v`` in ``values``.
    """
    key_col = F.col(key) if key else F.lit(0)
    data = df.select(key_col.alias(_KEY), bucket.alias(_BUCKET),
                     *set(order_by) | set(values))

    # One window pass gives both the in-bucket pairs and each bucket's first
    # and last element; both branches share the same shuffle.
    inner_w = Window.partitionBy(_KEY, _BUCKET).orderBy(*order_by)
    whole = inner_w.rowsBetween(Window.unboundedPreceding,
                                Window.unboundedFollowing)
    ranked = data.select(
        _KEY, _BUCKET, *values,
        *[F.lag(v).over(inner_w).alias(f"__prev_{v}") for v in values],
        F.row_number().over(inner_w).alias("__pos"),
        F.count(F.lit(1)).over(whole).alias("__n"))
    inner = ranked.where(F.col("__pos") > 1).select(
        _KEY, *[F.col(f"__prev_{v}").alias(f"prev_{v}") for v in values],
        *[F.col(v).alias(f"next_{v}") for v in values])

    # The output of the window is already partitioned by (key, bucket), so
    # this aggregate over at most two rows per bucket needs no new shuffle.
    value_struct = F.struct(*values)
    ends = (ranked.where((F.col("__pos") == 1)
                         | (F.col("__pos") == F.col("__n")))
            .groupBy(_KEY, _BUCKET)
            .agg(F.min_by(value_struct, "__pos").alias("__first"),
                 F.max_by(value_struct, "__pos").alias("__last")))
    outer_w = Window.partitionBy(_KEY).orderBy(_BUCKET)
    across = (ends.select(_KEY, "__first",
                          F.lag("__last").over(outer_w).alias("__prev_last"))
              .where(F.col("__prev_last").isNotNull())
              .select(_KEY,
                      *[F.col(f"__prev_last.{v}").alias(f"prev_{v}")
                        for v in values],
                      *[F.col(f"__first.{v}").alias(f"next_{v}")
                        for v in values]))
    pairs = inner.unionByName(across)
    if key:
        return pairs.withColumnRenamed(_KEY, key)
    return pairs.drop(_KEY)


ID_BUCKETS = 4096


def dense_ids(df: DataFrame, column: str, name: str) -> DataFrame:
    """The different values of ``column``, numbered from 0 without gaps as
    ``name``.

    Values are numbered within buckets of their hash, and every bucket starts
    where the one before it ends. Only the bucket sizes, ``ID_BUCKETS`` rows at
    most, pass through a single task."""
    values = df.select(column).distinct().withColumn(
        "__bucket", F.pmod(F.xxhash64(column), F.lit(ID_BUCKETS)))
    sizes = values.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select("__bucket", F.coalesce(
        F.sum("__size").over(before), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy("__bucket").orderBy(column))
    return values.withColumn("__place", place).join(starts, "__bucket").select(
        column, (F.col("__start") + F.col("__place") - 1).alias(name))
