"""Ranking with ties kept: per group, and over a whole table.

Per-group ranking is a window partitioned by the group, which is the right
plan when a group is bounded (the products sold on one day, the products of
one category). A ranking over a whole table must not gather every row into
one window task, so :func:`top_n_with_ties` finds the cut value with a
distributed top-k first and ranks only the handful of rows above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.lineage import materialise


def rank_in_group(df: DataFrame, group: list[str], value: str,
                  rank_col: str = "rnk", dense: bool = False) -> DataFrame:
    """Rank rows by ``value`` descending within each group; equal values share
    a rank. ``rank`` leaves gaps after ties (1, 2, 2, 4); ``dense`` does not
    (1, 2, 2, 3). NULL values rank last."""
    w = Window.partitionBy(*group).orderBy(F.desc_nulls_last(value))
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(rank_col, fn.over(w))


def top_n_per_group(df: DataFrame, group: list[str], value: str, n: int,
                    rank_col: str = "rnk", dense: bool = False) -> DataFrame:
    """Rows ranked at most ``n`` in their group, ties kept (so a group can
    return more than ``n`` rows); ``n`` below 1 returns no rows. Spark cuts
    each partition to the top rows before the window's shuffle."""
    return rank_in_group(df, group, value, rank_col, dense).where(
        F.col(rank_col) <= F.lit(n))


def top_n_with_ties(df: DataFrame, value: str, n: int,
                    rank_col: str = "rnk") -> DataFrame:
    """Rows whose rank by ``value`` descending over the whole table is at most
    ``n``; the rank is 1 plus the number of rows with a strictly greater
    value. Rows with a NULL value are left out.

    Plan: the input is computed once (checkpointed), a distributed top-``n``
    (each task keeps its best ``n`` rows) gives the cut value -- ``n``
    numbers reach the Spark driver. Fewer than ``n``
    rows lie strictly above the cut; only those are ranked by a window. All
    rows equal to the cut share one rank, however many there are, and are
    kept without being gathered anywhere."""
    rank_type = "int"
    valued = materialise(df.where(F.col(value).isNotNull()))
    if n < 1:
        return valued.where(F.lit(False)).withColumn(
            rank_col, F.lit(None).cast(rank_type))
    best = [r[0] for r in
            valued.select(value).orderBy(F.desc(value)).limit(n).collect()]
    if not best:
        return valued.withColumn(rank_col, F.lit(None).cast(rank_type))
    cut = best[-1]
    above = sum(1 for v in best if v > cut)
    upper = valued.where(F.col(value) > F.lit(cut)).withColumn(
        rank_col, F.rank().over(Window.orderBy(F.desc(value)))
        .cast(rank_type))
    at_cut = valued.where(F.col(value) == F.lit(cut)).withColumn(
        rank_col, F.lit(above + 1).cast(rank_type))
    return upper.unionByName(at_cut)


def order_nulls_first(*cols: str) -> list[Column]:
    """Ascending sort keys with NULLs first, for repeatable previews."""
    return [F.asc_nulls_first(c) for c in cols]
