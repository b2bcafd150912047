"""Finding the few rows of a large table that a long list names.

A join by key would shuffle every text of a corpus to find the tenth that is
wanted. A bitmap of fixed size says first which rows can be on the list at all:
each key sets one of 2^27 bits, so the bitmap never exceeds 16 MB and may be
sent to every task. Rows whose bit is not set are surely not on the list; the
others go through an ordinary join. A list so long that it sets most bits only
makes the bitmap useless, never wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 1 << 27
# The columns that name a row of documents.
ROW = ["id_key", "text_hash"]


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with ``id_key`` and ``text_hash``, which tell rows apart that
    share an id but not a text. A null id counts as 0 here."""
    return docs.withColumns({
        "id_key": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)),
        "text_hash": F.xxhash64("text")})


def _place(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BITS))


def with_maybe_listed(rows: DataFrame, wanted: DataFrame,
                      keys: list[str]) -> DataFrame:
    """``rows`` with a boolean ``maybe_listed``: false where no row of
    ``wanted`` has the same ``keys``."""
    place = _place(keys)
    marks = wanted.groupBy(
        F.bitmap_bucket_number(place).alias("mark_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(
        "marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    is_set = F.call_function("getbit", byte.cast("int"),
                             (bit % 8).cast("int")) == 1
    return (rows.withColumn("mark_bucket", F.bitmap_bucket_number(place))
            .join(F.broadcast(marks), "mark_bucket", "left")
            .withColumn("maybe_listed", F.coalesce(is_set, F.lit(False)))
            .drop("mark_bucket", "marks"))


def without_listed(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` (with doc_id and text), all columns as they are, without the
    rows that ``verdicts`` (id_key, text_hash, kept; each row named once) does
    not keep. Of repeated rows that it keeps, one remains. Rows that it does
    not name stay, and only a few of their texts are shuffled."""
    held = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.doc_id").alias("doc_id"),
        F.col("row.text").alias("text"))
    marked = with_maybe_listed(identified(held).select("row", *ROW), verdicts,
                               ROW)
    once = Window.partitionBy(*ROW).orderBy("kept")
    decided = (marked.where("maybe_listed")
               .join(verdicts.hint("merge"), ROW, "left")
               .withColumn("copy", F.row_number().over(once))
               .where("kept is null or (kept and copy = 1)"))
    return (marked.where("not maybe_listed").select("row.*")
            .unionByName(decided.select("row.*")))
