"""Mixing sources to target weights by systematic sampling.

A training mix should hold a chosen share of every source, whatever the
sources' own sizes, so some documents are left out and others repeated. Each
source gets a target number of words; its documents then expect
``target / size of the source`` copies each. Walking through a source and
adding up the expected copies from one random starting offset, a document is
emitted once for every whole number the running sum passes. No document
strays from its expectation by a full copy, and the source as a whole meets
its target closely because the walk goes from short to long documents. In a small
source one long document can still decide, so of a few offsets the one is taken
whose documents come nearest to the target.

The running sum is a rank times a constant, so it is computed without one long
sorted pass per source: documents are ranked within small buckets, and bucket
counts give the ranks before each bucket. A source with a third of all rows is
still many tasks. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.lineage import materialise
from tillroll.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)  # repeating, over the sources in code-point order
MAX_COPIES = 3
STRATA_PER_OCTAVE = 8  # groups of similar size for each doubling of size
BUCKETS = 64  # parts of each such group
OFFSETS = 16  # starting points of the walk to choose from


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MAX_COPIES) -> DataFrame:
    """Targets for sources given as (source, source_size), one row each.

    All sizes together are shared out by weight. No target exceeds ``most``
    times its source's size; what a full source cannot take goes to the
    others, again by weight. Sources are taken from the fullest: one is
    capped when its limit lies below what it would get of the rest."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.select(
        "source", "source_size", (F.col("source_size") * most).alias("limit"),
        F.array(*map(F.lit, weights))[turn].alias("weight"))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("limit") / F.col("weight"),
                             F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(0, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum("limit").over(before), F.lit(0)))
    capped = weighted.withColumn(
        "capped", left * F.col("weight")
        > F.col("limit") * F.sum("weight").over(onward))
    rest = (F.sum("source_size").over(everything) - F.coalesce(
        F.sum(F.when(F.col("capped"), F.col("limit"))).over(everything),
        F.lit(0)))
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))) \
        .over(everything)
    return capped.select(
        "source", "source_size",
        F.when(F.col("capped"), F.col("limit").cast("double"))
        .otherwise(rest * F.col("weight") / open_weight).alias("target"))


def with_copies(docs: DataFrame, seed: int = 11,
                weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add mix_source_size, mix_target and mix_copies to rows that have
    doc_id, source and mix_size (words); other columns pass through.

    A source of size 0 has target 0 and no copies. Reruns agree: ranks follow
    size and id, and rows that tie on both are equal in all that counts."""
    placed = (docs.withColumn("mix_stratum", F.floor(
                  STRATA_PER_OCTAVE * F.log2(F.col("mix_size") + F.lit(1))))
              .withColumn("mix_bucket", F.pmod(F.xxhash64("doc_id"),
                                               F.lit(BUCKETS))))
    group = ["source", "mix_stratum", "mix_bucket"]
    counts = placed.groupBy(*group).agg(
        F.count("*").alias("rows"), F.sum("mix_size").alias("words"))
    earlier = (Window.partitionBy("source").orderBy("mix_stratum",
                                                    "mix_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        *(F.col(c).alias(f"b_{c}") for c in group),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("mix_before"))
    targets = source_targets(
        counts.groupBy("source").agg(F.sum("words").alias("source_size")),
        weights).select(F.col("source").alias("b_source"),
                        F.col("source_size").alias("mix_source_size"),
                        F.col("target").alias("mix_target"))
    starts = (starts.join(targets.withColumnRenamed("b_source", "t_source"),
                          F.col("b_source").eqNullSafe(F.col("t_source")))
              .drop("t_source"))
    inside = Window.partitionBy(*group).orderBy("mix_size", "doc_id")
    ranked = placed.withColumn("mix_rank", F.row_number().over(inside) - 1)
    joined = ranked.join(starts, F.col("source").eqNullSafe(F.col("b_source"))
                         & (F.col("mix_stratum") == F.col("b_mix_stratum"))
                         & (F.col("mix_bucket") == F.col("b_mix_bucket")))
    expected = F.when(F.col("mix_source_size") > 0, F.col("mix_target")
                      / F.col("mix_source_size")).otherwise(0.0)
    rank = F.col("mix_before") + F.col("mix_rank")

    def copies(offset):
        return F.least(F.floor((rank + 1) * expected + offset)
                       - F.floor(rank * expected + offset), F.lit(MAX_COPIES))

    # Each source begins anywhere; the other offsets lie evenly behind that.
    begin = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1_000_003)) \
        / 1_000_003
    offsets = [(begin + k / OFFSETS) % 1 for k in range(OFFSETS)]
    totals = joined.groupBy("source", "mix_target").agg(*(
        F.sum(F.col("mix_size") * copies(offset)).alias(f"t{k}")
        for k, offset in enumerate(offsets)))
    nearest = totals.select(
        F.col("source").alias("o_source"),
        F.array_min(F.array(*(
            F.struct(F.abs(F.col(f"t{k}") - F.col("mix_target")).alias("off"),
                     F.lit(k).alias("turn")) for k in range(OFFSETS))))["turn"]
        .alias("mix_turn"))
    chosen = joined.join(nearest, F.col("source").eqNullSafe(
        F.col("o_source")))
    return (chosen.withColumn("mix_copies", copies(
                (begin + F.col("mix_turn") / OFFSETS) % 1))
            .drop("mix_stratum", "mix_bucket", "mix_before", "mix_rank",
                  "o_source", "mix_turn", *(f"b_{c}" for c in group)))


def word_count(text: str):
    """Words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)) \
        .cast("bigint")


def mixture_from(spark: SparkSession, base: str) -> DataFrame:
    """What the mix takes of every document of the ``documents`` table: its
    size in words, the size and target of its source, and the words taken
    (its size times its copies)."""
    docs = spark.read.parquet(table_path(base, "documents"))
    sized = materialise(docs.select("doc_id", "source",
                                    word_count("text").alias("mix_size")))
    return with_copies(sized).select(
        "doc_id", F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"), "source",
        F.col("mix_copies").alias("copies"))


def mix_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with
    the columns of ``docs``."""
    held = docs.select(F.struct("*").alias("row"), "doc_id", "source",
                       word_count("text").alias("mix_size"))
    return (with_copies(held, seed).where("mix_copies > 0")
            .withColumn("mix_copy", F.explode(F.sequence(
                F.lit(1), F.col("mix_copies").cast("int"))))
            .select("row.*"))
