"""Hard negatives: rows of another label that are nearly as close to an anchor
as its positives are.

Vectors are ordered by label and along a Hilbert curve, which keeps neighbours in
space together, and stored in Parquet as blocks of a few hundred. Each block has
a zone map: the smallest and largest value of every dimension. Interval
arithmetic on it bounds the inner products that an anchor can have with the
block's vectors. An anchor only reads blocks whose bounds meet one of its score
windows. Windows narrow down beforehand: a bounded sample of the vectors shows a
score that the k best are sure to reach.

Anchors travel in packs to the blocks that they need, so a task holds one block
and one pack at a time. Scores are sums of integers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.lineage import materialise
from tillroll.sources.tables import table_path

SCALE = 256
LABELS = 10
BLOCK_ROWS = 512
PACK_ROWS = 256  # anchors that travel together
PAGE_BLOCKS = 256  # zone maps looked at together
SAMPLE_ROWS = 4096
CURVE_BITS = 2  # of each dimension
EVERY_SCORE = 1 << 53  # no score lies beyond
BLOCK_SCHEMA = ("block bigint, label bigint, low binary, high binary, "
                "ids binary, vectors binary")


def hilbert_order(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place on a Hilbert curve of every row of grid coordinates below
    2^bits, as a row of bytes that sort in curve order."""
    x = cells.T.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        below = np.uint32((1 << bit) - 1)
        for axis in x:
            turned = (axis >> np.uint32(bit) & np.uint32(1)).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)  # to Gray code
    flip = np.zeros(x.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> np.uint32(bit) & np.uint32(1),
                         np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= flip
    planes = [x >> np.uint32(bit) & np.uint32(1)
              for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(
        -1, size).astype(np.float64)


def _binary(rows) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def stored_blocks(vectors: DataFrame, size: int,
                  grid: np.ndarray) -> DataFrame:
    """Write ``vectors`` (vec_id, label, vector) as blocks along the curve.
    ``grid`` has the borders of the curve's cells for every dimension."""
    def along(batches):
        for batch in batches:
            values = _matrix(batch.column("vector"), size)
            cells = (values[:, None] >= grid).sum(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _binary(hilbert_order(cells))],
                names=[*batch.schema.names, "curve"])

    def pack(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            labels = batch.column("label").to_numpy()
            values = _matrix(batch.column("vector"), size)
            ids = batch.column("vec_id").to_numpy()
            turns = [0, *(np.flatnonzero(np.diff(labels)) + 1), len(ids)]
            spans = [(at, min(at + BLOCK_ROWS, end))
                     for begin, end in zip(turns, turns[1:])
                     for at in range(begin, end, BLOCK_ROWS)]
            yield pa.RecordBatch.from_pydict({
                "block": np.arange(len(spans)) + block,
                "label": np.array([labels[a] for a, _ in spans], np.int64),
                "low": _binary(values[a:b].min(0) for a, b in spans),
                "high": _binary(values[a:b].max(0) for a, b in spans),
                "ids": _binary(ids[a:b] for a, b in spans),
                "vectors": _binary(values[a:b] for a, b in spans)})
            block += len(spans)

    placed = vectors.select("vec_id", "label", "vector").mapInArrow(
        along, "vec_id bigint, label bigint, vector array<bigint>, "
               "curve binary")
    return materialise(
        placed.repartitionByRange("label", "curve", "vec_id")
        .sortWithinPartitions("label", "curve", "vec_id")
        .mapInArrow(pack, BLOCK_SCHEMA))


def best_scores(scores: np.ndarray, low: np.ndarray, high: np.ndarray,
                fits: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of every row within [low, high] among the columns
    that fit, or low where there are fewer."""
    if scores.shape[1] < k:
        return low
    inside = fits & (scores >= low[:, None]) & (scores <= high[:, None])
    kth = np.partition(np.where(inside, scores, -np.inf), -k, axis=1)[:, -k]
    return np.maximum(low, kth)


def best_in_windows(blocks: DataFrame, anchors: DataFrame, size: int, k: int,
                    same_label: bool, sample: tuple) -> DataFrame:
    """For each score window of every anchor the ``k`` best rows in it, of the
    anchor's own label or of any other. ``anchors`` has vec_id, label, vector
    and the arrays ``lows`` and ``highs``, all of one length.

    Returns anchor_id, slot (of the window), rank, vec_id and score."""
    known_ids, known_labels, known = sample

    def fitting(labels: np.ndarray, others: np.ndarray) -> np.ndarray:
        return (labels[:, None] == others) == same_label

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PACK_ROWS):
                part = batch.slice(at, PACK_ROWS)
                ids = part.column("vec_id").to_numpy()
                labels = part.column("label").to_numpy()
                values = _matrix(part.column("vector"), size)
                lows, highs = (
                    part.column(c).flatten().to_numpy().reshape(
                        len(ids), -1).astype(np.float64)
                    for c in ("lows", "highs"))
                scores = values @ known.T
                fits = fitting(labels, known_labels) & (
                    ids[:, None] != known_ids)
                for slot in range(lows.shape[1]):
                    lows[:, slot] = best_scores(scores, lows[:, slot],
                                                highs[:, slot], fits, k)
                yield pa.RecordBatch.from_pydict({
                    name: _binary([value]) for name, value in (
                        ("anchors", ids), ("labels", labels),
                        ("values", values), ("lows", lows),
                        ("highs", highs))})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For every block the anchors that must read it."""
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["anchors"], np.int64)
                labels = np.frombuffer(row["labels"], np.int64)
                values, lows, highs = (
                    np.frombuffer(row[c]).reshape(len(ids), -1)
                    for c in ("values", "lows", "highs"))
                low, high = (np.frombuffer(b"".join(z[c] for z in row["zones"]))
                             .reshape(-1, size) for c in ("low", "high"))
                up, down = np.maximum(values, 0), np.minimum(values, 0)
                most = up @ high.T + down @ low.T
                least = up @ low.T + down @ high.T
                reads = ((most[:, None] >= lows[:, :, None])
                         & (least[:, None] <= highs[:, :, None])
                         & (lows <= highs)[:, :, None]).any(1)
                reads &= fitting(labels, np.array(
                    [z["label"] for z in row["zones"]]))
                for zone in np.flatnonzero(reads.any(0)):
                    who = np.flatnonzero(reads[:, zone])
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([row["zones"][zone]["block"]]),
                        **{name: _binary([value[who]]) for name, value in (
                            ("anchors", ids), ("values", values),
                            ("lows", lows), ("highs", highs))}})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py()
                       for name in batch.schema.names}
                anchors = np.frombuffer(row["anchors"], np.int64)
                ids = np.frombuffer(row["ids"], np.int64)
                values, lows, highs = (
                    np.frombuffer(row[c]).reshape(len(anchors), -1)
                    for c in ("values", "lows", "highs"))
                scores = values @ np.frombuffer(row["vectors"]).reshape(
                    -1, size).T
                other = anchors[:, None] != ids
                for slot in range(lows.shape[1]):
                    low = best_scores(scores, lows[:, slot], highs[:, slot],
                                      other, k)
                    who, which = np.nonzero(
                        other & (scores >= low[:, None])
                        & (scores <= highs[:, slot, None]))
                    yield pa.RecordBatch.from_pydict({
                        "anchor_id": anchors[who],
                        "slot": np.full(len(who), slot, np.int32),
                        "vec_id": ids[which],
                        "score": scores[who, which].astype(np.int64)})

    pages = F.lit(-(-blocks.count() // PAGE_BLOCKS))
    zones = (blocks.select(F.pmod(F.xxhash64("block"), pages).alias("page"),
                           F.struct("block", "label", "low", "high")
                           .alias("zone"))
             .groupBy("page").agg(F.collect_list("zone").alias("zones")))
    packs = anchors.mapInArrow(
        pack, "anchors binary, labels binary, values binary, lows binary, "
              "highs binary")
    chosen = (packs.withColumn("page", F.explode(F.sequence(
                  F.lit(0).cast("bigint"), pages.cast("bigint") - 1)))
              .join(zones, "page").drop("page")
              .mapInArrow(choose, "block bigint, anchors binary, "
                                  "values binary, lows binary, highs binary"))
    found = chosen.join(blocks.select("block", "ids", "vectors"), "block") \
        .mapInArrow(read, "anchor_id bigint, slot int, vec_id bigint, "
                          "score bigint")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"),
                                                           "vec_id")
    return (found.withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k))


def percent(score: Column, share: int) -> Column:
    """``share`` percent of an integer, rounded down."""
    part = score * share
    return ((part - F.pmod(part, F.lit(100))) / 100).cast("bigint")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5,
                   negatives: int = 3, low: int = 50,
                   high: int = 95) -> DataFrame:
    """For each of the ``positives`` best rows with an anchor's label, the
    ``negatives`` best rows with another label that score between ``low`` and
    ``high`` percent of it. Both tables have vec_id, label and an
    array<bigint> ``vector``, all of one length; scores are inner products and
    stay below 2^53. A row is no partner of itself, and ties go to the smaller
    id. A positive without negatives, or with a negative score, has no rows.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score
    and negative_score."""
    schema = ("anchor_id bigint, positive_id bigint, rank int, "
              "negative_id bigint, positive_score bigint, "
              "negative_score bigint")
    first = vectors.select(F.size("vector").alias("n")).first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = first["n"]
    place = F.xxhash64("vec_id", F.lit(2)) / F.lit(2.0 ** 64) + 0.5
    rows = (vectors.where(place * vectors.count() < SAMPLE_ROWS)
            .limit(2 * SAMPLE_ROWS).toArrow())
    known = _matrix(rows.column("vector").combine_chunks(), size)
    sample = (rows.column("vec_id").to_numpy(),
              rows.column("label").to_numpy(), known)
    shares = np.arange(1, 1 << CURVE_BITS) / (1 << CURVE_BITS)
    grid = (np.quantile(known, shares, axis=0) if len(known)
            else np.zeros((len(shares), size)))
    blocks = stored_blocks(vectors, size, grid)
    every = anchors.select(
        "vec_id", "label", "vector",
        F.array(F.lit(-EVERY_SCORE)).alias("lows"),
        F.array(F.lit(EVERY_SCORE)).alias("highs"))
    near = materialise(best_in_windows(blocks, every, size, positives, True,
                                       sample))
    # As many windows for each anchor: those that it lacks are empty.
    slots = [F.max(F.when(F.col("rank") == i + 1, F.col("score")))
             for i in range(positives)]
    bounds = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array(*(F.coalesce(-percent(-s, low), F.lit(1)) for s in slots))
        .alias("lows"),
        F.array(*(F.coalesce(percent(s, high), F.lit(0)) for s in slots))
        .alias("highs"))
    far = best_in_windows(blocks, anchors.join(bounds, "vec_id"), size,
                          negatives, False, sample)
    return (far.toDF("anchor_id", "slot", "negative_id", "negative_score",
                     "rank")
            .join(near.select("anchor_id", (F.col("rank") - 1).alias("slot"),
                              F.col("vec_id").alias("positive_id"),
                              F.col("score").alias("positive_score")),
                  ["anchor_id", "slot"])
            .select("anchor_id", "positive_id", "rank", "negative_id",
                    "positive_score", "negative_score"))


def labelled_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and the vector floor(256 x) of every embedding that has
    a label and only finite components. One row in seven gets the next label,
    so that some rows sit among strangers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    label = F.col("label").cast("bigint")
    return embeddings.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & (F.size("embedding") > 0) & F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.when(F.pmod("vec_id", F.lit(7)) == 0, (label + 1) % LABELS)
        .otherwise(label).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
        .alias("vector"))


def hard_negatives_from(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every fiftieth vector of the ``embeddings`` table."""
    vectors = materialise(labelled_vectors(
        spark.read.parquet(table_path(base, "embeddings"))))
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % 50 == 0))
