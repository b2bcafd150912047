"""Exact top-k search by inner product, with a KD-tree in every shard.

Vectors are spread over shards of bounded size. Each shard builds a KD-tree:
median splits along the widest dimension, and for every node the tight box
around its vectors. The largest inner product a query can have with any vector
of a box follows from the box's corners. A search looks into the most promising
leaves first and keeps the k-th best score found so far; a leaf whose bound lies
below it is never opened. Before the shards are searched, a small sample gives
every query a k-th score to start from, so all shards prune from the beginning.

Queries reach every shard, in blocks that pass through one after another, so a
task holds one shard and one block. Scores are sums of integers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import is_drawn
from tillroll.operators.lineage import materialise
from tillroll.sources.tables import table_path

SHARD_ROWS = 16_384
LEAF_ROWS = 256
BLOCK_ROWS = 1024
SEED_ROWS = 2048  # sampled vectors that give the first k-th score
SCALE = 64


class KDTree:
    """Vectors in leaf order with the box of every leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray,
                 leaf_rows: int = LEAF_ROWS):
        order, self.bounds = np.arange(len(ids)), [0]
        stack = [(0, len(ids))]
        while stack:
            start, end = stack.pop()
            part = order[start:end]
            if end - start <= leaf_rows:
                self.bounds.append(end)
                continue
            inside = vectors[part]
            widest = np.argmax(inside.max(0) - inside.min(0))
            half = (end - start) // 2
            order[start:end] = part[np.argpartition(inside[:, widest], half)]
            stack += [(start + half, end), (start, start + half)]
        self.ids, self.vectors = ids[order], vectors[order]
        edges = self.bounds[:-1] if len(ids) else []
        self.low = np.minimum.reduceat(self.vectors, edges) if len(ids) else \
            self.vectors
        self.high = np.maximum.reduceat(self.vectors, edges) if len(ids) else \
            self.vectors

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int,
               least: np.ndarray) -> tuple[np.ndarray, ...]:
        """The k best candidates of every query that score at least ``least``:
        (row of the query, id, score), without the query's own id. Ties go to
        the smaller id."""
        bound = (np.maximum(queries, 0) @ self.high.T
                 + np.minimum(queries, 0) @ self.low.T)
        order = np.argsort(-bound, axis=1, kind="stable")
        least = least.copy()
        found = [np.empty(0, np.int64)] * 3
        done, wave = 0, 1
        while done < order.shape[1]:
            # Every query opens its next best leaves, unless they cannot hold
            # anything as good as its k-th score. Queries share open leaves.
            leaves = order[:, done:done + wave]
            rows, place = np.nonzero(
                np.take_along_axis(bound, leaves, 1) >= least[:, None])
            opened = leaves[rows, place]
            by_leaf = np.argsort(opened, kind="stable")
            cuts = np.flatnonzero(np.diff(opened[by_leaf], prepend=-1))
            parts = [found]
            for group in np.split(by_leaf, cuts[1:]) if len(cuts) else []:
                leaf, who = opened[group[0]], rows[group]
                span = slice(self.bounds[leaf], self.bounds[leaf + 1])
                scores = queries[who] @ self.vectors[span].T
                q, v = np.nonzero(scores >= least[who, None])
                ids = self.ids[span][v]
                other = ids != query_ids[who[q]]
                parts.append([who[q][other], ids[other],
                              scores[q, v][other].astype(np.int64)])
            row, ids, scores = map(np.concatenate, zip(*parts))
            best = np.lexsort((ids, -scores, row))
            row, ids, scores = row[best], ids[best], scores[best]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            kth = rank == k - 1
            least[row[kth]] = np.maximum(least[row[kth]], scores[kth])
            top = rank < k
            found = [row[top], ids[top], scores[top]]
            done, wave = done + wave, wave * 2
        return tuple(found)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Integer vectors as floats wide enough that every inner product, and
    every partial sum of it, is exact."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    most = float(np.abs(flat).max(initial=0))
    return flat.astype(np.float32 if most * most * size < 2 ** 24
                       else np.float64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every
    row of ``queries``; both have vec_id and an array<bigint> ``vector``, all
    of one length. A query's own id is no candidate. Repeated rows of
    ``vectors`` are candidates each; repeated query rows are answered once.

    Returns query_id, rank from 1, vec_id and score. Components must be small
    enough that inner products stay below 2^53."""
    first = vectors.select(F.size("vector").alias("n")).first()
    schema = "query_id bigint, vec_id bigint, score bigint"
    if first is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint")
    size, count = first["n"], vectors.count()
    shards = -(-count // SHARD_ROWS)
    sample = (vectors.where(is_drawn(SEED_ROWS, count, 1, "vec_id"))
              .limit(2 * SEED_ROWS).toArrow().combine_chunks())
    seeds = np.zeros((0, size), np.float32), np.zeros(0, np.int64)
    if sample.num_rows:
        seeds = (_matrix(sample.column("vector").combine_chunks(), size),
                 sample.column("vec_id").to_numpy())

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give every query the k-th score it reaches among the sample."""
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            scores = (_matrix(batch.column("vector"), size).astype(float)
                      @ seeds[0].T.astype(float))
            scores[ids[:, None] == seeds[1][None]] = -np.inf
            least = (np.partition(scores, -k, axis=1)[:, -k]
                     if scores.shape[1] >= k else np.full(len(ids), -np.inf))
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids, "vector": batch.column("vector"),
                "least": least})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A partition holds whole shards, each with its vectors first."""
        shard, ids, parts, tree = None, [], [], None
        for batch in batches:
            shard_column = batch.column("shard").to_numpy()
            turns = np.flatnonzero(np.diff(shard_column)) + 1
            for begin, end in zip([0, *turns], [*turns, len(shard_column)]):
                part = batch.slice(begin, end - begin)
                if shard_column[begin] != shard:
                    shard, ids, parts, tree = shard_column[begin], [], [], None
                stored = int((part.column("least").is_null()).to_numpy(
                    zero_copy_only=False).sum())
                if stored:
                    ids.append(part.column("vec_id").to_numpy()[:stored])
                    parts.append(_matrix(part.column("vector")[:stored], size))
                if stored == part.num_rows or not ids:
                    continue
                tree = tree or KDTree(np.concatenate(ids),
                                      np.concatenate(parts))
                for at in range(stored, part.num_rows, BLOCK_ROWS):
                    block = part.slice(at, BLOCK_ROWS)
                    names = block.column("vec_id").to_numpy()
                    row, found, scores = tree.search(
                        names, _matrix(block.column("vector"), size), k,
                        block.column("least").to_numpy())
                    yield pa.RecordBatch.from_pydict({
                        "query_id": names[row], "vec_id": found,
                        "score": scores})

    seeded = queries.select("vec_id", "vector").dropDuplicates(["vec_id"]) \
        .mapInArrow(start, "vec_id bigint, vector array<bigint>, least double")
    everywhere = seeded.withColumn("shard", F.explode(F.sequence(
        F.lit(0), F.lit(shards - 1))))
    placed = vectors.select(
        "vec_id", "vector", F.lit(None).cast("double").alias("least"),
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int")
        .alias("shard"))
    found = (placed.unionByName(everywhere)
             .repartition(shards, "shard")
             .sortWithinPartitions("shard", F.col("least").asc_nulls_first())
             .mapInArrow(run, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and the vector floor(64 x) of every embedding whose components
    are all finite numbers."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < float("inf")))
    return embeddings.where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & (F.size("embedding") > 0) & F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.transform(parts, lambda x: F.floor(x * SCALE))
        .alias("vector"))


def nearest_vectors_from(spark: SparkSession, base: str,
                         k: int = 20) -> DataFrame:
    """For every twentieth vector of the ``embeddings`` table, the ``k`` other
    vectors with the highest integer inner product."""
    vectors = materialise(integer_vectors(
        spark.read.parquet(table_path(base, "embeddings"))))
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k)
