"""A quality classifier: kernel ridge regression on document statistics.

Each text is reduced to a few statistics (how long its words are, how much of
it is capitals, symbols or repeated words, ...). Random Fourier features turn
these into a vector whose inner products approximate a Gaussian kernel, so a
linear fit in that space separates classes that are not separable by any one
statistic. The ridge fit needs only the sums of x x' and x y over the labelled
rows: every partition adds up its own and the driver adds up the partitions.
Isotonic regression then turns scores into probabilities.

Texts are read once; fit and prediction both work on the small table of
statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import (code_points, is_drawn, map_texts,
                                 segment_sums, utf8, words_of)
from tillroll.operators.lineage import materialise
from tillroll.sources.tables import table_path

# Labelled rows a fit may use. More rows do not sharpen a model of this size,
# and the bound keeps the number of partial sums that meet at the driver small.
MAX_TRAINING_ROWS = 100_000
FIT_PARTITIONS = 8
FEATURES = 256
WINDOW = 64  # words; the worst such stretch is a statistic of its own
KEEP_SCORE = 0.3
SLICE = 1 << 20  # bytes of text at once; statistics take some 60 times as much


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text; an empty text has zeros."""
    words = words_of(data, offsets)
    n = np.diff(words.offsets)
    count = np.maximum(n, 1)[:, None]
    total = np.concatenate([[0], np.cumsum(code_points(data))])
    chars = (total[words.ends] - total[words.starts]).astype(float)

    def per_word(flags: np.ndarray) -> np.ndarray:
        run = np.concatenate([[0], np.cumsum(flags)])
        return run[words.ends] - run[words.starts]

    # Capitals: A-Z, and the two-byte capitals of Latin-1 (0xC3 0x80..0x9E).
    upper = (data >= 65) & (data <= 90)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] < 0x9F)
    digit = (data >= 48) & (data <= 57)
    mark = np.isin(data, np.frombuffer(b".,;:?'\"()-", np.uint8))
    symbol = ((data > 32) & (data < 127) & ~upper & ~digit & ~mark
              & ~((data >= 97) & (data <= 122)))
    same = np.zeros(len(words.ids), bool)
    same[1:] = (words.ids[1:] == words.ids[:-1])
    first = words.offsets[:-1]
    same[first[first < len(same)]] = False
    owners = words.owners
    new = ~pd.Series(owners * (len(words.spellings) + 1) + words.ids) \
        .duplicated().to_numpy()
    shout = per_word(upper) >= np.maximum(chars * 0.5, 1.5)
    noisy = per_word(symbol) > 0
    marks = np.column_stack([shout, noisy, same]).astype(np.int64)
    columns = np.column_stack([
        chars, chars > 20, per_word(upper) / np.maximum(chars, 1),
        per_word(digit) > 0, per_word(mark) > 0, per_word(symbol), new,
    ]).astype(float)
    means = segment_sums(np.column_stack([columns, marks.astype(float)]),
                         words.offsets) / count
    # The worst stretch of WINDOW words, so a long sound text does not hide a
    # broken part.
    run = np.zeros((len(marks) + 1, 3), np.int64)
    np.cumsum(marks, axis=0, out=run[1:])
    place = np.arange(len(marks))
    begin = np.maximum(place - WINDOW + 1, first[owners])
    stretch = (run[1:] - run[begin]) / WINDOW
    worst = np.zeros((len(n), 3))
    filled = np.flatnonzero(n)
    if len(filled):
        worst[filled] = np.maximum.reduceat(stretch, first[filled])
    lines = segment_sums(data == 10, offsets)
    return np.column_stack([
        means, worst, np.log1p(n), np.log1p(lines) - np.log1p(n)])


def statistics_table(docs: DataFrame, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """doc_id and the array ``stats`` for every row of ``docs``."""
    def run(batch: pa.RecordBatch) -> dict:
        stats = document_statistics(*utf8(batch.column(1)))
        return {"doc_id": batch.column(0).cast(pa.int64()),
                "stats": pa.array(list(stats), pa.list_(pa.float64()))}

    return map_texts(docs.select(F.col(doc_id).alias("doc_id"),
                                 F.col(text).alias("text")),
                     "text", "doc_id bigint, stats array<double>", run, SLICE)


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # raw scores where the calibrated value changes
    values: np.ndarray  # calibrated value at each step

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = (stats - self.centre) / self.scale
        waves = np.cos(x @ self.directions + self.phases)
        return np.column_stack([np.ones(len(x)), x, waves])

    def score(self, stats: np.ndarray) -> np.ndarray:
        if not len(self.weights):
            return np.full(len(stats), 0.5)
        raw = self.features(stats) @ self.weights
        if not len(self.steps):
            return np.clip(raw, 0.0, 1.0)
        return np.interp(raw, self.steps, self.values)


def isotonic(scores: np.ndarray, labels: np.ndarray,
             bins: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function of the score closest to the labels, by
    merging neighbouring bins while a later one has a lower mean."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # sum of scores, sum of labels, rows
    for part in np.array_split(order, min(bins, max(len(order), 1))):
        if not len(part):
            continue
        blocks.append([scores[part].sum(), labels[part].sum(), len(part)])
        while (len(blocks) > 1 and blocks[-2][1] * blocks[-1][2]
               >= blocks[-1][1] * blocks[-2][2]):
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    table = np.array(blocks).reshape(-1, 3)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def fit_quality(labelled: DataFrame, seed: int = 7, ridge: float = 1e-3,
                width: float = 4.0) -> QualityModel:
    """Fit on rows of (doc_id, stats, label 0/1). A fifth of the rows is kept out of
    the ridge fit and calibrates it. Without any labelled row every document
    scores 0.5."""
    spread = F.xxhash64("doc_id")
    labelled = labelled.select(
        "doc_id", "stats", F.col("label").cast("double").alias("label"),
        (F.pmod(spread, F.lit(5)) == 0).alias("calibrate"))
    size = labelled.count()
    if not size:
        return QualityModel(*[np.zeros(0)] * 7)
    if size > MAX_TRAINING_ROWS:
        labelled = labelled.where(is_drawn(MAX_TRAINING_ROWS, size, seed))
    labelled = materialise(labelled.drop("doc_id").repartition(FIT_PARTITIONS))
    width_in = len(labelled.select("stats").first()[0])
    moments = labelled.select(*(f(F.col("stats")[i]).alias(f"{k}{i}")
                                for i in range(width_in)
                                for k, f in (("m", F.avg), ("s", F.stddev_pop)))
                              ).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array([moments[f"m{i}"] for i in range(width_in)]),
        np.array([moments[f"s{i}"] or 1.0 for i in range(width_in)]),
        rng.normal(0, 1 / width, (width_in, FEATURES)),
        rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(0), np.zeros(0),
        np.zeros(0))

    def sums(batches):
        total = None
        for batch in batches:
            stats = np.stack(batch.column("stats").to_numpy(False))
            x = model.features(stats)
            y = batch.column("label").to_numpy(False)
            part = np.column_stack([x.T @ x, x.T @ y])
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict(
                {"sums": pa.array([total.tobytes()], pa.binary())})

    partial = (labelled.where(~F.col("calibrate")).drop("calibrate")
               .mapInArrow(sums, "sums binary").collect())
    dims = 1 + width_in + FEATURES
    total = sum((np.frombuffer(r[0]).reshape(dims, dims + 1) for r in partial),
                np.zeros((dims, dims + 1)))
    rows = max(total[0, 0], 1.0)
    model.weights = np.linalg.solve(
        total[:, :-1] / rows + ridge * np.eye(dims), total[:, -1] / rows)
    held = labelled.where("calibrate").select("stats", "label").toPandas()
    if len(held):
        raw = model.features(np.stack(held["stats"])) @ model.weights
        model.steps, model.values = isotonic(raw, held["label"].to_numpy())
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) for every row of a statistics table."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = np.stack(batch.column("stats").to_numpy(False))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"),
                    "score": model.score(x)})
    return stats.select("doc_id", "stats").mapInArrow(
        run, "doc_id bigint, score double")


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text leaves ``fold`` modulo ``folds``; a
    null id is in no fold."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds
                      == fold, F.lit(False))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) for quality, learning from
    ``labels`` (doc_id, quality) outside the held-out fifth of the ids.

    Returns doc_id, held_out, score and predicted (1 to keep). Null and empty
    texts are scored like any other text; labels that are null or not 0/1 are
    left out of the fit; a repeated row is scored each time."""
    stats = materialise(statistics_table(docs))
    known = (labels.where(F.col("quality").isin(0, 1)
                          & ~in_fold("doc_id", 5, 0))
             .select("doc_id", F.col("quality").alias("label")))
    model = fit_quality(stats.join(known, "doc_id"))
    return score_quality(stats, model).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def quality_from(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document of the ``documents`` table, learned from the
    ``labels`` table."""
    return classify_quality(
        spark.read.parquet(table_path(base, "documents")),
        spark.read.parquet(table_path(base, "labels")))


def keep_quality_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, all columns as they
    are. A row whose id is null is kept, since no decision names it."""
    rejected = (classify_quality(docs, labels)
                .where("predicted = 0").select("doc_id").distinct())
    return docs.join(rejected, "doc_id", "left_anti")
