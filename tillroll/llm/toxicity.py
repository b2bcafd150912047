"""Toxicity with a subsequence string kernel and Nyström landmarks.

The kernel compares two words by the letter triples they share, in order but
not necessarily side by side: a triple spread over more letters counts less.
An insult therefore stays close to itself when letters are put in between or
left out, and signs or spaces put between its letters (``i.d.i o t``) are
removed before the comparison.

A support vector machine separates insulting words from ordinary ones. It is
expressed through its kernel values with a fixed set of landmark words
(Nyström), and since the kernel is an inner product over letter triples, the
landmarks' contributions add up to one weight for each triple; scoring a
word is a sum over its own triples, however many landmarks there are.

Labels say which documents are toxic, not which words. Training is therefore
multiple-instance learning: the sentences of a toxic document are a bag that
holds some insulting words, those of a clean document hold none, and fitting
alternates with choosing the words that explain each toxic document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import (code_points, distinct, is_drawn, letters,
                                 map_texts, mix64, utf8, words_of)
from tillroll.llm.quality import in_fold
from tillroll.sources.tables import table_path

# The training sample: documents of each class, none longer than this many
# characters.
TOXIC_DOCUMENTS, CLEAN_DOCUMENTS = 1000, 2500
MAX_TRAINING_CHARS = 20_000
LANDMARKS = 160
SPAN = 5  # letters a triple may stretch over
DECAY = 0.6  # weight lost with each letter of the span
BUCKETS = 1 << 18
STRONGEST = 4  # words that decide a document
FLOOR, CEILING = -1.0, 1.0  # margins beyond these say no more


def triples(spellings: pa.Array, merge: bool = True,
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kernel's coordinates: (spelling, triple, value) for every ordered
    letter triple within the span, scaled so each spelling has length 1.
    Without ``merge``, a triple that a spelling repeats stays several rows;
    such spellings then get a length somewhat over 1."""
    data, offsets = letters(spellings)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    room = offsets[1:][owner] - np.arange(len(data))
    code = np.where(data < 128, data - 96, 27 + data % 37).astype(np.int64)
    whose, which, value = [], [], []
    for last in range(2, SPAN):
        begin = np.flatnonzero(room > last)
        for middle in range(1, last):
            whose.append(owner[begin])
            which.append((code[begin] << 12) + (code[begin + middle] << 6)
                         + code[begin + last])
            value.append(np.full(len(begin), DECAY ** last))
    whose, which = np.concatenate(whose), np.concatenate(which)
    value = np.concatenate(value)
    if merge:
        key, place = np.unique(whose * BUCKETS + which, return_inverse=True)
        value = np.bincount(place, value, len(key))
        whose, which = key // BUCKETS, key % BUCKETS
    length = np.sqrt(np.bincount(whose, value ** 2, len(offsets) - 1))
    return whose, which, value / length[whose]


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one weight for each letter triple
    bias: float
    slope: float  # logistic curve over the mean of the strongest margins
    offset: float

    def margins(self, spellings: pa.Array) -> np.ndarray:
        """Signed distance of each spelling from the separating plane. Most
        words are far on the ordinary side; the rest is measured exactly."""
        def measure(some: pa.Array, merge: bool) -> np.ndarray:
            whose, which, value = triples(some, merge)
            return self.bias + np.bincount(whose, self.weights[which] * value,
                                           len(some))

        out = measure(spellings, False)
        near = np.flatnonzero(out > FLOOR / 2)
        if len(near):
            out[near] = measure(spellings.take(pa.array(near)), True)
        return out

    def score(self, strongest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(
            strongest.mean(1) * self.slope + self.offset, -30, 30)))


def units(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words as the kernel sees them: a run of single characters, such as a
    word spelled out with spaces, is one word. Returns the spelling number of
    every unit, the spellings and the text of every unit."""
    data, offsets = utf8(texts)
    words = words_of(data, offsets)
    points = np.concatenate([[0], np.cumsum(code_points(data))])
    single = points[words.ends] - points[words.starts] == 1
    owners = words.owners
    begins = np.ones(len(single), bool)
    begins[1:] = ~(single[1:] & single[:-1] & (owners[1:] == owners[:-1]))
    begins = np.flatnonzero(begins)
    sizes = (np.add.reduceat(words.ends - words.starts, begins)
             if len(begins) else begins)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    ids, spellings = distinct(data[inside], sizes)
    return ids, spellings, owners[begins]


def strongest_margins(margins: np.ndarray, owners: np.ndarray,
                      count: int) -> np.ndarray:
    """The highest margins of every text, from the top."""
    out = np.full((count, STRONGEST), FLOOR)
    high = np.flatnonzero(margins > FLOOR)
    high = high[np.lexsort((-margins[high], owners[high]))]
    owner = owners[high]
    place = np.arange(len(high)) - np.searchsorted(owner, owner)
    top = place < STRONGEST
    out[owner[top], place[top]] = np.minimum(margins[high[top]], CEILING)
    return out


def letter_strings(spellings: pa.Array) -> list[np.ndarray]:
    data, offsets = letters(spellings)
    return np.split(data, offsets[1:-1])


def _evidence(group: np.ndarray, owners: np.ndarray,
              toxic: np.ndarray) -> np.ndarray:
    """How surely each group of words is more frequent in toxic texts: the
    log-odds against seeing its texts by chance, where a value over 1 is
    beyond what the best of all groups would reach by chance."""
    count = group.max() + 1
    once = np.unique(owners * count + group)
    bad = toxic[once // count]
    k = np.bincount(once[bad] % count, minlength=count)
    n = np.bincount(once % count, minlength=count)
    share, rate = toxic.mean(), k / np.maximum(n, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = n * (np.nan_to_num(rate * np.log(rate / share))
                        + np.nan_to_num((1 - rate) * np.log(
                            (1 - rate) / (1 - share))))
    return np.where(rate > share, surprise, 0) / (np.log(count) + 1)


def first_of_copies(ids: np.ndarray, owners: np.ndarray, count: int,
                    bands: int = 6) -> np.ndarray:
    """Which texts are not near copies of an earlier one: a copied text would
    make every one of its words look typical of its class. Texts that agree
    on the two smallest of differently hashed word pairs count as copies."""
    inner = np.flatnonzero(owners[1:] == owners[:-1])
    pairs, owner = mix64(ids[inner]) * np.uint64(3) + mix64(ids[inner + 1]), \
        owners[inner]
    begins = np.flatnonzero(np.diff(owner, prepend=-1))
    keep = np.ones(count, bool)
    for band in range(bands if len(begins) else 0):
        low = [np.minimum.reduceat(mix64(pairs ^ mix64(np.array([seed]))),
                                   begins)
               for seed in (2 * band, 2 * band + 1)]
        keep[owner[begins]] &= ~pd.Series(
            low[0] * np.uint64(3) + low[1]).duplicated().to_numpy()
    return keep


def with_insertions(spellings: pa.Array,
                    rng: np.random.Generator) -> pa.Array:
    """Each spelling with one letter put in at a random inner place, so that
    training sees the deformation it has to tolerate."""
    out = []
    for word in spellings.to_pylist():
        place = int(rng.integers(1, max(len(word), 2)))
        out.append(word[:place] + bytes([int(rng.integers(97, 123))])
                   + word[place:])
    return pa.array(out, pa.large_binary())


def _separate(x: np.ndarray, y: np.ndarray, cost: float = 10.0,
              steps: int = 15) -> np.ndarray:
    """Linear support vector machine with squared hinge loss (Newton steps
    over the rows inside the margin); the last column of ``x`` is the bias."""
    w = np.zeros(x.shape[1])
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1),
                      0.5 / max((y < 0).sum(), 1)) * len(y)
    for _ in range(steps):
        active = y * (x @ w) < 1
        inner = x[active] * weight[active, None]
        fresh = np.linalg.solve(
            np.eye(x.shape[1]) + cost * inner.T @ x[active],
            cost * inner.T @ y[active])
        if np.allclose(fresh, w, atol=1e-6):
            break
        w = fresh
    return w


def fit_toxicity(texts: list[str], toxic: np.ndarray, seed: int = 5,
                 rounds: int = 3) -> ToxicityModel:
    """Train on labelled texts. With only one class the model answers that
    class's share."""
    toxic = np.asarray(toxic, bool)
    nothing = ToxicityModel(
        np.zeros(BUCKETS), 0.0, 0.0,
        30.0 if len(toxic) and toxic.all() else -30.0)
    if not toxic.any() or toxic.all():
        return nothing
    ids, spellings, owners = units(pa.array(texts, pa.string()))
    keep = first_of_copies(ids, owners, len(texts))[owners]
    ids, owners = ids[keep], owners[keep]
    words = [bytes(w) for w in letter_strings(spellings)]
    evidence = np.zeros(len(words))
    for length in (4, max(map(len, words), default=0)):  # stems, whole words
        _, group = np.unique([w[:length] for w in words], return_inverse=True)
        evidence = np.maximum(evidence, _evidence(
            group[ids], owners, toxic)[group])
    clean = np.zeros(len(words), bool)
    clean[ids[~toxic[owners]]] = True
    rng = np.random.default_rng(seed)
    ordinary = np.flatnonzero(clean)
    guilty = np.flatnonzero((evidence > 1) & ~clean)
    if not len(guilty) or not len(ordinary):
        return nothing
    suspects = guilty[np.argsort(-evidence[guilty], kind="stable")]
    plain = rng.choice(ordinary, min(8000, len(ordinary)), False)
    bad = spellings.take(pa.array(guilty))
    bad = pa.concat_arrays([bad, with_insertions(bad, rng)])
    innocent, confusing = plain, plain[:LANDMARKS]
    for _ in range(rounds):
        landmarks = np.unique(np.concatenate([suspects[:LANDMARKS],
                                              confusing]))
        # Landmarks hold few of all triples; the last column is for the rest.
        whose, which, value = triples(spellings.take(pa.array(landmarks)))
        used, column = np.unique(which, return_inverse=True)
        basis = np.zeros((len(landmarks), len(used) + 1), np.float32)
        basis[whose, column] = value
        place = np.full(BUCKETS, len(used))
        place[used] = np.arange(len(used))
        own, axes = np.linalg.eigh((basis @ basis.T).astype(float))
        good = own > 1e-6 * own.max()
        whiten = axes[:, good] / np.sqrt(own[good])
        whose, which, value = triples(pa.concat_arrays(
            [bad, spellings.take(pa.array(innocent))]))
        rows = len(bad) + len(innocent)
        which = place[which]
        kernel = np.column_stack([np.bincount(whose, line[which] * value, rows)
                                  for line in basis])
        w = _separate(np.column_stack([kernel @ whiten, np.ones(rows)]),
                      np.repeat([1.0, -1.0], [len(bad), len(innocent)]))
        weights = np.zeros(BUCKETS)
        weights[used] = ((whiten @ w[:-1]) @ basis)[:-1]
        model = ToxicityModel(weights, w[-1], 0.0, 0.0)
        margins = model.margins(spellings)
        # Next round: learn from, and compare with, the ordinary words that
        # look most like insults.
        wrong = ordinary[np.argsort(-margins[ordinary], kind="stable")]
        confusing = np.union1d(confusing, wrong[:LANDMARKS])
        innocent = np.union1d(innocent, wrong[:4000])
    # Logistic regression from the strongest margins to the document label.
    x = strongest_margins(margins[ids], owners, len(texts)).mean(1)
    x = np.column_stack([x, np.ones(len(x))])
    v = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ v, -30, 30)))
        v += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x
                             + 0.1 * np.eye(2), x.T @ (toxic - p) - 0.1 * v)
    model.slope, model.offset = v
    return model


def training_texts(docs: DataFrame, labels: DataFrame, seed: int = 5,
                   ) -> tuple[list[str], np.ndarray]:
    """A bounded, balanced sample of labelled texts."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"]
              for r in known.groupBy("toxic").count().collect()}
    chosen = known.where(
        F.when(F.col("toxic") == 1,
               is_drawn(TOXIC_DOCUMENTS, counts.get(1, 0), seed))
        .otherwise(is_drawn(CLEAN_DOCUMENTS, counts.get(0, 0), seed)))
    rows = (docs.select("doc_id", "text")
            .where(F.length("text").between(1, MAX_TRAINING_CHARS))
            .join(F.broadcast(chosen), "doc_id")  # bounded by the sample size
            .select("text", "toxic").collect())
    return [r["text"] for r in rows], np.array([r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and the strongest word of every row of ``docs``
    (doc_id, text). Null and empty texts are scored as texts in which nothing
    was found; repeated rows are scored each time."""
    def run(batch: pa.RecordBatch) -> dict:
        ids, spellings, owners = units(batch.column(1))
        margins = model.margins(spellings)
        strongest = strongest_margins(margins[ids], owners, batch.num_rows)
        return {"doc_id": batch.column(0).cast(pa.int64()),
                "score": model.score(strongest),
                "top_margin": strongest[:, 0]}

    return map_texts(docs.select("doc_id", "text"), "text",
                     "doc_id bigint, score double, top_margin double", run)


def toxicity_from(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, learned from
    the ``labels`` table outside the held-out fifth of the ids."""
    docs = spark.read.parquet(table_path(base, "documents"))
    labels = spark.read.parquet(table_path(base, "labels"))
    held_out = in_fold("doc_id", 5, 0)
    model = fit_toxicity(*training_texts(docs, labels.where(~held_out)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "top_margin")
