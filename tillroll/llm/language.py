"""Language identification with a linear-chain conditional random field.

Every word of a text gets a probability for each language. A word's own
evidence comes from its affixes, its character n-grams and its entry in the
learned lexicon; learned transition scores tie neighbouring words together,
and forward-backward combines both over the whole text. Because words are
labelled one by one, text that switches between languages is split where it
switches, and a document's language is the one with most of its words.

The field is trained on a bounded sample of labelled passages. Passages of
different languages are cut and spliced, so it sees real switches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import (is_drawn, letters, map_texts, segment_sums,
                                 utf8, words_of)
from tillroll.llm.quality import in_fold
from tillroll.sources.tables import table_path

UNDETERMINED = "und"
# The training sample: passages for each language and their length in
# characters.
PASSAGES_PER_LANGUAGE = 250
PASSAGE_CHARS = 1200
BUCKETS = 1 << 16
# A word's evidence against a language is bounded, so messages may go this
# many words between rescalings without leaving the range of a double.
LEAST_EVIDENCE = -30.0
RESCALE = 8


def word_features(spellings: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of every spelling, in groups: the trigrams with the
    word's borders (so the outer ones are affixes), the first and the last
    four letters, and the word itself. Each group has its features end to
    end with n + 1 offsets. A spelling without letters has no features."""
    data, offsets = letters(spellings)
    count, sizes = len(offsets) - 1, np.diff(offsets)
    # Put a border sign before and after each word.
    shift = np.repeat(2 * np.arange(count, dtype=np.int64) + 1, sizes)
    framed = np.full(len(data) + 2 * count, 32, np.int64)
    framed[np.arange(len(data)) + shift] = data
    begins = offsets[:-1] + 2 * np.arange(count)
    ends = begins + sizes + 2

    def packed(n: int) -> np.ndarray:
        code = np.zeros(max(len(framed) - n + 1, 0), np.int64)
        for k in range(n):
            code = code * 256 + framed[k:k + len(code)]
        return code

    def bucket(code: np.ndarray, salt: int) -> np.ndarray:
        return ((code + salt) * 0x2545F4914F6CDD1D >> 40) & (BUCKETS - 1)

    inner = np.ones(max(len(framed) - 2, 0), bool)
    inner[ends[:-1] - 2] = inner[ends[:-1] - 1] = False
    kept = np.concatenate([[0], np.cumsum(inner)])
    trigrams = (bucket(packed(3)[inner], 0),
                np.append(kept[begins], kept[-1]))
    long = sizes >= 2
    affix, once = packed(4), np.concatenate([[0], np.cumsum(long)])
    spelled = np.concatenate([[0], np.cumsum(
        data * (0x9E3779B97F4A7C1 + 2 * (np.arange(len(data))
                                         - np.repeat(offsets[:-1], sizes))
                ** 3))])
    filled = sizes > 0
    return [trigrams,
            (bucket(affix[begins[long]], 1), once),
            (bucket(affix[ends[long] - 4], 2), once),
            (bucket((spelled[offsets[1:]] - spelled[offsets[:-1]])[filled], 3),
             np.concatenate([[0], np.cumsum(filled)]))]


def _messages(emit: np.ndarray, first: np.ndarray, trans: np.ndarray,
              init: np.ndarray) -> np.ndarray:
    """Normalised forward messages m[t] = (m[t-1] @ trans) * emit[t], which
    begin with init * emit[t] where ``first`` is set.

    The words are laid out in columns that advance together. A first pass
    finds how each column turns an incoming message into an outgoing one,
    which gives every column the message it begins with."""
    count, size = emit.shape
    height = max(1, int(np.sqrt(count)))
    width = -(-count // height)
    pad = height * width - count
    emit = np.concatenate([emit, np.ones((pad, size))]) \
        .reshape(width, height, size).transpose(1, 0, 2)
    first = np.concatenate([first, np.zeros(pad, bool)]) \
        .reshape(width, height).T
    carry = np.tile(np.eye(size), (width, 1, 1))
    for row in range(height):
        carry = (carry.reshape(-1, size) @ trans).reshape(carry.shape)
        new = np.flatnonzero(first[row])
        if len(new):
            carry[new] = init
        carry *= emit[row][:, None, :]
        if row % RESCALE == 0:
            carry /= carry.sum((1, 2), keepdims=True)
    message = np.empty((width, size))
    message[0] = init
    for column in range(1, width):
        following = message[column - 1] @ carry[column - 1]
        message[column] = following / following.sum()
    out = np.empty((height, width, size))
    for row in range(height):
        message = message @ trans
        new = np.flatnonzero(first[row])
        if len(new):
            message[new] = init
        message *= emit[row]
        if row % RESCALE == 0:
            message /= message.sum(1, keepdims=True)
        out[row] = message
    out = out.transpose(1, 0, 2).reshape(-1, size)[:count]
    return out / (out @ np.ones((size, 1)))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature bucket x language
    transitions: np.ndarray  # log scores from one word's language to the next
    start: np.ndarray

    def potentials(self, features: list) -> np.ndarray:
        """Positive evidence of each spelling for each language."""
        scores = sum(segment_sums(self.weights[buckets], offsets)
                     for buckets, offsets in features)
        return np.exp(np.maximum(scores - scores.max(1, keepdims=True),
                                 LEAST_EVIDENCE))

    def marginals(self, emit: np.ndarray, first: np.ndarray,
                  pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Probability of each language for every word of the sequences that
        begin where ``first`` is set; with ``pairs``, also the expected count
        of each pair of neighbouring languages."""
        size = emit.shape[1]
        trans = np.exp(self.transitions - self.transitions.max())
        init = np.exp(self.start - self.start.max())
        ahead = _messages(emit, first, trans, init)
        last = np.append(first[1:], True)
        behind = _messages(emit[::-1], last[::-1], trans.T,
                           np.ones(size))[::-1]
        joint = ahead * behind / emit
        joint /= joint @ np.ones((size, 1))
        if not pairs:
            return joint, None
        inner = ~first[1:]
        before, after = ahead[:-1][inner], behind[1:][inner]
        norm = ((before @ trans) * after).sum(1, keepdims=True)
        return joint, trans * ((before / norm).T @ after)


def fit_language(texts: list[str], langs: list[str], seed: int = 3,
                 rounds: int = 25) -> LanguageModel:
    """Train on passages with a known language by maximising the likelihood
    of the words' labels (Adam on the full sample)."""
    names = sorted(set(langs))
    size = len(names)
    model = LanguageModel(names, np.zeros((BUCKETS, size)),
                          np.zeros((size, size)), np.zeros(size))
    words = words_of(*utf8(pa.array(texts, pa.string())))
    if size < 2 or not len(words.ids):
        return model
    label = np.searchsorted(names, langs)[words.owners]
    # Cut the passages into stretches of 5 to 60 words and splice them.
    rng = np.random.default_rng(seed)
    cuts = np.cumsum(rng.integers(5, 60, len(words.ids) // 5 + 1))
    cuts = np.unique(np.concatenate([words.offsets[:-1],
                                     cuts[cuts < len(words.ids)]]))
    cuts = cuts[cuts < len(words.ids)]
    stretches = np.split(np.arange(len(words.ids)), cuts[1:])
    order = rng.permutation(len(stretches))
    index = np.concatenate([stretches[i] for i in order])
    first = np.zeros(len(index), bool)
    begins = np.cumsum([0, *(len(stretches[i]) for i in order)])[:-1]
    first[begins[::8]] = True
    ids, label = words.ids[index], label[index]
    features = word_features(words.spellings)
    owners = [np.repeat(np.arange(len(words.spellings)), np.diff(offsets))
              for _, offsets in features]
    truth = np.eye(size)[label]
    inner = ~first[1:]
    seen = truth[:-1][inner].T @ truth[1:][inner]
    state = [[np.zeros_like(p), np.zeros_like(p)]
             for p in (model.weights, model.transitions, model.start)]
    for step in range(1, rounds + 1):
        emit = model.potentials(features)[ids]
        joint, pairs = model.marginals(emit, first, pairs=True)
        wrong = truth - joint
        by_word = np.column_stack([
            np.bincount(ids, wrong[:, k], len(words.spellings))
            for k in range(size)])
        slopes = (
            np.column_stack([sum(
                np.bincount(buckets, by_word[owner, k], BUCKETS)
                for (buckets, _), owner in zip(features, owners))
                for k in range(size)]) - 0.05 * model.weights,
            seen - pairs - 0.05 * model.transitions, wrong[first].sum(0))
        for value, slope, moments in zip(
                (model.weights, model.transitions, model.start), slopes,
                state):
            moments[0] += 0.1 * (slope - moments[0])
            moments[1] += 0.01 * (slope ** 2 - moments[1])
            value += (0.1 * moments[0] / (1 - 0.9 ** step)
                      / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8))
    return model


def training_passages(docs: DataFrame, seed: int = 3,
                      ) -> tuple[list[str], list[str]]:
    """A bounded sample of passages with their languages: as many for a rare
    language as for a frequent one, each from a random place of its text."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                       & (F.col("lang") != UNDETERMINED))
    counts = known.groupBy("lang").agg(F.count("*").alias("lang_rows"))
    room = F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), room) + 1
    rows = (known.join(F.broadcast(counts), "lang")
            .where(is_drawn(PASSAGES_PER_LANGUAGE, F.col("lang_rows"), seed))
            .select("lang", F.substring("text", place.cast("int"),
                                        F.lit(PASSAGE_CHARS)).alias("text"))
            .collect())
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label the words of every text in ``docs`` (doc_id, text).

    Returns doc_id, lang_pred (the language of most words), score (its mean
    probability over the words) and n_switches (places where the most likely
    language changes). A text that is null or has no letter is "und" with
    score 0; repeated rows are labelled each time."""
    names = np.array([*model.languages, UNDETERMINED], object)

    def run(batch: pa.RecordBatch) -> dict:
        data, offsets = utf8(batch.column(1))
        words = words_of(data, offsets)
        count, size = batch.num_rows, len(model.languages)
        best, score = np.full(count, size), np.zeros(count)
        switches = np.zeros(count, np.int64)
        plain = ((data | 32) >= 97) & ((data | 32) <= 122)
        lettered = segment_sums(plain, offsets) > 0
        for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
            lettered[i] = any(map(str.isalpha, batch.column(1)[i].as_py()))
        if size and len(words.ids):
            features = word_features(words.spellings)
            emit = model.potentials(features)[words.ids]
            first = np.zeros(len(words.ids), bool)
            first[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
            joint, _ = model.marginals(emit, first)
            told = np.diff(features[0][1])[words.ids] > 0
            mean = segment_sums(joint * told[:, None], words.offsets)
            mean /= np.maximum(segment_sums(told, words.offsets), 1)[:, None]
            best = np.where(lettered, mean.argmax(1), size)
            score = np.where(lettered, np.clip(mean.max(1), 0, 1), 0.0)
            top = joint.argmax(1)
            change = np.zeros(len(top), bool)
            change[1:] = (top[1:] != top[:-1]) & ~first[1:]
            switches = segment_sums(change, words.offsets)
        return {"doc_id": batch.column(0).cast(pa.int64()),
                "lang_pred": pa.array(names[best], pa.string()),
                "score": score, "n_switches": switches}

    return map_texts(docs.select("doc_id", "text"), "text",
                     "doc_id bigint, lang_pred string, score double, "
                     "n_switches bigint", run)


def language_from(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document of the ``documents`` table. A quarter of
    the ids is held out of the training sample and marked held_out."""
    docs = spark.read.parquet(table_path(base, "documents"))
    held_out = in_fold("doc_id", 4, 2)
    model = fit_language(*training_passages(docs.where(~held_out)))
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score",
        "n_switches")
