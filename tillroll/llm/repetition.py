"""Quality rules on repeated text: how much of a document says itself again.

For each text, rolling hashes over its word numbers find n-grams that occur
more than once, for several n. The measure is coverage: the share of the
text's word characters that lie inside any n-gram that occurred before (each
character counted once, however many n-grams cover it), and the share that
lies in lines equal to an earlier line. Since a repeated (n+1)-gram holds two repeated
n-grams, only survivors of one length are hashed for the next, so clean text
costs little more than its first length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import (Words, code_points, distinct, map_texts,
                                 mix64, segment_sums, utf8, words_of)
from tillroll.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"

# Largest allowed share of characters in repeated n-grams, by n in words,
# and in repeated lines.
MAX_COVERAGE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_COVERAGE = 0.20
MIN_WORDS = 50
MAX_REPEAT_WORDS_PERCENT = 50


def _covered(starts: np.ndarray, n: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in an n-gram that begins in ``starts``."""
    change = np.zeros(count + 1, np.int32)
    change[starts] += 1
    np.subtract.at(change, starts + n, 1)
    return np.cumsum(change[:-1]) > 0


def repeated_ngrams(words: Words, lengths: list[int],
                    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length n, which words lie in an n-gram that the same text
    holds at least twice, and which lie in one that occurred before."""
    count = len(words.ids)
    owners = words.owners
    symbol = mix64(words.ids)
    seed = mix64(owners) if count else symbol
    left = np.repeat(words.offsets[1:], np.diff(words.offsets)) \
        - np.arange(count)  # words from here to the end of the text
    found, alive = {}, np.arange(count)
    for n in range(min(lengths), max(lengths) + 1):
        alive = alive[left[alive] >= n]
        rolled = seed[alive]
        for k in range(n):
            rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + symbol[alive + k]
        keys = pd.Series(mix64(rolled))
        again = alive[keys.duplicated().to_numpy()]
        alive = alive[keys.duplicated(keep=False).to_numpy()]
        if n in lengths:
            found[n] = (_covered(alive, n, count), _covered(again, n, count))
        ahead = np.zeros(count + 1, bool)
        ahead[alive] = True
        alive = alive[ahead[alive + 1]]
    return found


def repeated_lines(data: np.ndarray, offsets: np.ndarray,
                   words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all lines that hold a word, and which of these lines equal
    an earlier line of their text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10) if len(starts) else ends[:0]
    ids, _ = distinct(data[data != 10], ends - starts)
    owner = np.searchsorted(offsets, starts, "right") - 1
    again = pd.Series(owner * (len(starts) + 1) + ids).duplicated().to_numpy()
    filled = (np.searchsorted(words.starts, ends)
              > np.searchsorted(words.starts, starts))
    return starts[filled], again[filled]


def measure(data: np.ndarray, offsets: np.ndarray,
            lengths: list[int]) -> dict[str, np.ndarray]:
    """The repetition measures of every text of a batch."""
    words = words_of(data, offsets)
    points = np.concatenate([[0], np.cumsum(code_points(data))])
    chars = points[words.ends] - points[words.starts]
    total = segment_sums(chars, words.offsets)
    share = np.maximum(total, 1)
    ngrams = repeated_ngrams(words, sorted({3, *lengths}))
    lines, again = repeated_lines(data, offsets, words)
    of_line = np.searchsorted(lines, words.starts, "right") - 1
    in_again = again[of_line] if len(lines) else np.zeros(0, bool)
    out = {
        "n_words": np.diff(words.offsets),
        "word_chars": total,
        "n_symbols": segment_sums(
            np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets),
        "n_dup_lines": segment_sums(again, np.searchsorted(lines, offsets)),
        "n_repeat_words": segment_sums(ngrams[3][0], words.offsets),
        "line_coverage": segment_sums(chars * in_again, words.offsets) / share,
    }
    for n in lengths:
        out[f"coverage_{n}"] = segment_sums(chars * ngrams[n][1],
                                            words.offsets) / share
    return out


def repetition_coverage(docs: DataFrame, doc_id: str = "doc_id",
                        text: str = "text",
                        lengths: tuple[int, ...] = tuple(MAX_COVERAGE),
                        ) -> DataFrame:
    """Measure every row of ``docs``; other columns are not read.

    Returns the id, the counts n_words, word_chars (characters in words),
    n_symbols, n_dup_lines (lines with a word equal to an earlier line),
    n_repeat_words (words in a 3-gram found twice or more), line_coverage and
    coverage_<n> for each length. A null or empty text has zeros everywhere;
    repeated rows and null ids are measured like any other row."""
    columns = list(lengths)
    schema = ", ".join(
        ["doc_id bigint", *(f"{c} bigint" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines",
            "n_repeat_words")), "line_coverage double",
         *(f"coverage_{n} double" for n in columns)])

    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0).cast(pa.int64()),
                **measure(*utf8(batch.column(1)), columns)}

    return map_texts(docs.select(F.col(doc_id).alias("doc_id"),
                                 F.col(text).alias("text")),
                     "text", schema, run)


def repetition_rules(measures: DataFrame) -> DataFrame:
    """Add base_failed (too short, or more than half of the words in
    repeated 3-grams) and kept (base passed and every coverage within its
    limit)."""
    limits = [F.col(f"coverage_{n}") <= most
              for n, most in MAX_COVERAGE.items()]
    within = F.col("line_coverage") <= MAX_LINE_COVERAGE
    for limit in limits:
        within = within & limit
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words")
                 > MAX_REPEAT_WORDS_PERCENT * F.col("n_words")))
    return (measures.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & within))


def repetition_rules_from(spark: SparkSession, base: str) -> DataFrame:
    """The rules applied to every document of the ``documents`` table."""
    docs = spark.read.parquet(table_path(base, "documents"))
    return repetition_rules(repetition_coverage(docs))
