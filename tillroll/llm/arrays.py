"""Texts and words of an Arrow batch as numpy arrays.

The operators that look inside texts run in ``mapInArrow``: a batch's texts
are one block of UTF-8 bytes with offsets, and every step is one numpy pass
over the block instead of a Python loop over documents. Batches are cut to a
few megabytes of text first, so a task's memory does not depend on how long
the documents are (one very long document is a slice of its own).

A word is a longest run of characters other than space and U+0009..U+000D.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its n texts;
    a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = (np.frombuffer(data, np.uint8) if data is not None and data.size
            else np.empty(0, np.uint8))
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], text: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text each, or
    one row where a single text is longer. At the end Arrow gives back memory
    that it holds for reuse, since the worker process lives on."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes,
                                      "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()


def map_texts(df: DataFrame, text: str, schema: str,
              function: Callable[[pa.RecordBatch], dict],
              max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` (a batch to columns by name) to every slice of
    ``df``, keeping the partitioning."""
    def run(batches):
        for part in text_slices(batches, text, max_bytes):
            yield pa.RecordBatch.from_pydict(function(part))
    return df.mapInArrow(run, schema)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring offsets."""
    total = np.zeros((len(values) + 1, *values.shape[1:]),
                     np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scatter integers over 64 bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blanks(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data + 32, data)


def distinct(parts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray,
                                                            pa.Array]:
    """Number the byte strings laid end to end in ``parts``: an id for each
    and the array of different strings the ids point into."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    strings = pa.Array.from_buffers(
        pa.large_binary(), len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(parts))])
    coded = strings.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    offsets: np.ndarray  # words before each text, n + 1 values
    ids: np.ndarray  # number of each word's spelling
    spellings: pa.Array  # the different spellings

    @property
    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1),
                         np.diff(self.offsets))


def words_of(data: np.ndarray, offsets: np.ndarray,
             breaks: np.ndarray | None = None) -> Words:
    """Find and number the words; no word crosses from a text to the next.
    ``breaks`` may name more bytes at which a new word begins."""
    inside = ~blanks(data)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    if breaks is not None:
        borders = np.concatenate([borders, breaks])
    borders = borders[(borders > 0) & (borders < len(data))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    ids, spellings = distinct(data[inside], ends - starts)
    return Words(starts, ends, np.searchsorted(starts, offsets), ids, spellings)


def code_points(data: np.ndarray) -> np.ndarray:
    """True at the first byte of every character."""
    return (data & 0xC0) != 0x80


def letters(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of each spelling in lower case, as bytes end to end with
    n + 1 offsets. Digits, punctuation and other ASCII signs are left out;
    every byte of a longer character counts as a letter."""
    data, offsets = utf8(spellings)
    data = lower_ascii(data)
    after = np.concatenate([[False], data[:-1] == 0xC3])[:len(data)]
    data = np.where(after & (data < 0x9F), data + 32, data)  # À..Þ to à..þ
    keep = ((data >= 97) & (data <= 122)) | (data >= 128)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], kept[offsets]


def is_drawn(wanted: int, count: Column | int, seed: int,
             key: str = "doc_id") -> Column:
    """Whether a row is one of about ``wanted`` of ``count`` rows, decided by
    the 64-bit hash of its ``key``."""
    place = F.xxhash64(key, F.lit(seed)) / F.lit(2.0 ** 64) + 0.5
    return place * count < wanted
