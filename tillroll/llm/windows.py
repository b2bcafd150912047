"""Training windows of nearly equal fill by Karmarkar-Karp differencing.

Documents become token ids of a byte-level vocabulary. A task collects documents
until they fill a group of windows exactly, and shares them out by multiway
differencing: every document begins as a partition with one filled window, and
the two partitions with the largest imbalance are merged again and again, the
fullest window of one with the emptiest of the other. Windows end up nearly
equal with whole documents in them. Only what exceeds a window's capacity is cut
off and moves to one with room, so about every second window costs one cut and
none needs padding, except in the last group of a task, where less than one
window's room is spread over all. The number of windows is the least that holds
all tokens: it rises whenever they exceed the capacity.

Groups are made while a task reads its rows, so memory does not depend on the
table, and no document meets another task.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import blanks, distinct, text_slices, utf8
from tillroll.sources.tables import table_path

CAPACITY = 2048
GROUP_WINDOWS = 128
END_OF_DOCUMENT = 1
VOCABULARY = "byte_bpe_50k"  # .json for tokenizers, .tiktoken with the ranks
# How the vocabulary parts a text before it merges bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
CACHED_PARTS = 1_000_000
STOPS = np.frombuffer(b".,;:!?#$%&*", np.uint8)


class PartTokens:
    """Token ids of texts, each different part of a text encoded once.

    Texts are cut only where the vocabulary parts them anyway: before white
    space, and between an ASCII letter and a full stop or the like."""

    def __init__(self, folder: str):
        import base64

        import tiktoken
        from tokenizers import Tokenizer
        path = os.path.join(folder, VOCABULARY)
        self.tokenizer = Tokenizer.from_file(f"{path}.json")
        with open(f"{path}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(word): int(rank)
                     for word, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            VOCABULARY, pat_str=PATTERN, mergeable_ranks=ranks,
            special_tokens={})
        self.clear()

    def clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def learn(self, parts: list[bytes]) -> None:
        plain = self.encoding.encode_ordinary
        # Only the tokenizer knows special tokens.
        found = [self.tokenizer.encode(p.decode(), add_special_tokens=False).ids
                 if b"<|" in p else plain(p.decode()) for p in parts]
        first = len(self.rows)
        self.rows.update(zip(parts, range(first, first + len(parts))))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(
            (i for ids in found for i in ids), np.uint32, int(sizes.sum()))])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))

    def encode(self, data: np.ndarray, offsets: np.ndarray,
               ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each followed by the end id, and the
        n + 1 offsets."""
        cut = np.zeros(len(data) + 1, bool)
        blank = blanks(data)
        # After a character that may be other white space, nothing is cut.
        near = np.concatenate([np.zeros(2, np.uint8), data])
        other = (near[1:-1] == 0xC2) | np.isin(near[:-2], [0xE1, 0xE2, 0xE3])
        cut[1:-1] = blank[1:] & ~blank[:-1] & ~other[:-1]
        letter = (data | 32 >= 97) & (data | 32 <= 122)
        stop = np.isin(data, STOPS)
        cut[1:-1] |= letter[:-1] & stop[1:] | stop[:-1] & letter[1:]
        cut[offsets] = True
        starts = np.flatnonzero(cut)
        which, spellings = distinct(data, np.diff(starts))
        spellings = spellings.to_pylist()
        if len(self.rows) > CACHED_PARTS:
            self.clear()
        missing = [w for w in spellings if w not in self.rows]
        if missing:
            self.learn(missing)
        rows = np.fromiter(map(self.rows.__getitem__, spellings), np.int64,
                           len(spellings))[which]
        sizes = self.ends[rows + 1] - self.ends[rows]
        placed = np.concatenate([[0], np.cumsum(sizes)])
        bounds = (placed[np.searchsorted(starts, offsets)]
                  + np.arange(len(offsets)))
        out = np.full(bounds[-1], END_OF_DOCUMENT, np.uint32)
        within = np.ones(bounds[-1], bool)
        within[bounds[1:] - 1] = False
        out[within] = self.ids[np.arange(placed[-1]) + np.repeat(
            self.ends[rows] - placed[:-1], sizes)]
        return out, bounds


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of every item, by merging partial partitions.

    A partition holds the fill of each window above its emptiest one, in
    rising order. What the merges did to the windows is replayed backwards."""
    sums = [np.append(np.zeros(windows - 1, np.int64), size) for size in sizes]
    heap = [(-int(size), i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = sums[a] + sums[b][::-1]
        order = np.argsort(both, kind="stable")
        both = both[order] - both[order[0]]
        merges.append((a, b, order))
        sums[a] = sums[b] = None
        heapq.heappush(heap, (-int(both[-1]), len(sums)))
        sums.append(both)
    place = {len(sums) - 1: np.arange(windows)}
    for whole in range(len(sums) - 1, len(sizes) - 1, -1):
        a, b, order = merges[whole - len(sizes)]
        window = np.empty(windows, np.int64)
        window[order] = place.pop(whole)
        place[a], place[b] = window, window[::-1]
    return np.array([place[i][-1] for i in range(len(sizes))], np.int64)


def share_out(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Lay items of at most ``capacity`` tokens into as few windows as hold
    them all. Returns rows (item, start, length, window, offset)."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    window = differencing(sizes, windows)
    order = np.lexsort((-sizes, window))
    size, window = sizes[order], window[order]
    before = np.cumsum(size) - size
    offset = before - before[np.searchsorted(window, window)]
    stays = np.clip(capacity - offset, 0, size)
    # Tokens beyond the capacity are numbered in order, and so is free room.
    extra = size - stays
    begin = np.cumsum(extra) - extra
    fill = np.bincount(window, size, windows).astype(np.int64)
    room = np.maximum(capacity - fill, 0)
    free = np.cumsum(room) - room
    cuts = np.unique(np.concatenate([begin[extra > 0], free[room > 0],
                                     [extra.sum()]]))
    cuts = cuts[cuts <= extra.sum()]
    owner = np.flatnonzero(extra > 0)
    target = np.flatnonzero(room > 0)
    first, length = cuts[:-1], np.diff(cuts)
    item = owner[np.searchsorted(begin[owner], first, "right") - 1] \
        if len(first) else np.empty(0, np.int64)
    to = target[np.searchsorted(free[target], first, "right") - 1] \
        if len(first) else np.empty(0, np.int64)
    kept = np.flatnonzero(stays > 0)
    return np.concatenate([
        np.column_stack([order[kept], np.zeros(len(kept), np.int64),
                         stays[kept], window[kept], offset[kept]]),
        np.column_stack([order[item], stays[item] + first - begin[item],
                         length, to, fill[to] + first - free[to]])])


_encoders: dict[str, PartTokens] = {}  # one for each worker process


def grouped(batches: Iterator[pa.RecordBatch], encoder: PartTokens,
            tokens: int) -> Iterator[list[tuple]]:
    """Documents as (doc_id, tokens of the document, start, ids), in groups of
    exactly ``tokens`` ids; the last group may be smaller."""
    held, total = [], 0
    for batch in text_slices(batches, "text"):
        ids, bounds = encoder.encode(*utf8(batch.column(1)))
        for doc_id, low, high in zip(batch.column(0).to_pylist(), bounds,
                                     bounds[1:]):
            start = int(low)
            while total + high - start >= tokens:
                end = start + tokens - total
                held.append((doc_id, high - low, start - low, ids[start:end]))
                yield held
                held, total, start = [], 0, end
            if start < high:
                held.append((doc_id, high - low, start - low, ids[start:high]))
                total += high - start
    if held:
        yield held


def windowed_pieces(docs: DataFrame, tokenizer_dir: str,
                    capacity: int = CAPACITY) -> DataFrame:
    """Lay the token ids of every row of ``docs`` (doc_id, text) into windows
    of ``capacity`` tokens.

    Returns a row for each piece: doc_id, start (the document's ids before it),
    length, ids (unsigned 32-bit little-endian), doc_tokens, sequence_id and
    offset. A null or empty text is the end id alone. Repeated rows are laid
    out each time. ``tokenizer_dir`` must be readable on every executor."""
    def run(batches):
        if tokenizer_dir not in _encoders:
            _encoders[tokenizer_dir] = PartTokens(tokenizer_dir)
        sequence = TaskContext.get().partitionId() << 40
        for group in grouped(batches, _encoders[tokenizer_dir],
                             GROUP_WINDOWS * capacity):
            # What fills a window alone needs no partner.
            parts = [(i, at, min(capacity, len(ids) - at))
                     for i, (*_, ids) in enumerate(group)
                     for at in range(0, len(ids), capacity)]
            owner, begin, size = np.array(parts, np.int64).T
            full = size == capacity
            rows = [np.column_stack([
                np.flatnonzero(full), np.zeros(full.sum(), np.int64),
                size[full], np.arange(full.sum()),
                np.zeros(full.sum(), np.int64)])]
            if not full.all():
                shared = share_out(size[~full], capacity)
                shared[:, 0] = np.flatnonzero(~full)[shared[:, 0]]
                shared[:, 3] += full.sum()
                rows.append(shared)
            item, start, length, window, offset = np.concatenate(rows).T
            start = start + begin[item]
            doc = owner[item]
            ids = [group[d][3][s:s + n].astype("<u4").tobytes()
                   for d, s, n in zip(doc, start, length)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([group[d][0] for d in doc], pa.int64()),
                "start": start + np.array([group[d][2] for d in doc]),
                "length": length, "ids": pa.array(ids, pa.binary()),
                "doc_tokens": np.array([group[d][1] for d in doc], np.int64),
                "sequence_id": sequence + window, "offset": offset})
            sequence += int(window.max()) + 1

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, start bigint, length bigint, ids binary, "
             "doc_tokens bigint, sequence_id bigint, offset bigint")


def windows_from(spark: SparkSession, base: str,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Windows of the whole ``documents`` table, with a checksum of each
    piece's ids. The folder of vocabularies defaults to TOKENIZER_DIR."""
    pieces = windowed_pieces(
        spark.read.parquet(table_path(base, "documents")),
        tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
