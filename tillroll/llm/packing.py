"""Best-fit packing of documents into training sequences.

Documents become token ids, are cut only when longer than a sequence, and are
laid into as few sequences as possible. Each sequence is filled by minimum bin
slack: it starts with the longest piece left, and a subset-sum table over the
lengths still available finds the fullest way to use the remaining room.

Only lengths matter for that, and there are at most as many as a sequence has
tokens. So the plan is made on a histogram of bounded size: a combination is
found once and repeated while its lengths last. The pieces, of which there may
be billions, are numbered within their length by Spark and look their place
up in the plan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.arrays import lower_ascii, text_slices, utf8, words_of
from tillroll.llm.near_duplicates import spelling_hashes
from tillroll.operators.lineage import materialise
from tillroll.sources.tables import table_path

CAPACITY = 4096
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
SEPARATOR = "<|startoftext|>"
CACHED_WORDS = 1_000_000
STOPS = np.frombuffer(b".,;:!?#$%&*", np.uint8)


class WordTokens:
    """Token ids of words, each different word encoded once.

    The vocabulary never joins characters across white space, so a text's ids
    are its words' ids in order. Nor does it join a letter to a full stop and
    the like, and it ignores case, so words are looked up without either. New
    words are encoded together, parted by a special token that the vocabulary
    keeps whole. Known words are held in a few flat arrays: as Python objects a
    million of them would take several times the memory for as long as the
    worker process lives."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.token_to_id(SEPARATOR)
        self.clear()

    def clear(self) -> None:
        self.spellings = pa.array([], pa.large_binary())
        self.hashes = np.empty(0, np.uint64)  # sorted
        self.rows = np.empty(0, np.int32)  # the spelling of each hash
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def find(self, spellings: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The row of each spelling, or -1 where it is not known. Spellings
        are compared in full, so an equal hash alone never counts."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        place = np.searchsorted(self.hashes, hashes)
        rows = self.rows[np.minimum(place, len(self.rows) - 1)]
        same = pc.equal(self.spellings.take(pa.array(rows)), spellings)
        return np.where(same.to_numpy(zero_copy_only=False), rows, -1)

    def learn(self, spellings: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Encode new words and return their rows."""
        words = spellings.to_pylist()
        is_odd = np.array([b"<|" in w for w in words], bool)
        order = np.argsort(is_odd, kind="stable")
        plain = [w for w in words if b"<|" not in w]
        odd = [w for w in words if b"<|" in w]
        encode = self.tokenizer.encode_batch_fast
        groups = [plain[i:i + 1000] for i in range(0, len(plain), 1000)]
        texts = [SEPARATOR.join(w.decode() for w in g) for g in groups]
        parts, sizes = [self.ids], [np.diff(self.ends)]
        for group, found in zip(groups, encode(texts,
                                               add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            marks = np.flatnonzero(ids == self.mark)
            parts.append(np.delete(ids, marks))
            sizes.append(np.diff(np.concatenate([[-1], marks, [len(ids)]]))
                         - 1)
        for found in encode([w.decode() for w in odd],
                            add_special_tokens=False) if odd else []:
            parts.append(np.array(found.ids, np.uint32))
            sizes.append(np.array([len(found.ids)]))
        rows = np.empty(len(words), np.int64)
        rows[order] = len(self.spellings) + np.arange(len(words))
        self.spellings = pa.concat_arrays(
            [self.spellings, spellings.take(pa.array(order))])
        known = np.concatenate([self.hashes, hashes])
        sort = np.argsort(known, kind="stable")
        self.hashes = known[sort]
        self.rows = np.concatenate([self.rows, rows.astype(np.int32)])[sort]
        self.ids = np.concatenate(parts)
        self.ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return rows

    def encode(self, data: np.ndarray, offsets: np.ndarray,
               ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each followed by the end id, and the
        n + 1 offsets."""
        breaks = None
        if b"<|" not in data.tobytes():  # special tokens stay as they are
            data = lower_ascii(data)
            letter = (data >= 97) & (data <= 122)
            mark = np.isin(data, STOPS)
            breaks = np.flatnonzero(letter[:-1] & mark[1:]
                                    | mark[:-1] & letter[1:]) + 1
        words = words_of(data, offsets, breaks)
        if len(self.spellings) > CACHED_WORDS:
            self.clear()
        hashes = spelling_hashes(words.spellings)
        found = self.find(words.spellings, hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            found[missing] = self.learn(
                words.spellings.take(pa.array(missing)), hashes[missing])
        rows = found[words.ids]
        sizes = self.ends[rows + 1] - self.ends[rows]
        placed = np.concatenate([[0], np.cumsum(sizes)])
        texts = np.arange(len(offsets) - 1)
        bounds = np.append(placed[words.offsets[:-1]] + texts,
                           placed[-1] + len(texts))
        out = np.full(bounds[-1], END_OF_DOCUMENT, np.uint32)
        source = np.arange(placed[-1]) + np.repeat(self.ends[rows]
                                                   - placed[:-1], sizes)
        within = np.ones(bounds[-1], bool)
        within[bounds[1:] - 1] = False
        out[within] = self.ids[source]
        return out, bounds


_encoders: dict[str, WordTokens] = {}  # one for each worker process


def token_pieces(docs: DataFrame, tokenizer: str,
                 capacity: int = CAPACITY) -> DataFrame:
    """Cut every row of ``docs`` (doc_id, text) into pieces of token ids.

    Returns doc_id, piece (from 0), start (the document's ids before it),
    length and ids (unsigned 32-bit little-endian). A null or empty text is
    the end id alone. ``tokenizer`` is the file of the vocabulary, which must
    be readable on every executor."""
    def run(batches):
        if tokenizer not in _encoders:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _encoders[tokenizer] = WordTokens(tokenizer)
        for batch in text_slices(batches, "text"):
            ids, bounds = _encoders[tokenizer].encode(*utf8(batch.column(1)))
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(owner)) - np.repeat(
                np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[owner] - start, capacity)
            edges = np.append(bounds[:-1][owner] + start, bounds[-1]) * 4
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).cast(pa.int64()).take(
                    pa.array(owner)),
                "piece": pa.array(piece, pa.int32()),
                "start": start, "length": length,
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(owner),
                    [None, pa.py_buffer(edges.astype(np.int32)),
                     pa.py_buffer(ids.astype("<u4"))])})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, "
             "ids binary")


@dataclass
class PackingPlan:
    """Which ranks of each length go where. Row i: pieces of ``length`` from
    rank ``first`` on fill sequences from ``sequence`` on, ``each`` of them
    in one sequence, beginning at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray,
              rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and rank."""
        row = np.searchsorted(self.length * 2 ** 44 + self.first,
                              length * 2 ** 44 + rank, "right") - 1
        ahead = rank - self.first[row]
        each = self.each[row]
        return (self.sequence[row] + ahead // each,
                self.offset[row] + ahead % each * length)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths that fills ``room`` best, by
    subset sums kept as the bits of one integer. Long lengths are preferred;
    short ones are easier to place later."""
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, chunk = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            chunk = min(chunk, left)
            steps.append((length, chunk, reach))
            reach |= reach << (length * chunk) & full
            left -= chunk
            chunk *= 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, chunk, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + chunk
            total -= length * chunk
    return used


def plan_packing(histogram: dict[int, int],
                 capacity: int = CAPACITY) -> PackingPlan:
    """Fill sequences until no length is left."""
    counts = {k: v for k, v in histogram.items() if v}
    taken = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        used = fullest({k: v for k, v in counts.items() if v},
                       capacity - longest)
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in used.items())
        offset = 0
        for length, each in used.items():
            rows.append((length, taken[length], sequence, each, offset))
            offset += length * each
            taken[length] += each * times
            counts[length] -= each * times
            if not counts[length]:
                del counts[length]
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return PackingPlan(*table.T)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces``, which needs
    doc_id, piece and a length from 1 to ``capacity``; other columns pass
    through. Offsets leave no gaps within a sequence."""
    stored = materialise(pieces.withColumn("chunk", F.spark_partition_id()))
    counts = stored.groupBy("length", "chunk").count()
    # At most ``capacity`` rows: one for each length.
    histogram = counts.groupBy("length").agg(F.sum("count").alias("n")) \
        .collect()
    plan = plan_packing({r["length"]: r["n"] for r in histogram}, capacity)
    # A piece's rank within its length: pieces in earlier chunks, then its
    # place in its own chunk. A length shared by a third of all rows is still
    # as many groups as there are chunks.
    earlier = (Window.partitionBy("length").orderBy("chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("length", "chunk", F.coalesce(
        F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "chunk").orderBy("doc_id", "piece")
    ranked = (stored.withColumn("rank", F.row_number().over(inside) - 1)
              .join(before, ["length", "chunk"])
              .withColumn("rank", F.col("rank") + F.col("before"))
              .drop("before", "chunk"))
    names = pieces.columns

    def run(batches):
        for batch in batches:
            sequence, offset = plan.place(
                batch.column("length").to_numpy(),
                batch.column("rank").to_numpy().astype(np.int64))
            columns = {name: batch.column(name) for name in names}
            yield pa.RecordBatch.from_pydict(
                {**columns, "sequence_id": sequence, "offset": offset})

    schema = T.StructType([*pieces.schema.fields,
                           T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked.select(*names, "rank").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Where the pieces of ``docs`` go, with a checksum of their ids."""
    pieces = token_pieces(docs, os.path.join(tokenizer_dir, VOCABULARY))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids"))
                       .drop("ids"))


def packing_from(spark: SparkSession, base: str,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Packing of the whole ``documents`` table. The folder of vocabularies
    defaults to the environment variable TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(table_path(base, "documents")),
                          tokenizer_dir or os.environ["TOKENIZER_DIR"])
