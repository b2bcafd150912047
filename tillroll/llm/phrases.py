"""Collocations: phrases whose words occur together more than apart.

Phrases of two to four words are counted by dynamic itemset counting. The corpus
is stored as shards that are scanned in a circle. A longer phrase becomes active
as soon as the phrase without its last word and the one without its first word
have both been seen often enough, even in the middle of a cycle. It is then
counted in exactly as many scans as there are shards, which is once everywhere.
So all lengths are counted side by side, and almost no rare phrase is counted.

What is active follows from one small table of fixed size: the step at which
the phrases of a hash slot became frequent. A phrase that shares a slot by chance
is counted in vain and falls below the threshold like any rare phrase.

Counting works on hashes. Texts are read once, and only the phrases that can be
reported are spelled. Counts travel as sorted arrays for ranges of hashes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (Words, lower_ascii, mix64, text_slices, utf8,
                                 words_of)
from tillroll.llm.near_duplicates import spelling_hashes
from tillroll.operators.lineage import materialise
from tillroll.session import work_path
from tillroll.sources.tables import table_path

LONGEST = 4  # words of a phrase
LEAST_COUNT = 30
SHARDS = 2
SLOTS = 1 << 24
NEVER = 255  # no phrase of this slot is frequent yet
NO_LANGUAGE = "und"
SLICE = 1 << 20  # bytes of text worked on at once
TASK_PHRASES = 1 << 22  # phrases that a task holds before it adds them up
PART_WORDS = 1 << 20  # words of the corpus for each range of phrase keys
RECENT = 1 << 22  # phrases that a task remembers to have shown
PORTIONS = (0, 1, 8, 64)  # where portions of the corpus begin, in 64ths
COUNTS = "part bigint, length int, start int, phrases binary, counts binary"
# Characters that end a piece; a phrase lies within one. A line break in their
# place parts words as well.
PIECE_ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r",
                                                   np.uint8))


def spoken(docs: DataFrame) -> DataFrame:
    """text, lang (never null) and a hash of lang for every row."""
    lang = F.coalesce(F.col("lang"), F.lit(NO_LANGUAGE))
    return docs.select("text", lang.alias("lang"),
                       F.xxhash64(lang).alias("lang_key"))


def word_stream(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Words]:
    """The words of a batch as 64-bit keys, which tell languages apart, with a
    0 before each piece; the place of each word among them; and the words."""
    data, offsets = utf8(batch.column("text"))
    data = lower_ascii(data).astype(np.uint8)
    ends = PIECE_ENDS[data]
    words = words_of(np.where(ends, 10, data).astype(np.uint8), offsets)
    langs = batch.column("lang_key").to_numpy().astype(np.uint64)
    keys = mix64(spelling_hashes(words.spellings)[words.ids]
                 + langs[words.owners]) | np.uint64(1)
    piece = np.append(0, np.cumsum(ends))[words.starts] + words.owners
    first = np.diff(piece, prepend=-1) > 0
    place = np.arange(len(keys)) + np.cumsum(first)
    stream = np.zeros(len(keys) + int(first.sum()), np.uint64)
    stream[place] = keys
    return stream, place, words


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers with their lowest bytes first, then all second bytes and so
    on, so that the unused high bytes of small numbers compress to nothing."""
    return np.ascontiguousarray(
        numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()


def unpacked(value: pa.Scalar, kind: type) -> np.ndarray:
    """The numbers of type ``kind`` that ``packed`` has written."""
    planes = np.frombuffer(value.as_buffer(), np.uint8).reshape(
        np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).ravel().view(kind)


def store_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Write the word streams of ``docs`` as ``shards`` parts.

    A row holds a slice of the corpus: ``keys`` and ``words`` are its different
    words, ``key_langs`` their languages as places in ``langs``, ``ids`` the
    stream as places in ``keys``, ``sizes`` the words of each language, and
    ``draw`` a random number below 64."""
    def run(batches):
        turn = 0
        for batch in text_slices(batches, "text", SLICE):
            stream, place, words = word_stream(batch)
            langs = batch.column("lang").dictionary_encode()
            lang_of = langs.indices.to_numpy().astype(np.int32)
            keys, first, ids = np.unique(stream, return_index=True,
                                         return_inverse=True)
            number = np.full(len(stream), -1)
            number[place] = np.arange(len(place))
            number = number[first]  # -1 for what separates pieces
            known = number >= 0
            key_langs = np.zeros(len(keys), np.int32)
            key_langs[known] = lang_of[words.owners[number[known]]]
            spelled = np.zeros(len(keys), np.int64)
            spelled[known] = words.ids[number[known]]
            sizes = np.bincount(lang_of, np.diff(words.offsets),
                                len(langs.dictionary)).astype(np.int64)
            places = packed(ids.astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([turn % shards], pa.int32()),
                "draw": pa.array([zlib.crc32(places) % PORTIONS[-1]],
                                 pa.int32()),
                "ids": pa.array([places], pa.binary()),
                "keys": pa.array([packed(keys)], pa.binary()),
                "key_langs": pa.array([packed(key_langs)], pa.binary()),
                "words": one_list(words.spellings.take(
                    pa.array(spelled, mask=~known)).cast(pa.binary())),
                "langs": one_list(langs.dictionary.cast(pa.string())),
                "sizes": one_list(pa.array(sizes))})
            turn += 1

    schema = ("shard int, draw int, ids binary, keys binary, "
              "key_langs binary, words array<binary>, langs array<string>, sizes array<bigint>")
    path = work_path(docs.sparkSession, "word-streams")
    spoken(docs).mapInArrow(run, schema).write.partitionBy("shard") \
        .option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def one_list(values: pa.Array) -> pa.ListArray:
    """A column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()),
                                    values)


def streams_in(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The stream of every slice, its places in ``keys``, and ``keys``."""
    for ids, keys in zip(batch.column("ids"), batch.column("keys")):
        ids, keys = unpacked(ids, np.int32), unpacked(keys, np.uint64)
        yield keys[ids], ids, keys


def phrases_in(stream: np.ndarray, longest: int = LONGEST,
               ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length its phrases' keys by first word, and which of them lie
    within a piece."""
    keys, whole = stream, stream != 0
    for length in range(1, longest + 1):
        yield length, keys, whole
        keys = mix64(keys[:-1] * np.uint64(3) + stream[length:])
        whole = whole[:-1] & (stream[length:] != 0)


def share_slots(spark: SparkSession, slots: np.ndarray) -> Broadcast:
    """Send a table of slots to all tasks. Most slots are alike, so it is
    compressed: every executor stores what is sent on its disk."""
    return spark.sparkContext.broadcast(zstandard.compress(slots.tobytes()))


def shared_slots(shared: Broadcast, kind: type) -> np.ndarray:
    """The table that ``share_slots`` has sent."""
    return np.frombuffer(zstandard.decompress(shared.value), kind)


def active_phrases(stream: np.ndarray, since: np.ndarray, step: int,
                   shards: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(length, start, keys) of the phrases that are counted in this step:
    those active for fewer steps than there are shards."""
    start = np.zeros(len(stream), np.uint8)
    for length, keys, whole in phrases_in(stream):
        active = whole & (start <= step) & (start + shards > step)
        for begun in np.unique(start[active]):
            yield length, int(begun), keys[active & (start == begun)]
        known = since[keys & np.uint64(SLOTS - 1)]
        start = np.maximum(known[:-1], known[1:])


def scan_shard(streams: DataFrame, since, step: int, shards: int,
               parts: int) -> DataFrame:
    """Counts of the shard whose turn it is. A row holds the counts of one
    length and start for one of ``parts`` equal ranges of phrase keys."""
    def add_up(found):
        for (length, start), lists in found.items():
            keys, counts = np.unique(np.concatenate(lists), return_counts=True)
            part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            own, cuts = np.unique(part, return_index=True)
            yield pa.RecordBatch.from_pydict({
                "part": own.astype(np.int64),
                "length": np.full(len(own), length, np.int32),
                "start": np.full(len(own), start, np.int32),
                **packed_counts(np.split(keys, cuts[1:]),
                                np.split(counts, cuts[1:]))})

    def run(batches):
        begun = shared_slots(since, np.uint8)
        found, size = defaultdict(list), 0
        for batch in batches:
            for stream, _, _ in streams_in(batch):
                for length, start, keys in active_phrases(
                        stream, begun, step, shards):
                    found[length, start].append(keys)
                    size += len(keys)
                if size > TASK_PHRASES:
                    yield from add_up(found)
                    found, size = defaultdict(list), 0
        yield from add_up(found)

    return (streams.where(F.col("shard") == step % shards)
            .select("ids", "keys").mapInArrow(run, COUNTS))


def packed_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> dict:
    """Columns with one row for each array of sorted ``keys``."""
    return {"phrases": pa.array([packed(np.diff(k, prepend=np.uint64(0)))
                                 for k in keys], pa.binary()),
            "counts": pa.array([packed(n.astype(np.int64)) for n in counts],
                               pa.binary())}


def merge_counts(counts: DataFrame, least: int, last_start: int) -> DataFrame:
    """Add up the counts of each phrase. ``frequent`` lists those that occur
    ``least`` times; counts that began at ``last_start`` or before are complete,
    and nothing else is kept of them."""
    def run(group: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(unpacked(v, np.uint64))
                               for v in group["phrases"]])
        n = np.concatenate([unpacked(v, np.int64) for v in group["counts"]])
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, n = keys[first], np.add.reduceat(n, first)
        often = n >= least
        out = group.select(["part", "length", "start"]).slice(0, 1).to_pydict()
        if out["start"][0] <= last_start:
            kept = packed_counts([keys[:0]], [n[:0]])
        else:
            kept = packed_counts([keys], [n])
        return pa.table({
            "part": pa.array(out["part"], pa.int64()),
            "length": pa.array(out["length"], pa.int32()),
            "start": pa.array(out["start"], pa.int32()), **kept,
            "frequent": one_list(pa.StructArray.from_arrays(
                [pa.array(keys[often].view(np.int64)), pa.array(n[often])],
                ["phrase", "n"]))})

    return counts.groupBy("part", "length", "start").applyInArrow(
        run, COUNTS + ", frequent array<struct<phrase: bigint, n: bigint>>")


def slots_of(phrases: DataFrame) -> np.ndarray:
    """Which hash slots hold one of ``phrases``. What reaches the driver is a
    bitmap of fixed size, fetched in one job."""
    slot = F.pmod("phrase", F.lit(SLOTS))
    found = np.zeros(SLOTS, bool)
    wide = 1 << 15  # bits of one bitmap
    for row in (phrases.groupBy(F.floor(slot / wide).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(
                    slot + 1)).alias("bits"))).collect():
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8),
                             bitorder="little")
        found[row["part"] * wide:(row["part"] + 1) * wide] = bits
    return found


def frequent_phrases(streams: DataFrame, least: int = LEAST_COUNT,
                     shards: int = SHARDS) -> DataFrame:
    """phrase, length and n of every phrase that occurs ``least`` times."""
    spark = streams.sparkSession
    total = streams.agg(F.sum(F.aggregate(
        "sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0]
    parts = (total or 0) // PART_WORDS + 1
    since, step = np.full(SLOTS, NEVER, np.uint8), 0
    # Counts of the phrases that have not yet met every shard.
    counted, done = None, []
    while step == 0 or (since[since != NEVER] + shards > step).any() \
            or step < shards:
        shared = share_slots(spark, since)
        seen = scan_shard(streams, shared, step, shards, parts)
        if counted is not None:
            seen = seen.unionByName(counted)
        last_start = step - shards + 1
        merged = materialise(merge_counts(seen, least, last_start))
        frequent = merged.select("length", "start", F.inline("frequent"))
        done.append(frequent.where(F.col("start") <= last_start))
        counted = merged.where(F.col("start") > last_start).drop("frequent")
        reached = slots_of(frequent.where(F.col("length") < LONGEST))
        step += 1
        since = np.where(reached & (since == NEVER), step,
                         since).astype(np.uint8)
        shared.unpersist()
    return reduce(DataFrame.unionByName, done).select("phrase", "length", "n")


def show_phrases(streams: DataFrame, wanted: DataFrame) -> DataFrame:
    """phrase, lang and the keys of the ``words`` of every phrase in ``wanted``
    that occurs in ``streams``. Few of them come more than once from a task."""
    shared = share_slots(streams.sparkSession, slots_of(wanted))

    def run(batches):
        slots = shared_slots(shared, bool)
        shown = np.zeros(RECENT, np.uint64)  # the last phrase in each place
        for batch in batches:
            for row, (stream, ids, _) in enumerate(streams_in(batch)):
                langs = batch.column("langs")[row].values
                lang_of = unpacked(batch.column("key_langs")[row], np.int32)
                for length, keys, whole in phrases_in(stream):
                    if length == 1:
                        continue
                    at = np.flatnonzero(
                        whole & slots[keys & np.uint64(SLOTS - 1)])
                    place = keys[at] & np.uint64(RECENT - 1)
                    at = at[shown[place] != keys[at]]
                    own, first = np.unique(keys[at], return_index=True)
                    at = at[first]
                    shown[own & np.uint64(RECENT - 1)] = own
                    words = np.stack([stream[at + i] for i in range(length)], 1)
                    yield pa.RecordBatch.from_pydict({
                        "phrase": own.view(np.int64),
                        "lang": langs.take(pa.array(lang_of[ids[at]])),
                        "words": pa.ListArray.from_arrays(
                            pa.array(np.arange(len(at) + 1) * length,
                                     pa.int32()),
                            pa.array(words.ravel().view(np.int64)))})

    return (streams.select("ids", "keys", "key_langs", "langs")
            .mapInArrow(run, "phrase bigint, lang string, words array<bigint>")
            .dropDuplicates(["phrase"]))


def phrase_words(streams: DataFrame, frequent: DataFrame) -> DataFrame:
    """phrase, lang, n and the keys of the ``words`` of every phrase of two
    words or more in ``frequent``.

    One occurrence of each is enough. Most are met in a small portion of the
    corpus, and the larger portions are searched only for the others, so that
    frequent phrases are not sent by every task."""
    missing = frequent.where("length > 1").select("phrase", "n")
    found = []
    for low, high in zip(PORTIONS, PORTIONS[1:]):
        some = streams.where((F.col("draw") >= low) & (F.col("draw") < high))
        merged = materialise(missing.join(show_phrases(some, missing),
                                          "phrase", "left"))
        found.append(merged.where(F.col("words").isNotNull()))
        missing = merged.where(F.col("words").isNull()).select("phrase", "n")
    return reduce(DataFrame.unionByName, found)


def with_parts(phrases: DataFrame) -> DataFrame:
    """Add the keys of each phrase's parts: ``firsts`` and ``rests`` are what a
    cut after each word leaves, ``inner`` the shorter phrases of two words or
    more inside it."""
    def run(batches):
        for batch in batches:
            lists = batch.column("words")
            sizes = np.diff(lists.offsets.to_numpy())
            for length in np.unique(sizes):
                some = batch.filter(pa.array(sizes == length))
                words = (some.column("words").flatten().to_numpy()
                         .view(np.uint64).reshape(-1, length))
                # Words of different phrases meet here too; those are skipped.
                keys = [k for _, k, _ in phrases_in(words.ravel(), int(length))]
                at = np.arange(len(words)) * length
                part = lambda n, i: keys[n - 1][at + i].view(np.int64)
                parts = {
                    "firsts": [part(k, 0) for k in range(1, length)],
                    "rests": [part(length - k, k) for k in range(1, length)],
                    "inner": [part(n, i) for n in range(2, length)
                              for i in range(length - n + 1)]}
                yield pa.RecordBatch.from_pydict({
                    **{c: some.column(c) for c in batch.schema.names},
                    **{k: pa.ListArray.from_arrays(
                        pa.array(np.arange(len(at) + 1) * len(v), pa.int32()),
                        pa.array(np.stack(v, 1).ravel() if v else
                                 np.empty(0, np.int64)))
                       for k, v in parts.items()}})

    return phrases.select("phrase", "lang", "n", "words").mapInArrow(
        run, "phrase bigint, lang string, n bigint, words array<bigint>, "
             "firsts array<bigint>, rests array<bigint>, inner array<bigint>")


def spelled(streams: DataFrame, phrases: DataFrame) -> DataFrame:
    """phrase and its ``text`` for every row of ``phrases`` (phrase, words)."""
    places = phrases.select("phrase", F.posexplode("words").alias("at", "key"))
    shared = share_slots(streams.sparkSession, slots_of(
        places.select(F.col("key").alias("phrase"))))

    def run(batches):
        wanted = shared_slots(shared, bool)
        told = np.zeros(RECENT, np.uint64)  # the last word in each place
        for batch in batches:
            for value, words in zip(batch.column("keys"),
                                    batch.column("words")):
                keys = unpacked(value, np.uint64)
                at = np.flatnonzero(wanted[keys & np.uint64(SLOTS - 1)]
                                    & (told[keys & np.uint64(RECENT - 1)]
                                       != keys))
                told[keys[at] & np.uint64(RECENT - 1)] = keys[at]
                yield pa.RecordBatch.from_pydict({
                    "key": keys[at].view(np.int64),
                    "word": words.values.take(pa.array(at))})

    words = (streams.select("keys", "words")
             .mapInArrow(run, "key bigint, word binary")
             .dropDuplicates(["key"]))
    in_order = F.array_sort(F.collect_list(F.struct(
        "at", F.col("word").cast("string").alias("word"))))
    return (places.join(words, "key").groupBy("phrase")
            .agg(F.concat_ws(" ", in_order["word"]).alias("text")))


def collocations(docs: DataFrame, least: int = LEAST_COUNT,
                 most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of every language of ``docs`` (text, lang).

    A phrase found a times is cut in two parts found l and r times, and scores
    2,000,000 a / (l + r), rounded down, at the cut where this is lowest. One
    that nearly always (80 %) occurs inside a longer phrase is left out. Null
    texts are empty, and a null lang is ``und``. Repeated rows count each time.

    Returns lang, rank from 1, phrase, a, l, r, n (words of the language) and
    score; ties go to the more frequent phrase, then by bytes."""
    streams = store_shards(docs, SHARDS)
    frequent = materialise(frequent_phrases(streams, least))
    found = materialise(with_parts(phrase_words(streams, frequent)))
    counts = frequent.select("phrase", "n")
    covered = (found.select(F.explode("inner").alias("phrase"),
                            F.col("n").alias("longer"))
               .groupBy("phrase").agg(F.max("longer").alias("longer")))
    alone = (found.join(covered, "phrase", "left")
             .where(F.col("longer").isNull()
                    | (F.col("longer").cast("decimal(20,0)") * 5
                       < F.col("n").cast("decimal(20,0)") * 4)))
    cuts = alone.select("phrase", "lang", "words", F.col("n").alias("a"),
                        F.posexplode(F.arrays_zip("firsts", "rests"))
                        .alias("cut", "ends"))
    scored = (cuts.join(counts.toDF("first", "l"),
                        F.col("ends.firsts") == F.col("first"))
              .join(counts.toDF("rest", "r"),
                    F.col("ends.rests") == F.col("rest"))
              .withColumn("score", F.expr(
                  "cast(a as decimal(20,0)) * 2000000 div (l + r)")))
    lowest = (scored.groupBy("phrase", "lang", "words", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
              .select("phrase", "lang", "words", "a", "low.l", "low.r",
                      "low.score"))
    # Only phrases that can be among the best are spelled, ties included.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    ahead = materialise(lowest.withColumn("place", F.rank().over(best))
                        .where(F.col("place") <= most))
    sizes = (streams.select(F.explode(F.arrays_zip("langs", "sizes"))
                            .alias("part"))
             .groupBy(F.col("part.langs").alias("lang"))
             .agg(F.sum("part.sizes").alias("n")))
    final = Window.partitionBy("lang").orderBy(
        F.desc("score"), F.desc("a"), "text")
    return (ahead.join(spelled(streams, ahead), "phrase")
            .withColumn("rank", F.row_number().over(final))
            .where(F.col("rank") <= most).join(sizes, "lang")
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "l",
                    "r", "n", "score"))


def collocations_from(spark: SparkSession, base: str) -> DataFrame:
    """The best collocations of each language of the ``documents`` table."""
    return collocations(spark.read.parquet(table_path(base, "documents")))
