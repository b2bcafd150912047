"""Removing passages that repeat across documents, by merged suffix orders.

Every string of 50 bytes that also starts in a document with a smaller id is
removed. Where such strings are is found in three steps.

1. Each 50-byte window names an anchor inside itself: its 24-byte gram with
   the smallest hash. Equal windows name equal anchors, so only windows whose
   anchor occurs in several documents can repeat; the rest of the text is left
   behind.
2. The windows of such anchors, a few dozen bytes of text each, are gathered by
   anchor. Every shard of them is put into the order of its suffixes and kept
   as a Burrows-Wheeler transform.
3. The shards' transforms are merged without sorting suffixes again. The merged
   order is first a guess (one shard after the other) and is refined in
   rounds: each round reads the symbols before all suffixes in the current
   order and distributes the suffixes by them, after which the order is right
   for four bytes more. Suffixes that no round has told apart when 50 bytes are
   done form an interval: one repeated string.

Whatever a slice of documents can decide on its own is decided there, so a
passage that a third of all documents share is sent once for each slice.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import distinct, mix64, text_slices, utf8
from tillroll.sources.tables import table_path

LENGTH = 50
GRAM = 24
BLOCK = 1 << 16  # windows worked on at a time, to stay in the processor cache
SHARDS = 4  # merged at once in a task, none smaller than SHARD_BYTES
SHARD_BYTES = 1 << 16
MERGED_BYTES = 1 << 20  # passages compared at once, whole anchors
GROUP_BYTES = 32 << 20  # text for each group of anchors
END = 255  # ends a string; no UTF-8 text holds this byte


def anchored_windows(data: np.ndarray, offsets: np.ndarray,
                     size: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: (text, first window,
    last window, anchor's hash). Texts under 50 bytes have none. Anchors have
    ``size`` bytes, a multiple of eight."""
    none = np.empty(0, np.int64)
    windows = len(data) - LENGTH + 1
    if windows < 1:
        return none, none, none, none.astype(np.uint64)
    data = np.ascontiguousarray(data)
    anchor = np.concatenate([
        low + _anchor_places(data[low:low + BLOCK + LENGTH - 1], size)
        for low in range(0, windows, BLOCK)])
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32),
                     np.diff(offsets))[:windows]
    change = np.ones(windows, bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(change)
    text = text[first].astype(np.int64)
    last = np.minimum(np.append(first[1:], windows) - 1,
                      offsets[1:][text] - LENGTH)
    inside = last >= first  # windows that cross into the next text are none
    text, first, last = text[inside], first[inside], last[inside]
    grams = data[anchor[first][:, None] + np.arange(size)].view(np.uint64)
    return text, first, last, mix64(_mixed_gram(grams.T))


def _mixed_gram(words: list[np.ndarray]) -> np.ndarray:
    """One hash of grams given as their consecutive 8-byte words."""
    out = words[0] * np.uint64(0x9E3779B97F4A7C15)
    for word in words[1:]:
        out = (out ^ word) * np.uint64(0xC2B2AE3D27D4EB4F)
    return out


def _anchor_places(data: np.ndarray, size: int) -> np.ndarray:
    """Where in ``data`` the anchor of every window is."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    count = len(data) - size + 1
    gram = _mixed_gram([eight[k:k + count] for k in range(0, size, 8)])
    # The low six bits say how far the gram is from the window's start, so of
    # equal hashes the first one wins.
    low = (gram >> np.uint64(32)).astype(np.uint32) & np.uint32(2 ** 32 - 64)
    width, grams = 1, LENGTH - size + 1
    while width < grams:
        step = min(width, grams - width)
        low = np.minimum(low[:-step], low[step:] + np.uint32(step))
        width += step
    return np.arange(len(low)) + (low & np.uint32(63))


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Order of all rotations of ``text``, by doubling the compared length."""
    size = len(text)
    around = np.concatenate([text, np.resize(text, 8)])
    keys = np.zeros(size, np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | around[k:k + size]
    length = 8
    while True:
        order = np.argsort(keys)
        ranked = keys[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        if rank[order[-1]] == size - 1 or length >= 2 * size:
            return order
        keys = rank * size + np.roll(rank, -length % size)
        length *= 2


def merged_intervals(shards: list[np.ndarray],
                     depth: int = LENGTH) -> list[np.ndarray]:
    """For every byte of every shard, the interval of the merged suffix order
    it starts in; suffixes are in one interval when they agree on ``depth``
    bytes.

    ``source`` is the merged order: which shard each suffix comes from. A
    shard's suffixes are always in its own order, so that says all."""
    orders = [suffix_order(text) for text in shards]
    # The four bytes before every suffix, in the upper half of a number.
    symbols = [sum(text[(order - k) % len(text)].astype(np.uint64)
                   << np.uint64(24 + 8 * k) for k in range(1, 5))
               for text, order in zip(shards, orders)]
    source = np.repeat(np.arange(len(shards), dtype=np.uint8),
                       [len(text) for text in shards])
    place = np.arange(len(source), dtype=np.uint64)
    interval = np.zeros(len(source), np.int32)
    current = np.empty(len(source), np.uint64)
    change = np.zeros(len(source), bool)
    for done in range(0, depth, 4):
        width = min(4, depth - done)
        for number, own in enumerate(symbols):
            current[source == number] = own
        current &= np.uint64((1 << 32 + 8 * width) - (1 << 32))
        # Sorting symbol and place as one number keeps equal symbols in order.
        current |= place
        current.sort()
        order = (current & np.uint64(2 ** 32 - 1)).astype(np.int64)
        symbol, before = current >> np.uint64(32), interval[order]
        source = source[order]
        change[1:] = (symbol[1:] != symbol[:-1]) | (before[1:] != before[:-1])
        interval = np.cumsum(change, dtype=np.int32)
    out = []
    for number, order in enumerate(orders):
        found = np.empty(len(order), np.int32)
        found[order] = interval[source == number]
        out.append(found)
    return out


def repeated_windows(passages: pa.Array, doc_ids: np.ndarray,
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Of different passages, each known from a smallest document, the windows
    (passage, offset) that also occur in a smaller document."""
    data, offsets = utf8(passages)
    sizes = np.diff(offsets)
    shard = np.cumsum(sizes) // max(SHARD_BYTES, sizes.sum() // SHARDS)
    cuts = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(sizes))
    texts, places = [], np.empty(len(sizes), np.int64)
    done = 0
    for low, high in zip(cuts[:-1], cuts[1:]):
        begins = offsets[low:high] - offsets[low] + np.arange(high - low)
        text = np.full(sizes[low:high].sum() + high - low, END, np.uint8)
        within = np.ones(len(text), bool)
        within[begins + sizes[low:high]] = False
        text[within] = data[offsets[low]:offsets[high]]
        texts.append(np.append(text, np.full(2 - len(text) % 2, END,
                                             np.uint8)))
        places[low:high] = begins + done
        done += len(texts[-1])
    interval = np.concatenate(merged_intervals(texts))
    windows = sizes - LENGTH + 1
    passage = np.repeat(np.arange(len(sizes)), windows)
    offset = np.arange(len(passage)) - np.repeat(np.cumsum(windows) - windows,
                                                 windows)
    interval = interval[places[passage] + offset]
    order = np.lexsort((doc_ids[passage], interval))
    begins = np.flatnonzero(np.diff(interval[order], prepend=-1))
    least = np.empty(len(order), np.int64)
    least[order] = np.repeat(doc_ids[passage][order][begins],
                             np.diff(np.append(begins, len(order))))
    again = least < doc_ids[passage]
    return passage[again], offset[again]


def repeated_by_anchor(passages: pa.Array, doc_ids: np.ndarray,
                       anchors: np.ndarray, size: int = GRAM,
                       ) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`repeated_windows`, for passages of many anchors of ``size``
    bytes. Equal windows have equal anchors, so a few anchors at a time are
    compared. An anchor with more passages than that is told apart further by
    longer anchors."""
    order = np.argsort(anchors, kind="stable")
    anchors = anchors[order]
    begins = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    begins = np.append(begins, len(order))
    before = np.append(0, np.cumsum(
        pc.binary_length(passages).to_numpy()[order]))[begins]
    found, low = [], 0
    while low < len(before) - 1:
        high = max(low + 1, int(np.searchsorted(
            before, before[low] + MERGED_BYTES, "right")) - 1)
        some = order[begins[low]:begins[high]]
        portion = passages.take(pa.array(some)), doc_ids[some]
        if before[high] - before[low] > MERGED_BYTES and size + 8 < LENGTH:
            which, offset = _repeated_by_longer_anchor(*portion, size + 8)
        else:
            which, offset = repeated_windows(*portion)
        found.append((some[which], offset))
        low = high
    return tuple(map(np.concatenate, zip(*found)))


def _repeated_by_longer_anchor(passages: pa.Array, doc_ids: np.ndarray,
                               size: int) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`repeated_windows`, comparing only windows that share an anchor
    of ``size`` bytes."""
    runs, done = [], 0
    for batch in text_slices([pa.record_batch([passages], ["text"])], "text",
                             MERGED_BYTES):
        data, offsets = utf8(batch.column("text"))
        text, first, last, anchor = anchored_windows(data, offsets, size)
        runs.append((text + done, first - offsets[text], last - first + LENGTH,
                     anchor))
        done += batch.num_rows
    text, start, sizes, anchor = map(np.concatenate, zip(*runs))
    shared = pd.Series(anchor).duplicated(keep=False).to_numpy()
    text, start, sizes, anchor = (x[shared] for x in
                                  (text, start, sizes, anchor))
    data, offsets = utf8(passages)
    portions = int(sizes.sum()) // (4 * MERGED_BYTES) + 1
    portion = anchor % np.uint64(portions)
    found = []
    for number in range(portions):
        some = np.flatnonzero(portion == number)
        which, begin, end = repeated_parts(
            data[_ranges(offsets[text[some]] + start[some], sizes[some])],
            sizes[some], doc_ids[text[some]], anchor[some], size)
        windows = end - begin - LENGTH + 1
        found.append((np.repeat(text[some[which]], windows),
                      _ranges(start[some[which]] + begin, windows)))
    return tuple(map(np.concatenate, zip(*found)))


def repeated_parts(data: np.ndarray, sizes: np.ndarray, doc_ids: np.ndarray,
                   anchors: np.ndarray, size: int = GRAM,
                   ) -> tuple[np.ndarray, ...]:
    """Of passages laid end to end in ``data``, each with its document and its
    anchor of ``size`` bytes, what also occurs in a smaller document: (passage,
    begin, end)."""
    passage, strings = distinct(data, sizes)
    least = _least(passage, doc_ids)
    # Documents after the first with the very same passage lose all of it.
    again = np.flatnonzero(doc_ids > least[passage])
    found = [(again, np.zeros(len(again), np.int64), sizes[again])]
    # The others are compared where an anchor stands in different passages.
    lead = np.flatnonzero(doc_ids == least[passage])
    lead = lead[np.argsort(passage[lead], kind="stable")]
    places = np.searchsorted(passage[lead], np.arange(len(least) + 1))
    several = np.flatnonzero(pd.Series(anchors[lead[places[:-1]]])
                             .duplicated(keep=False))
    if len(several):
        which, offset = repeated_by_anchor(
            strings.take(pa.array(several)), least[several],
            anchors[lead[places[several]]], size)
        # The first document may hold the passage at several places.
        which = several[which]
        times = places[which + 1] - places[which]
        begin = np.repeat(offset, times)
        found.append((lead[_ranges(places[which], times)], begin,
                      begin + LENGTH))
    return tuple(map(np.concatenate, zip(*found)))


def _packed(keys: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """The different keys in order, and for each key one binary of its values
    of every column. ``keys`` are sorted."""
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    edges = np.append(begins, len(keys))
    out = [pa.array(keys[begins])]
    for values in columns:
        width = values.itemsize * int(np.prod(values.shape[1:]))
        out.append(pa.Array.from_buffers(
            pa.binary(), len(begins),
            [None, pa.py_buffer((edges * width).astype(np.int32)),
             pa.py_buffer(np.ascontiguousarray(values))]))
    return out


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), kind)


def _compressed(column: pa.Array) -> pa.Array:
    """Every value as a Zstandard frame. Passages overlap and repeat words, so
    this takes far less of the shuffle than Spark's fast block codec does."""
    compressor = zstandard.ZstdCompressor()
    return pa.array([compressor.compress(value) for value in
                     column.to_pylist()], pa.binary())


def _decompressed(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    return np.frombuffer(b"".join(map(decompressor.decompress,
                                      column.to_pylist())), kind)


def united(row: np.ndarray, begin: np.ndarray, end: np.ndarray,
           ) -> tuple[np.ndarray, ...]:
    """Spans without overlaps: those of a row that overlap or touch become
    one. Returned in order of row and place."""
    order = np.lexsort((begin, row))
    row, begin, end = row[order], begin[order], end[order]
    number = np.cumsum(np.append(0, row[1:] != row[:-1])[:len(row)])
    # Rows lie apart on one line, so one running maximum serves all of them.
    reach = np.maximum.accumulate((number << 40) + end)
    new = np.append(True, (number[1:] << 40) + begin[1:] > reach[:-1])
    first = np.flatnonzero(new[:len(row)])
    last = np.append(first[1:], len(row))[:len(first)] - 1
    return row[first], begin[first], reach[last] & (2 ** 40 - 1)


def _parted(row: np.ndarray, begin: np.ndarray, end: np.ndarray,
            parts: int) -> list[pa.Array]:
    """United spans, packed by the part their row belongs to: the parts, the
    row of every span and its begin and end."""
    row, begin, end = united(row, begin, end)
    part = (row % parts).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return _packed(part[order], row[order],
                   np.column_stack([begin, end])[order].astype(np.uint32))


def _united_rows(table: pa.Table) -> pa.Table:
    """All spans of a part, as one value for every row."""
    begin, end = _unpacked(table.column("spans"), np.uint32).reshape(-1, 2) \
        .T.astype(np.int64)
    row, begin, end = united(_unpacked(table.column("rows"), np.int64), begin,
                             end)
    row, spans = _packed(row, np.column_stack([begin, end]))
    return pa.table({"__row": row, "__spans": spans})


def _rows(schema: pa.Schema, **columns: pa.Array) -> pa.RecordBatch:
    """A batch in which columns that are not given are null."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [columns[f.name].cast(f.type) if f.name in columns
         else pa.nulls(size, f.type) for f in schema], schema=schema)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "bigint", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


ANCHORS = pa.schema([("bucket", pa.int32()), ("texts", pa.binary()),
                     ("askers", pa.binary()), ("anchors", pa.binary())])
PASSAGES = pa.schema([("bucket", pa.int32()), ("rows", pa.binary()),
                      ("spans", pa.binary()), ("owners", pa.binary()),
                      ("facts", pa.binary()), ("text", pa.binary())])


def _codes(anchor: np.ndarray) -> np.ndarray:
    """Half of each hash; with the bucket it tells anchors apart, and a
    mistake only lets a few more windows through to the exact comparison."""
    return (anchor >> np.uint64(32)).astype(np.uint32)


def _by_text(bucket: np.ndarray, row: np.ndarray, codes: np.ndarray,
             ) -> list[pa.Array]:
    """Anchors packed by bucket: the buckets, every text in them with its
    number of anchors, and the anchors."""
    order = np.lexsort((row, bucket))
    bucket, row, codes = bucket[order], row[order], codes[order]
    begins = np.flatnonzero(np.append(
        True, (np.diff(bucket) != 0) | (np.diff(row) != 0))[:len(row)])
    counts = np.diff(np.append(begins, len(row)))
    key, found = _packed(bucket, codes)
    _, texts = _packed(bucket[begins], np.column_stack([row[begins], counts]))
    return [key, texts, found]


def _texts_and_anchors(texts: pa.ChunkedArray, anchors: pa.ChunkedArray,
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The text of every anchor, and the anchors."""
    rows, counts = _unpacked(texts, np.int64).reshape(-1, 2).T
    return np.repeat(rows, counts), _unpacked(anchors, np.uint32)


def _anchors(rows: DataFrame, buckets: int) -> DataFrame:
    """Step 1 on every slice. Some rows ask whether anchors occur in other
    slices, naming one text for each (``askers``); the others say which anchors
    of a text occur in another text of its slice (``texts``)."""
    def run(batches):
        for batch in text_slices(batches, "text"):
            keys = batch.column("row").to_numpy()
            text, _, _, anchor = anchored_windows(*utf8(batch.column("text")))
            pairs = pd.DataFrame({"anchor": anchor, "text": text}) \
                .drop_duplicates()
            shared = pairs[pairs["anchor"].duplicated(keep=False)]
            row = keys[shared["text"].to_numpy()]
            part, texts, found = _by_text(row % buckets, row,
                                          _codes(shared["anchor"].to_numpy()))
            yield _rows(ANCHORS, bucket=part, texts=texts, anchors=found)
            asked = pairs.drop_duplicates("anchor")
            anchor = asked["anchor"].to_numpy()
            bucket, askers, found = _by_text(
                (anchor % np.uint64(buckets)).astype(np.int64),
                keys[asked["text"].to_numpy()], _codes(anchor))
            yield _rows(ANCHORS, bucket=bucket, askers=askers, anchors=found)

    return rows.select(F.col("__row").alias("row"), "text").mapInArrow(
        run, _ddl(ANCHORS))


def _shared_anchors(table: pa.Table, parts: int) -> pa.Table:
    """Anchors that several slices have asked for, packed by the part that the
    asking text belongs to; what slices have found themselves is passed on."""
    own = table.filter(pc.is_valid(table.column("texts")))
    asked = table.filter(pc.is_valid(table.column("askers")))
    row, anchors = _texts_and_anchors(asked.column("askers"),
                                      asked.column("anchors"))
    shared = pd.Series(anchors).duplicated(keep=False).to_numpy()
    row = row[shared]
    part, texts, found = _by_text(row % parts, row, anchors[shared])
    names = ["part", "texts", "anchors"]
    return pa.concat_tables([
        own.select(["bucket", "texts", "anchors"]).rename_columns(names),
        pa.table([part.cast(pa.int32()), texts, found], names=names)])


def _anchors_of_texts(table: pa.Table) -> pa.Table:
    """All shared anchors of a part, as one value for every text."""
    row, anchors = _texts_and_anchors(table.column("texts"),
                                      table.column("anchors"))
    order = np.argsort(row, kind="stable")
    return pa.table(_packed(row[order], anchors[order]),
                    names=["__row", "__anchors"])


def _passages(marked: DataFrame, buckets: int) -> DataFrame:
    """Step 2 on every slice: the text around shared anchors. Where a slice
    has a passage twice, the larger documents' windows are known to repeat
    and only the smallest document's is sent on."""
    def run(batches):
        for batch in text_slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            keys = batch.column("__row").to_numpy()
            ids = batch.column("doc_id").to_numpy()
            text, first, last, anchor = anchored_windows(data, offsets)
            wanted = [np.frombuffer(a, np.uint32)
                      for a in batch.column("__anchors").to_pylist()]
            known = np.concatenate(wanted) | np.repeat(
                np.arange(len(wanted)), [len(w) for w in wanted]) << 32
            keep = np.isin(_codes(anchor) | text << 32, known)
            text, first, last, anchor = (x[keep] for x in
                                         (text, first, last, anchor))
            sizes = last + LENGTH - first
            passage, _ = distinct(data[_ranges(first, sizes)], sizes)
            least = _least(passage, ids[text])[passage]
            lead = np.flatnonzero(ids[text] == least)
            again = np.flatnonzero(ids[text] > least)
            start = first - offsets[text]
            part, row, spans = _parted(keys[text[again]], start[again],
                                       start[again] + sizes[again], buckets)
            yield _rows(PASSAGES, bucket=part, rows=row, spans=spans)
            bucket = (anchor[lead] % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((lead, bucket))
            lead, bucket = lead[order], bucket[order]
            facts = np.column_stack([_codes(anchor[lead]), start[lead],
                                     sizes[lead]]).astype(np.uint32)
            begins = np.flatnonzero(np.append(
                True, (np.diff(bucket) != 0) | (np.diff(text[lead]) != 0))
                [:len(lead)])
            owner = text[lead[begins]]
            key, packed = _packed(bucket, facts)
            _, owners = _packed(bucket[begins], np.column_stack(
                [keys[owner], ids[owner],
                 np.diff(np.append(begins, len(lead)))]))
            _, strings = _packed(np.repeat(bucket, sizes[lead]),
                                 data[_ranges(first[lead], sizes[lead])])
            yield _rows(PASSAGES, bucket=key, owners=_compressed(owners),
                        facts=_compressed(packed), text=_compressed(strings))

    return marked.mapInArrow(run, _ddl(PASSAGES))


def _least(passage: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The smallest document of every passage."""
    out = np.full(int(passage.max(initial=-1)) + 1, 2 ** 63 - 1)
    np.minimum.at(out, passage, doc)
    return out


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``sizes`` of them, end to end."""
    return np.arange(sizes.sum()) + np.repeat(
        first - np.cumsum(sizes) + sizes, sizes)


def _compare_passages(table: pa.Table, parts: int) -> pa.Table:
    """Step 3 on the passages of a group of anchors; spans that slices have
    found themselves are passed on."""
    own = table.filter(pc.is_valid(table.column("rows"))) \
        .select(["bucket", "rows", "spans"]).rename_columns(
            ["part", "rows", "spans"])
    table = table.filter(pc.is_null(table.column("rows")))
    anchor, start, sizes = _decompressed(table.column("facts"), np.uint32) \
        .reshape(-1, 3).T.astype(np.int64)
    row, doc, counts = _decompressed(table.column("owners"), np.int64) \
        .reshape(-1, 3).T
    row, doc = np.repeat(row, counts), np.repeat(doc, counts)
    passage, begin, end = repeated_parts(
        _decompressed(table.column("text"), np.uint8), sizes, doc, anchor)
    part, row, spans = _parted(row[passage], start[passage] + begin,
                               start[passage] + end, parts)
    return pa.concat_tables([own, pa.table({
        "part": part.cast(pa.int32()), "rows": row, "spans": spans})])


def removed_spans(packed: bytes | None) -> np.ndarray:
    """Begin and end of everything that is removed from a text, in order."""
    return np.frombuffer(packed or b"", np.int64).reshape(-1, 2)


def group_count(docs: DataFrame) -> int:
    """Into how many groups anchors and texts are dealt. A task holds one group
    at a time, so their number grows with the text and their size does not."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               -(-size // GROUP_BYTES))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a column ``__spans``: the byte ranges of
    ``text``, as pairs of 64-bit integers, covered by 50-byte strings that
    also start in a document with a smaller ``doc_id``; null where there are
    none.

    A null id comes before all others. Repeated rows are cut alike and not
    because of each other. A null text is empty. The texts are shuffled once;
    both joins read the same shuffle."""
    buckets = group_count(docs)
    least = -2 ** 63
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    anchors = (_anchors(rows, buckets).groupBy("bucket")
               .applyInArrow(lambda group: _shared_anchors(group, buckets),
                             "part int, texts binary, anchors binary")
               .groupBy("part")
               .applyInArrow(_anchors_of_texts,
                             "__row bigint, __anchors binary"))
    marked = rows.join(anchors, "__row").withColumn(
        "doc_id", F.coalesce("doc_id", F.lit(least)))
    spans = (_passages(marked, buckets).groupBy("bucket")
             .applyInArrow(lambda group: _compare_passages(group, buckets),
                           "part int, rows binary, spans binary")
             .groupBy("part")
             .applyInArrow(_united_rows, "__row bigint, __spans binary"))
    return rows.join(spans, "__row", "left").drop("__row")


def repeated_passages_from(spark: SparkSession, base: str) -> DataFrame:
    """What is removed from every document of the ``documents`` table, and a
    digest of what is left."""
    def run(batches):
        for batch in text_slices(batches, "text"):
            out = []
            for doc_id, text, packed in zip(*(c.to_pylist()
                                              for c in batch.columns)):
                data = (text or "").encode()
                cut = removed_spans(packed)
                edges = np.append(0, cut.ravel()).tolist() + [len(data)]
                kept = hashlib.sha256()
                for low, high in zip(edges[::2], edges[1::2]):
                    kept.update(data[low:high])
                out.append((doc_id, len(data),
                            int((cut[:, 1] - cut[:, 0]).sum()), len(cut),
                            kept.hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(
                    zip(*out), (pa.int64(),) * 4 + (pa.string(),))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans",
                       "kept_sha256"])

    docs = spark.read.parquet(table_path(base, "documents"))
    return repeated_spans(docs.select("doc_id", "text")).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, "
             "n_spans bigint, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts. A character is
    removed only when all of its bytes are."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, packed in zip(texts, spans):
            if text is None or packed is None:
                out.append(text)
                continue
            data, parts, at = text.encode(), [], 0
            for low, high in removed_spans(packed).tolist():
                while low < high and data[low] & 0xC0 == 0x80:
                    low += 1
                while low < high < len(data) and data[high] & 0xC0 == 0x80:
                    high -= 1
                parts.append(data[at:low])
                at = high
            out.append(b"".join([*parts, data[at:]]).decode())
        return pd.Series(out, dtype=object)

    return repeated_spans(docs).withColumn("text", cut("text", "__spans")) \
        .select(*docs.columns)
