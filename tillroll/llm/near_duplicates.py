"""Near-duplicate documents with a MinHash LSH forest and exact links.

A document is the set of its word shingles. Its MinHash signature is a short
string in which two documents agree at about as many places as their sets
overlap. The forest keeps several sorted orders of all signatures, each
beginning at another place of the string. Similar documents share a prefix in
some of the orders, and all documents of such a region are compared with each
other. How long the prefix is depends on the region and on the number of
documents: it grows until unrelated documents no longer fill a region.

Neighbours whose signatures agree well enough form loose clusters. Their full
shingle sets are stored once, and every link is confirmed on them: clusters are
compared in parts of bounded size. Documents of a cluster with several parts
that are still apart, and documents of regions that stay crowded, as among texts
made from one template, meet through the rarest shingles of their sets, which no
two similar sets can miss. Documents with equal sets count as one until the end,
so thousands of copies cost as much as one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (lower_ascii, mix64, text_slices, utf8,
                                 words_of)
from tillroll.llm.lookup import (ROW, identified, with_maybe_listed,
                                 without_listed)
from tillroll.operators.graph import connected_components
from tillroll.operators.lineage import materialise
from tillroll.sources.tables import table_path

HASHES = 64
ORDERS = 16  # sorted orders, each beginning four places further on
SIMILARITY = 80  # percent of the union that two linked sets share
# Two sets at that similarity agree at 51 of 64 places on average; fewer than
# this many is four and a half standard deviations less.
LEAST_AGREEMENT = 37
# Documents of a region that are all compared with each other.
REGION = 32
CHUNK_ROWS = 1 << 17  # rows of a sorted order looked at together
RARITY_SAMPLE = 1000  # documents that tell which shingles are frequent
FREQUENT_SHINGLES = 1 << 17  # most of them that are told apart
# Sets compared with each other in one task, and the shingles that make a long
# set count as one more.
PART_SETS = 256
SET_SHINGLES = 4096
SLICE = 1 << 19  # bytes of text or of sets worked on at once
SPOKESMEN = 8  # sets that stand for a group of linked sets of one part
OWNER_BITS = 14  # texts of a slice; the other bits of a key are the shingle
LABELS = np.uint64(64 - OWNER_BITS)


def spelling_hashes(spellings: pa.Array) -> np.ndarray:
    """A 64-bit hash of every byte string: the sum of one random number for
    each byte at its place."""
    data, offsets = utf8(spellings)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64(place * 256 + data), out=total[1:])
    return mix64(total[offsets[1:]] - total[offsets[:-1]])


def shingle_sets(data: np.ndarray, offsets: np.ndarray,
                 size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, as sorted 50-bit hashes end to end,
    and the n + 1 offsets. A text with fewer words than ``size`` is one
    shingle; a text without words has none."""
    words = words_of(lower_ascii(data), offsets)
    hashes = spelling_hashes(words.spellings)[words.ids]
    count, owners = len(hashes), words.owners.astype(np.uint64)
    rolled = np.zeros(count, np.uint64)
    left = words.offsets[1:][words.owners] - np.arange(count)
    for k in range(size):
        ahead = np.zeros(count, np.uint64)
        ahead[:max(count - k, 0)] = hashes[k:]
        rolled = np.where(left > k, mix64(rolled + ahead), rolled)
    whole = left >= size
    first = words.offsets[:-1][np.diff(words.offsets) > 0]
    whole[first] = True
    keys = np.unique((owners[whole] << LABELS)
                     | (rolled[whole] >> np.uint64(OWNER_BITS)))
    bounds = np.searchsorted(keys >> LABELS, np.arange(len(offsets)))
    return keys & np.uint64((1 << int(LABELS)) - 1), bounds


def packed_sets(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Sets laid end to end as one binary value each."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1,
        [None, pa.py_buffer(bounds.astype(np.int64) * 8),
         pa.py_buffer(np.ascontiguousarray(shingles))]).cast(pa.binary())


def unpacked_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Inverse of :func:`packed_sets`."""
    data, offsets = utf8(column)
    return data.view(np.uint64), offsets // 8


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, id_key, text_hash, n_shingles, content (equal for equal sets)
    and signature of every row of ``docs`` (doc_id, text)."""
    seeds = mix64(np.arange(1, HASHES + 1)) | np.uint64(1)

    def run(batches):
        for batch in text_slices(batches, "text", SLICE):
            for at in range(0, batch.num_rows, 1 << OWNER_BITS):
                yield sign(batch.slice(at, 1 << OWNER_BITS))

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, bounds = shingle_sets(*utf8(batch.column("text")), size)
        sizes = np.diff(bounds)
        filled = np.flatnonzero(sizes)
        begins = bounds[:-1][filled]
        signs = np.zeros((len(sizes), HASHES), np.uint8)
        content = np.zeros((len(sizes), 2), np.uint64)
        if len(filled):
            mixed = mix64(shingles)
            for k, seed in enumerate(seeds):
                low = np.minimum.reduceat(mixed * seed, begins)
                signs[filled, k] = mix64(low) & np.uint64(255)
            content[filled, 0] = np.add.reduceat(mixed, begins)
            content[filled, 1] = np.add.reduceat(mix64(mixed), begins)
        return pa.RecordBatch.from_pydict({
            **{c: batch.column(c) for c in ("doc_id", *ROW)},
            "n_shingles": sizes,
            "content": pa.array([c.tobytes() for c in content], pa.binary()),
            "signature": pa.array([s.tobytes() for s in signs], pa.binary())})

    named = identified(docs.select("doc_id", "text"))
    return named.withColumn("doc_id", F.col("doc_id").cast("bigint")) \
        .mapInArrow(run, "doc_id bigint, id_key bigint, text_hash bigint, "
                         "n_shingles bigint, content binary, signature binary")


def region_links(turns: np.ndarray, keys: np.ndarray, ids: np.ndarray,
                 depth: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Links between the documents of each region in a stretch of the sorted
    orders. A region shares ``depth`` places, or one more where that many are
    shared by more than REGION documents. A document of a region that is still
    crowded, or that the stretch may have cut, is linked with itself and with
    the neighbour it agrees with."""
    def sizes(begins: np.ndarray) -> np.ndarray:
        runs = np.diff(np.append(np.flatnonzero(begins), len(ids)))
        return np.repeat(runs, runs)

    begins, finer = np.ones((2, len(ids)), bool)
    begins[1:] = ((keys[1:, :depth] != keys[:-1, :depth]).any(1)
                  | (turns[1:] != turns[:-1]))
    finer[1:] = keys[1:, depth] != keys[:-1, depth]
    begins = begins | (finer & (sizes(begins) > REGION))
    region = np.cumsum(begins)
    crowded = ((sizes(begins) > REGION) | (region == region[0])
               | (region == region[-1]))
    src, dst = [ids[crowded]], [ids[crowded]]
    for ahead in range(1, min(REGION, len(ids))):
        pair = region[ahead:] == region[:-ahead]
        if ahead > 1:
            pair &= ~crowded[ahead:]
        pair = np.flatnonzero(pair)
        if not len(pair):
            break
        pair = pair[(keys[pair] == keys[pair + ahead]).sum(1)
                    >= LEAST_AGREEMENT]
        src.append(ids[pair + ahead])
        dst.append(ids[pair])
    return np.concatenate(src), np.concatenate(dst)


def region_depth(documents: int) -> int:
    """Places that a region shares, at least two: so many that unrelated
    signatures, with 256 values for each place, fill it by half at most."""
    return max(2, math.ceil(math.log2(max(documents, 1) * 2 / REGION) / 8))


def forest_neighbours(signed: DataFrame) -> DataFrame:
    """Candidate links (src, dst) from (node, signature): documents of one
    region in any sorted order whose signatures agree. A link of a document
    with itself says that not all of its neighbours were compared."""
    step, depth = HASHES // ORDERS, region_depth(signed.count())
    turned = F.concat(F.expr(f"substring(signature, turn * {step} + 1)"),
                      F.expr(f"substring(signature, 1, turn * {step})"))
    orders = (signed.withColumn("turn", F.explode(
                  F.sequence(F.lit(0), F.lit(ORDERS - 1))))
              .select("turn", turned.alias("key"), "node"))

    def links(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        keys = np.frombuffer(b"".join(table.column(1).to_pylist()), np.uint8)
        src, dst = region_links(table.column(0).to_numpy(),
                                keys.reshape(-1, HASHES),
                                table.column(2).to_numpy(), depth)
        return pa.RecordBatch.from_pydict({"src": src, "dst": dst})

    def run(batches):
        held, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= CHUNK_ROWS:
                yield links(held)
                held, rows = [], 0
        if held:
            yield links(held)

    return (orders.repartitionByRange("turn", "key", "node")
            .sortWithinPartitions("turn", "key", "node")
            .mapInArrow(run, "src bigint, dst bigint").distinct())


def linked_groups(ids: np.ndarray, shingles: np.ndarray, bounds: np.ndarray,
                  percent: int = SIMILARITY) -> np.ndarray:
    """Compare sets on all their shingles and return for each the smallest id
    it is connected with."""
    sizes = np.diff(bounds)
    count = len(sizes)
    owner = np.repeat(np.arange(count), sizes)
    column, which = pd.factorize(shingles)
    held = np.bincount(column, minlength=len(which))
    number = np.cumsum(held > 1) - 1  # a shingle of one set is in no overlap
    keep = held[column] > 1
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((count, count), np.float32)
    wide = 2048
    for low in range(0, int(held[held > 1].size), wide):
        part = slice(*np.searchsorted(column, [low, low + wide]))
        table = np.zeros((count, wide), np.float32)
        table[owner[part], column[part] - low] = 1
        common += table @ table.T
    union = sizes[:, None] + sizes[None] - common
    linked = 100 * common.astype(np.float64) >= percent * union
    group = np.full(count, -1)
    for start in np.argsort(ids, kind="stable"):
        if group[start] >= 0:
            continue
        group[start], front = start, np.array([start])
        while len(front):
            front = np.flatnonzero(linked[front].any(0) & (group < 0))
            group[front] = start
    return ids[group]


def stored_sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """The columns of ``members`` and the packed shingle set of the row of
    ``docs`` that id_key and text_hash name. Only texts that may be named are
    shuffled, each once."""
    named = with_maybe_listed(identified(docs.select("doc_id", "text")),
                              members, ROW).where("maybe_listed")
    once = Window.partitionBy(*ROW).orderBy("node")
    texts = (named.select(*ROW, "text")
             .join(members.hint("merge"), ROW)
             .withColumn("copy", F.row_number().over(once))
             .where("copy = 1").drop("copy", *ROW))
    kept = [f for f in members.schema.fields if f.name not in ROW]
    names = [f.name for f in kept]

    def run(batches):
        for batch in text_slices(batches, "text", SLICE):
            for at in range(0, batch.num_rows, 1 << OWNER_BITS):
                rows = batch.slice(at, 1 << OWNER_BITS)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in names), packed_sets(
                        *shingle_sets(*utf8(rows.column("text")), size))],
                    names=[*names, "shingles"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return texts.select(*names, "text").mapInArrow(
        run, f"{schema}, shingles binary")


def linked_in_parts(sets: DataFrame, seed: int) -> DataFrame:
    """Compare the sets of each cluster on all their shingles. ``sets`` has
    node, cluster and shingles. A large cluster is dealt into parts, and only
    sets of one part are compared.

    Returns node, cluster, parts and low, the smallest node of the part that
    the node is connected with."""
    weight = 1 + F.floor(F.length("shingles") / (8 * SET_SHINGLES))
    parts = (sets.groupBy("cluster").agg(
                 F.ceil(F.sum(weight) / PART_SETS).cast("int").alias("parts"))
             .where("parts > 1"))
    dealt = (sets.select("node", "cluster", "shingles")
             .join(parts, "cluster", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("node", F.lit(seed)),
                                        F.col("parts"))))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        low = linked_groups(nodes, *unpacked_sets(table.column("shingles")))
        return pa.table({"node": nodes, "cluster": table.column("cluster"),
                         "parts": table.column("parts"), "low": low})

    return dealt.groupBy("cluster", "part").applyInArrow(
        compare, "node bigint, cluster bigint, parts int, low bigint")


def frequent_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several sets of a sample hold, in order, and how many
    hold them. Both the sample and the list are bounded."""
    place = F.xxhash64("node") / F.lit(2.0 ** 64) + 0.5
    sample = sets.where(place * sets.count() < RARITY_SAMPLE)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"shingle": unpacked_sets(
                batch.column(0))[0].astype(np.int64)})

    found = (sample.select("shingles").mapInArrow(run, "shingle bigint")
             .groupBy("shingle").count().where("count > 1")
             .orderBy(F.desc("count"), "shingle").limit(FREQUENT_SHINGLES)
             .toArrow())
    shingles = found.column(0).to_numpy().astype(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found.column(1).to_numpy()[order]


def rare_shingle_links(sets: DataFrame) -> DataFrame:
    """Every link (src, dst) between the rows of ``sets`` (node, component,
    shingles) that lie in different components. Rows of one component are
    known to be connected.

    With the shingles of all sets in one order, the first one that two similar
    sets share comes early in both: what follows it must hold the whole
    overlap. Rare shingles come first, so few other sets meet there. The order
    decides only how many pairs are compared, not which links are found."""
    frequent, times = frequent_shingles(sets)
    frequent = np.append(frequent, np.uint64(2 ** 64 - 1))
    times = np.append(times, 0)

    def early(batches):
        for batch in text_slices(batches, "shingles", SLICE):
            shingles, bounds = unpacked_sets(batch.column("shingles"))
            sizes = np.diff(bounds)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            found = np.searchsorted(frequent, shingles)
            held = np.where(frequent[found] == shingles, times[found], 0)
            order = np.lexsort((shingles, held, owner))
            left = bounds[1:][owner] - np.arange(len(owner))
            keep = 100 * left >= SIMILARITY * sizes[owner]
            owner = owner[keep]
            yield pa.RecordBatch.from_pydict({
                "shingle": shingles[order][keep].astype(np.int64),
                **{c: batch.column(c).take(pa.array(owner))
                   for c in ("node", "component", "weight")},
                "size": sizes[owner], "left": left[keep]})

    def compare(batches):
        for batch in text_slices(batches, "shingles", SLICE):
            for at in range(0, batch.num_rows, 1 << OWNER_BITS):
                rows = batch.slice(at, 1 << OWNER_BITS)
                keys, sizes = [], 0
                for name in ("shingles", "others"):
                    shingles, bounds = unpacked_sets(rows.column(name))
                    owner = np.repeat(np.arange(rows.num_rows, dtype=np.uint64),
                                      np.diff(bounds))
                    keys.append((owner << LABELS) | shingles)
                    sizes = sizes + np.diff(bounds)
                both = np.intersect1d(*keys, assume_unique=True) >> LABELS
                common = np.bincount(both.astype(np.int64),
                                     minlength=rows.num_rows)
                linked = 100 * common >= SIMILARITY * (sizes - common)
                yield rows.select(["src", "dst"]).filter(pa.array(linked))

    weights = sets.groupBy("component").agg(F.count("*").alias("weight"))
    postings = materialise(
        sets.select("node", "component", "shingles").join(weights, "component")
        .mapInArrow(early, "shingle bigint, node bigint, component bigint, "
                           "weight bigint, size bigint, left bigint")
        .select("shingle", "node", "size", "left",
                F.struct("weight", "component").alias("rank")))
    # The largest component at a shingle is only met by the others, so a
    # thousand documents that are linked already cost no comparison.
    met = (postings.groupBy("shingle")
           .agg(F.max("rank").alias("top"), F.min("rank").alias("low"))
           .where("low < top").select("shingle", "top"))
    a = postings.join(met, "shingle").where("rank < top").alias("a")
    overlap = F.least("a.left", "b.left") * (100 + SIMILARITY)
    pairs = (a.join(postings.alias("b"),
                    (F.col("a.shingle") == F.col("b.shingle"))
                    & (F.col("a.rank") < F.col("b.rank"))
                    & (overlap >= SIMILARITY * (F.col("a.size")
                                                + F.col("b.size"))))
             .select(F.col("a.node").alias("src"),
                     F.col("b.node").alias("dst")).distinct())
    return (pairs.join(sets.select(F.col("node").alias("src"), "shingles"),
                       "src")
            .join(sets.select(F.col("node").alias("dst"),
                              F.col("shingles").alias("others")), "dst")
            .select("src", "dst", "shingles", "others")
            .mapInArrow(compare, "src bigint, dst bigint"))


def exact_groups(sets: DataFrame) -> DataFrame:
    """Groups (node, component) of all rows of ``sets`` (node, cluster,
    crowded, shingles) that are connected by exact links. They are found within
    parts of clusters, then between a few sets of each group of linked ones,
    and at last wherever rows are still apart."""
    linked = materialise(linked_in_parts(sets, 1))
    group = Window.partitionBy("cluster", "low").orderBy(F.xxhash64("node"))
    speakers = (linked.where("parts > 1")
                .withColumn("turn", F.row_number().over(group))
                .where(F.col("turn") <= SPOKESMEN).select("node"))
    again = linked_in_parts(sets.join(speakers, "node"), 2)
    groups = connected_components(
        linked.select("node", "low").unionByName(again.select("node", "low"))
        .toDF("src", "dst"))
    placed = materialise(
        linked.select("node", "cluster", "parts").join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node")))
    broken = (placed.where("parts > 1").groupBy("cluster")
              .agg(F.min("component").alias("low"),
                   F.max("component").alias("high"))
              .where("low < high").select("cluster", F.lit(True)
                                          .alias("broken")))
    still = (placed.join(broken, "cluster", "left")
             .join(sets.select("node", "crowded"), "node")
             .where(F.col("crowded") | F.coalesce("broken", F.lit(False)))
             .select("node", "component"))
    apart = materialise(
        with_maybe_listed(sets.select("node", "shingles"), still, ["node"])
        .where("maybe_listed").drop("maybe_listed").join(still, "node"))
    ends = apart.select("node", "component")
    merged = connected_components(
        rare_shingle_links(apart)
        .join(ends.toDF("src", "from"), "src").join(ends.toDF("dst", "to"),
                                                    "dst")
        .select(F.col("from").alias("src"), F.col("to").alias("dst")))
    return (placed.select("node", F.col("component").alias("part"))
            .join(merged.toDF("part", "component"), "part", "left")
            .select("node", F.coalesce("component", "part")
                    .alias("component")))


def near_duplicates(docs: DataFrame, size: int = 5) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) that are connected by links
    between sets of ``size``-word shingles sharing 80 % of their union.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (whether the row stands for its group), besides id_key and
    text_hash, which name the row. A text without words is linked with nothing.
    Rows are decided one by one, also where they share an id; exact repeats of
    a row share its result. A null id comes after all others."""
    rows = materialise(signatures(docs, size))
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW)
    classes = materialise(
        rows.where("n_shingles > 0").groupBy("content").agg(
            F.min("doc_id").alias("least_id"), F.min(name).alias("first"),
            F.min("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()))
    near = materialise(forest_neighbours(classes.select("node", "signature")))
    ends = near.select(F.explode(F.array("src", "dst")).alias("node"),
                       (F.col("src") == F.col("dst")).alias("crowded"))
    members = materialise(
        ends.groupBy("node").agg(F.max("crowded").alias("crowded"))
        .join(connected_components(near), "node", "left")
        .join(classes.select("node", *(F.col(f"first.{c}") for c in ROW)),
              "node")
        .select("node", *ROW, "crowded",
                F.coalesce("component", "node").alias("cluster")))
    sets = materialise(stored_sets(docs, members, size))
    groups = exact_groups(sets)
    placed = classes.join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    heads = placed.groupBy("component").agg(
        F.min("least_id").alias("component_id"), F.min("first").alias("head"))
    named = placed.join(heads, "component").select("content", "component_id",
                                                   "head")
    filled = F.col("n_shingles") > 0
    return (rows.join(named, "content", "left")
            .select("doc_id", "n_shingles",
                    F.when(filled, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"),
                    (~filled | F.col("head").eqNullSafe(name)).alias("kept"),
                    *ROW))


def near_duplicates_from(spark: SparkSession, base: str,
                         size: int = 2) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(
        spark.read.parquet(table_path(base, "documents")), size) \
        .select("doc_id", "n_shingles", "component_id", "kept")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates in ``docs``, and one of rows
    that repeat id and text. Texts without words are no near duplicates."""
    verdicts = (near_duplicates(docs).groupBy(*ROW)
                .agg(F.min("kept").alias("kept"), F.count("*").alias("rows"))
                .where("not kept or rows > 1").select(*ROW, "kept"))
    return without_listed(docs, materialise(verdicts))
