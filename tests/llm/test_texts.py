"""Repetition, repeated passages, near duplicates, mixing and packing against
brute force on small tables with odd rows."""

import collections
import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import (lookup, mixing, near_duplicates, packing,
                          repetition, suffixes)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, source string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared and periodic parts."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8)))
             for _ in range(400)]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 120)))
           for _ in range(60)]
    passage = " ".join(rng.choices(words, k=20))
    for i in range(40):
        kind, text = i % 5, rng.choice(out[:60]).split(" ")
        if kind == 1:
            text[rng.randrange(len(text))] = "new"
        elif kind == 2:
            text.insert(rng.randrange(len(text)), passage)
        elif kind == 3:
            text = ["The"] * rng.randint(20, 90)
        elif kind == 4:
            text = [" ".join(text) + "\n"] * 2
        out.append(" ".join(text))
    return [*out, None, "", " \n", "x", out[0] * 30]


@pytest.fixture(scope="module")
def docs(spark, texts):
    order = list(range(len(texts)))
    random.Random(7).shuffle(order)
    rows = [(i - 20, texts[k], "r", ["b", "a", None][i % 3])
            for i, k in enumerate(order)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_repetition_counts(docs):
    got = {r.doc_id: r for r in repetition.repetition_rules(
        repetition.repetition_coverage(docs)).collect()}
    for row in docs.collect():
        text = row.text or ""
        words = WORD.findall(text)
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = collections.Counter(grams)
        again = {i + k for i, g in enumerate(grams) if times[g] > 1
                 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(again),
            len(lines) - len(set(lines)))
        five, covered = set(), set()
        for i in range(len(words) - 4):
            gram = tuple(words[i:i + 5])
            if gram in five:
                covered |= set(range(i, i + 5))
            five.add(gram)
        assert r.coverage_5 == pytest.approx(
            sum(len(words[i]) for i in covered) / max(r.word_chars, 1))


def test_repeated_passages(docs):
    seen, want = {}, {}
    for row in sorted(docs.collect()):
        data = (row.text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i:i + 50], row.doc_id) < row.doc_id:
                gone[i:i + 50] = True
        want[row.doc_id] = gone
    for row in suffixes.repeated_spans(docs).collect():
        gone = np.zeros(len((row.text or "").encode()), bool)
        for low, high in suffixes.removed_spans(row['__spans']):
            gone[low:high] = True
        assert (gone == want[row.doc_id]).all()
    cut = suffixes.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()


def test_more_text_makes_more_groups_not_larger_ones(docs, monkeypatch):
    def spans():
        return {r.doc_id: r["__spans"]
                for r in suffixes.repeated_spans(docs).collect()}

    few, want = suffixes.group_count(docs), spans()
    monkeypatch.setattr(suffixes, "GROUP_BYTES", 1000)
    size = sum(len((r.text or "").encode()) for r in docs.collect())
    assert suffixes.group_count(docs) == -(-size // 1000) > few
    assert spans() == want


def test_passages_of_many_anchors_are_compared_in_portions(monkeypatch):
    rng = np.random.default_rng(9)
    passages, anchors = [], []
    for anchor in range(40):
        shared = rng.integers(97, 123, 55, np.uint8).tobytes()
        passages += [shared + b"a", b"b" + shared, b"c" + shared + b"d"]
        anchors += [anchor] * 3
    order = rng.permutation(len(passages))
    strings = pa.array([passages[i] for i in order], pa.large_binary())
    ids, anchors = rng.permutation(len(passages)), np.array(anchors)[order]
    want = set(zip(*suffixes.repeated_windows(strings, ids)))
    merged, sizes = suffixes.merged_intervals, []

    def watched(shards):
        sizes.append(sum(map(len, shards)))
        return merged(shards)

    monkeypatch.setattr(suffixes, "merged_intervals", watched)
    monkeypatch.setattr(suffixes, "MERGED_BYTES", 1000)
    found = list(zip(*suffixes.repeated_by_anchor(strings, ids, anchors)))
    assert len(found) == len(set(found)) and set(found) == want
    assert len(want) == 40 * 2 * 6 and max(sizes) < 1300 and len(sizes) > 6


def test_passages_of_one_common_anchor_are_compared_in_portions(monkeypatch):
    rng = np.random.default_rng(4)
    anchor = b"the same twenty-four byt"
    # Made-up surroundings: some agree on one side or nearly on both.
    sides = [rng.integers(97, 100, 26, np.uint8).tobytes() for _ in range(30)]
    passages = sorted({
        sides[a][b:] + anchor + sides[c][:26 - d]
        for a, b, c, d in zip(*(rng.integers(0, n, 600)
                                for n in (30, 9, 30, 9)))})
    strings = pa.array(passages, pa.large_binary())
    ids = rng.integers(0, 300, len(passages))
    want = set(zip(*suffixes.repeated_windows(strings, ids)))
    merged, sizes = suffixes.merged_intervals, []

    def watched(shards):
        sizes.append(sum(map(len, shards)))
        return merged(shards)

    monkeypatch.setattr(suffixes, "merged_intervals", watched)
    monkeypatch.setattr(suffixes, "MERGED_BYTES", 4000)
    found = set(zip(*suffixes.repeated_by_anchor(
        strings, ids, np.zeros(len(passages), np.int64))))
    assert found == want and want
    assert max(sizes) < 5000 < sum(map(len, passages))


@pytest.mark.parametrize("depth", [8, 10])
def test_merged_order_of_several_shards(depth):
    rng = np.random.default_rng(8)
    shards = [np.append(rng.integers(0, 2, n, np.uint8), [255] * (2 - n % 2))
              .astype(np.uint8) for n in (301, 128, 77)]
    found = np.concatenate(suffixes.merged_intervals(shards, depth))
    strings = [bytes(np.resize(np.roll(s, -i), depth)) for s in shards
               for i in range(len(s))]
    groups = {}
    for number, string in zip(found, strings):
        assert groups.setdefault(number, string) == string
    assert len(groups) == len(set(strings))
    assert [groups[k] for k in sorted(groups)] == sorted(set(strings))


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, size):
    sets = {}
    for row in docs.collect():
        words = WORD.findall(row.text or "")
        sets[row.doc_id] = {tuple(words[i:i + size]) for i in range(
            max(len(words) - size + 1, min(len(words), 1)))}
    low = {i: i for i in sets}
    for _ in range(4):
        for a, b in itertools.combinations(sorted(sets), 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
    got = near_duplicates.near_duplicates(docs, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), low[i]) for i, s in sets.items()}
    if size == 5:
        assert near_duplicates.keep_one_of_each(docs).count() == len(
            set(low.values()))


def test_a_cluster_in_several_parts_keeps_its_links(docs, monkeypatch):
    want = near_duplicates.near_duplicates(docs, 2).collect()
    monkeypatch.setattr(near_duplicates, "PART_SETS", 1)
    assert sorted(near_duplicates.near_duplicates(docs, 2).collect()) == \
        sorted(want)


def test_a_document_between_two_similar_ones_hides_no_link(spark):
    """In every order a signature that agrees with neither sorts between two
    that agree with each other at 48 of 64 places. They are linked, or marked
    as documents whose neighbours were not all compared."""
    signs = np.tile(np.arange(64, dtype=np.uint8) + 100, (3, 1))
    signs[:, ::4] = [[1], [2], [3]]
    signs[:, :4] = [[7, 7, 1, 9], [7, 7, 2, 8], [7, 7, 3, 9]]
    signs[1, 5:] += 64 * (np.arange(5, 64) % 4 > 0).astype(np.uint8)
    rows = [(i, bytearray(x.tobytes())) for i, x in enumerate(signs)]
    links = {tuple(r) for r in near_duplicates.forest_neighbours(
        spark.createDataFrame(rows, "node long, signature binary"))
        .collect()}
    assert (2, 0) in links or {(0, 0), (2, 2)} <= links


def test_rare_shingles_find_every_link(docs):
    """Each document is a component of its own, so every link must be found."""
    sets = {r.doc_id: set(zip(w, w[1:])) or set(w) for r in docs.collect()
            for w in [WORD.findall((r.text or "").lower())]}
    named = lookup.identified(docs).withColumn("node", docs.doc_id)
    alone = near_duplicates.stored_sets(docs, named.select(
        "node", "id_key", "text_hash", docs.doc_id.alias("component")), 2)
    got = {frozenset(r) for r in near_duplicates.rare_shingle_links(
        alone).collect()}
    assert got == {frozenset(p) for p in itertools.combinations(sets, 2)
                   for a, b in [(sets[p[0]], sets[p[1]])]
                   if a and 100 * len(a & b) >= 80 * len(a | b)}


def test_regions_get_deeper_with_the_number_of_documents():
    depths = [near_duplicates.region_depth(n) for n in (0, 1, 10 ** 6, 10 ** 8,
                                                        10 ** 10, 10 ** 12)]
    assert depths == [2, 2, 2, 3, 4, 5]


def test_rows_with_one_id_are_decided_by_their_texts(spark):
    """Made-up rows: id 2 has a copy of document 1 and a text of its own."""
    first, other = ([f"{c}{i}" for i in range(60)] for c in "ab")
    near = other[:59] + ["new"]
    rows = [(1, " ".join(first)), (2, " ".join(first)), (2, " ".join(other)),
            (3, " ".join(near)), (3, " ".join(near)), (None, " ".join(first)),
            (None, None), (4, ""), (4, "")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows],
                                 "doc_id long, text string, row string, "
                                 "id_key string")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.select("doc_id", "text").collect()),
                  key=str) == sorted([rows[0], rows[2], rows[6], rows[7]],
                                     key=str)


def test_unlisted_rows_are_told_apart(spark):
    rows = spark.range(5000)
    marked = lookup.with_maybe_listed(rows, spark.range(0, 5000, 7), ["id"])
    maybe = {r.id for r in marked.where("maybe_listed").collect()}
    assert set(range(0, 5000, 7)) <= maybe and len(maybe) < 1000
    assert marked.count() == 5000


def test_mixture_meets_targets(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)), "r",
             "c" if i % 2 else rng.choice(["a", "b", None]))
            for i in range(3000)]
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA)
    plan = mixing.with_copies(docs.withColumn(
        "mix_size", mixing.word_count("text")))
    taken, target, size = collections.Counter(), {}, collections.Counter()
    for r in plan.collect():
        assert 0 <= r.mix_copies <= 3
        taken[r.source] += r.mix_copies * r.mix_size
        size[r.source] += r.mix_size
        target[r.source] = r.mix_target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - t) <= 0.02 * t + 30 for s, t in target.items())
    assert all(t <= 3 * size[s] + 1e-6 for s, t in target.items())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.exceptAll(mixing.mix_documents(docs)).count() == 0


def test_small_sources_come_near_their_targets(spark):
    """Made-up sources of some fifty documents, a few of them long. No source
    misses its target by more than half of its longest document."""
    rng = random.Random(12)
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(4, 1))), 7,
             f"s{i % 20:02}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, "
                                       "mix_size int, source string")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken, longest = collections.Counter(), collections.Counter()
    for r in mixed.collect():
        assert r.mix_size == 7
        taken[r.source] += len(r.text.split())
    for _, text, _, source in rows:
        longest[source] = max(longest[source], len(text.split()))
    target = {r.source: r.mix_target for r in mixing.with_copies(
        docs.withColumn("mix_size", mixing.word_count("text"))).collect()}
    assert all(abs(taken[s] - t) <= longest[s] / 2 for s, t in target.items())


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    plain = Tokenizer.from_file(path)
    pieces = packing.pack_pieces(
        packing.token_pieces(docs, path, capacity=256), capacity=256).collect()
    ids, places = collections.defaultdict(dict), collections.defaultdict(list)
    for p in pieces:
        ids[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        places[p.sequence_id].append((p.offset, p.length))
    for row in docs.collect():
        got = [x for _, part in sorted(ids[row.doc_id].items()) for x in part]
        assert got == plain.encode(row.text or "",
                                   add_special_tokens=False).ids + [1]
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(p.length for p in pieces)
    assert len(places) <= 1.05 * total / 256 + 1


def test_tokens_of_words_with_signs():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    words = packing.WordTokens(path)
    for text in ["It's A.B,c;d 'tis don't!? x...'s É. <|endoftext|> a.<|b",
                 "a…b. 3.14$ #Tag's *bold*'ll x́. ﬁ ½%", "Å.b"]:
        data = np.frombuffer(text.encode(), np.uint8)
        got, _ = words.encode(data, np.array([0, len(data)]))
        assert got[:-1].tolist() == words.tokenizer.encode(
            text, add_special_tokens=False).ids
    assert zlib.crc32(got.tobytes()) >= 0


def test_known_words_take_little_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    words = packing.WordTokens(path)
    # Made-up words, all different.
    data = np.frombuffer(" ".join(f"w{i:x}" for i in range(100_000)).encode(),
                         np.uint8)
    tracemalloc.start()
    first, _ = words.encode(data, np.array([0, len(data)]))
    size = first.nbytes
    held = tracemalloc.get_traced_memory()[0] - size
    tracemalloc.stop()
    assert held + words.spellings.nbytes < 80 * 100_000
    again, _ = words.encode(data, np.array([0, len(data)]))
    assert (first == again).all()
    assert len(words.spellings) == 100_000


def test_words_with_equal_hashes_keep_their_own_tokens(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    monkeypatch.setattr(packing, "spelling_hashes",
                        lambda s: np.zeros(len(s), np.uint64))
    words = packing.WordTokens(path)
    for text in ["one two three", "three four one", "two five"]:
        data = np.frombuffer(text.encode(), np.uint8)
        got, _ = words.encode(data, np.array([0, len(data)]))
        assert got[:-1].tolist() == words.tokenizer.encode(
            text, add_special_tokens=False).ids


@pytest.mark.parametrize("function", [
    lambda d: repetition.repetition_coverage(d), suffixes.repeated_spans,
    near_duplicates.near_duplicates, mixing.mix_documents])
def test_empty_tables_give_empty_results(spark, function):
    assert function(spark.createDataFrame([], SCHEMA)).count() == 0
