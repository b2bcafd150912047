"""Training windows against plain tokenizers and sums. Texts are made up."""

import collections
import os
import random

import numpy as np
import pytest

from tillroll.llm import windows


@pytest.fixture(scope="module")
def parts():
    return windows.PartTokens(os.environ["TOKENIZER_DIR"])


def test_parts_have_the_ids_of_whole_texts(parts):
    rng = random.Random(4)
    signs = ["a", "B", "é", " ", "  ", "\n", "\t", " ", " ", ".", ",",
             "'s", "'", "7", "<|endoftext|>", "<|", "漢", "-", "​", "!",
             "don't", "\r\n", "x.y", "\x1c", "　", "’", "\u0085"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40)))
             for _ in range(3000)]
    coded = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(coded), np.uint8)
    ids, bounds = parts.encode(data, np.cumsum([0, *map(len, coded)]))
    for text, low, high in zip(texts, bounds, bounds[1:]):
        assert ids[low:high].tolist() == parts.tokenizer.encode(
            text, add_special_tokens=False).ids + [1], repr(text)


@pytest.mark.parametrize("count", [1, 2, 7, 90])
def test_windows_are_full_and_hold_every_token(count):
    sizes = np.random.default_rng(count).integers(1, 100, count)
    rows = windows.share_out(sizes, 100)
    assert rows[:, 3].max() + 1 == -(-sizes.sum() // 100)
    held, filled = collections.defaultdict(list), collections.defaultdict(list)
    for item, start, length, window, offset in rows.tolist():
        assert length > 0
        held[item] += range(start, start + length)
        filled[window] += range(offset, offset + length)
    assert {i: sorted(v) for i, v in held.items()} == {
        i: list(range(n)) for i, n in enumerate(sizes)}
    assert all(sorted(v) == list(range(len(v))) and len(v) <= 100
               for v in filled.values())
    assert sum(100 - len(v) for v in filled.values()) < 100


def test_differencing_balances_better_than_dealing_in_turn():
    sizes = np.random.default_rng(5).integers(1, 1000, 400)
    spread = [np.ptp(np.bincount(w, sizes, 20)) for w in (
        windows.differencing(sizes, 20), np.arange(400) % 20)]
    assert spread[0] < 40 < spread[1]


def test_every_document_lies_in_windows_once(spark, parts, monkeypatch):
    monkeypatch.setattr(windows, "GROUP_WINDOWS", 4)
    rng = random.Random(5)
    texts = [None, "", "x", "word " * 900] + [
        " ".join(rng.choices(["ab", "cde.", "é f"], k=rng.randint(1, 200)))
        for _ in range(80)]
    docs = spark.createDataFrame(
        [(i, t, 1) for i, t in enumerate([*texts, "again", "again"])],
        "doc_id long, text string, length int").repartition(3)
    ids = collections.defaultdict(dict)
    room = collections.defaultdict(dict)
    for r in windows.windowed_pieces(docs, os.environ["TOKENIZER_DIR"],
                                     64).collect():
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        room[r.sequence_id][r.offset] = r.length
        assert len(r.ids) == 4 * r.length
    for row in docs.collect():
        got = [x for _, part in sorted(ids[row.doc_id].items()) for x in part]
        assert got == parts.tokenizer.encode(
            row.text or "", add_special_tokens=False).ids + [1]
    for places in room.values():
        end = 0
        for offset, length in sorted(places.items()):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(64 - sum(p.values()) for p in room.values()) < 3 * 64


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert windows.windowed_pieces(
        docs, os.environ["TOKENIZER_DIR"]).count() == 0
