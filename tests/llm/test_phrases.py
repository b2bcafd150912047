"""Collocations against counting every phrase. Texts are made up."""

import collections
import random
import re

import pytest

from tillroll.llm import phrases

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def counted(rows, least):
    """lang, phrase, a, l, r, n and score of every phrase that is kept."""
    times = collections.defaultdict(collections.Counter)
    total = collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]",
                              (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    times[lang][tuple(words[i:i + k])] += 1
    for lang, f in times.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = collections.Counter()
        for q, a in found.items():
            for k in range(2, len(q)):
                for i in range(len(q) - k + 1):
                    longer[q[i:i + k]] = max(longer[q[i:i + k]], a)
        for p, a in found.items():
            if p not in longer or 100 * longer[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k)
                               for k in range(1, len(p)))
                yield (lang, " ".join(p), a, f[p[:k]], f[p[k:]], total[lang],
                       score)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["a", "B", "é", "new", "York", "city", "of", "the", "x-y", "ﬁ"]
    texts = [" ".join(rng.choices(words, range(10, 0, -1), k=rng.randint(0, 60)))
             for _ in range(150)]
    texts += ["New York city. of\tthe, New York; city"] * 40 + ["a a a a a"] * 9
    return [(t, [None, "en", "fr", "", "en"][i % 5])
            for i, t in enumerate([*texts, None, "", ".,;", "\n \r"])]


def test_collocations_equal_a_full_count(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE", 1500)
    docs = spark.createDataFrame([(t, x, 1) for t, x in rows],
                                 "text string, lang string, n int")
    got = phrases.collocations(docs.repartition(3), least=9, most=25).collect()
    want = collections.defaultdict(list)
    for lang, phrase, a, left, right, n, score in counted(rows, 9):
        want[lang].append((-score, -a, phrase.encode(), left, right, n))
    assert sorted(map(tuple, got)) == sorted(
        (lang, i + 1, p.decode(), -a, left, right, n, -score)
        for lang, found in want.items()
        for i, (score, a, p, left, right, n) in enumerate(sorted(found)[:25]))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs).count() == 0


def test_slots_take_as_many_jobs_for_any_number_of_partitions(spark):
    names = ["spark.sql.shuffle.partitions",
             "spark.sql.adaptive.coalescePartitions.enabled"]
    before = [spark.conf.get(name) for name in names]
    tracker = spark.sparkContext.statusTracker()
    keys = spark.range(-50, 5000).selectExpr("id * 40000 as phrase")

    def jobs(partitions):
        spark.conf.set(names[0], partitions)
        known = set(tracker.getJobIdsForGroup(None))
        found = phrases.slots_of(keys)
        assert found.sum() == len({r.phrase % phrases.SLOTS
                                   for r in keys.collect()})
        return len(set(tracker.getJobIdsForGroup(None)) - known)

    try:
        spark.conf.set(names[1], "false")
        assert jobs(40) == jobs(2)
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
