"""Language, toxicity and quality: accuracy on texts that were held out. All
texts and insults here are made up for the tests."""

import random
import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import arrays, language, quality, toxicity
from tillroll.llm.arrays import utf8

SYLLABLES = {"aa": ["the", "ing", "wh", "sh", "ed", "on"],
             "bb": ["le", "eux", "que", "ou", "ai", "tre"]}


def prose(rng, lang, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    langs = ["aa", "bb"] * 60
    return language.fit_language([prose(rng, x) for x in langs], langs)


def test_language_of_held_out_and_odd_texts(spark, model):
    rng = random.Random(2)
    rows = [(i, prose(rng, x), x) for i, x in enumerate(["aa", "bb"] * 20)]
    odd = [(100, None, "x"), (101, "", "x"), (102, "12 -- 7!", "x"),
           (None, prose(rng, "bb"), "bb"), (0, rows[0][1], "aa")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, "
                                             "score string")
    got = language.identify_language(docs, model).collect()
    assert len(got) == 45
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].lang_pred == x for i, _, x in rows)
    assert {by_id[i].lang_pred for i in (100, 101, 102)} == {"und"}
    assert by_id[None].lang_pred == "bb"
    assert all(0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize("last", ["12", "--", "7!"])
def test_last_word_of_a_batch_may_have_no_letter(last):
    """It adds no feature and leaves those of the words before it alone."""
    def features(*words):
        return language.word_features(pa.array(words, pa.large_binary()))

    for (got, offsets), (alone, before) in zip(features("abc", "d", last),
                                               features("abc", "d")):
        assert got.tolist() == alone.tolist()
        assert offsets.tolist() == [*before, before[-1]]


def test_switches_are_found_where_they_are(spark, model):
    rng = random.Random(3)
    text = " ".join([prose(rng, "aa", 40), prose(rng, "bb", 60)])
    row = language.identify_language(
        spark.createDataFrame([(1, text)], "doc_id long, text string"),
        model).first()
    assert row.lang_pred == "bb" and 1 <= row.n_switches <= 3


def test_every_labelled_language_is_learned(spark):
    rows = [(i, "a b c", f"l{i % 230}") for i in range(460)]
    _, langs = language.training_passages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(set(langs)) == 230 and len(langs) == 460


def test_few_of_very_many_rows_are_still_drawn(spark):
    ids = spark.range(40_000_000).withColumnRenamed("id", "doc_id")
    drawn = ids.where(arrays.is_drawn(250, 400_000_000, 3)).count()
    assert 5 <= drawn <= 60
    drawn = ids.where(arrays.is_drawn(1000, 4_000_000_000, 5)).count()
    assert 1 <= drawn <= 30


def test_messages_equal_the_plain_recurrence():
    rng = np.random.default_rng(0)
    emit, trans = rng.random((37, 3)) + 0.01, rng.random((3, 3))
    init, first = rng.random(3), np.zeros(37, bool)
    first[[0, 5, 6, 30]] = True
    want, message = [], None
    for e, new in zip(emit, first):
        message = (init if new else message @ trans) * e
        message = message / message.sum()
        want.append(message)
    assert np.allclose(language._messages(emit, first, trans, init), want)


def test_toxicity_tolerates_deformed_insults(spark):
    rng = random.Random(4)
    bad = ["zorgflak", "muckwit", "drivelor"]

    def toxic(change=lambda w: w):
        words = prose(rng, "aa").split()
        for word in bad + bad:
            words.insert(rng.randrange(len(words)), change(word))
        return " ".join(words)

    texts = [toxic() for _ in range(60)] + [prose(rng, "aa")
                                            for _ in range(120)]
    model = toxicity.fit_toxicity(texts, np.arange(180) < 60)
    changes = [lambda w: w, lambda w: ".".join(w), lambda w: " ".join(w),
               lambda w: w[:3] + "*" + w[3:], lambda w: w[:4] + "x" + w[4:]]
    rows = [(i, toxic(f)) for i, f in enumerate(changes)]
    rows += [(10 + i, prose(rng, "aa")) for i in range(10)]
    rows += [(50, None), (51, ""), (52, "é"), (None, "the")]
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(
        spark.createDataFrame(rows, "doc_id long, text string"),
        model).collect()}
    assert all(got[i] >= 0.5 for i in range(5))
    assert all(v < 0.5 for k, v in got.items() if k is None or k >= 10)


def test_quality_separates_noise_and_keeps_odd_rows(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(400):
        text = prose(rng, "aa")
        if i % 4 == 0:
            text = " ".join(w + "$$$" for w in text.split())
        rows.append((i, text, "s"))
        labels.append((i, int(i % 4 > 0)))
    rows += [(1000, None, None), (1001, "", "s"), (None, "the", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, stats string")
    known = spark.createDataFrame(labels + [(5, None), (None, 1)],
                                  "doc_id long, quality int")
    got = quality.classify_quality(docs, known).collect()
    assert len(got) == 403
    truth = dict(labels)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 40
    assert all(r.predicted == truth[r.doc_id] for r in held)
    kept = quality.keep_quality_documents(docs, known)
    assert kept.columns == docs.columns
    assert kept.where("doc_id is null").count() == 1


def test_quality_without_labels_scores_a_half(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.classify_quality(docs, none).first().score == 0.5


def test_statistics_of_empty_texts_are_finite():
    stats = quality.document_statistics(*utf8(pa.array([None, "", "a", " "])))
    assert stats.shape[0] == 4 and np.isfinite(stats).all()


def test_quality_statistics_take_bounded_memory(spark):
    docs = mock.MagicMock()
    quality.statistics_table(docs)
    run = docs.select.return_value.mapInArrow.call_args.args[0]
    # Made-up texts, 6 MB in one batch.
    batch = pa.record_batch([pa.array(range(3000)),
                             pa.array(["Some words. " * 170] * 3000)],
                            ["doc_id", "text"])
    tracemalloc.start()
    rows = sum(part.num_rows for part in run([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 3000
    assert peak < 120e6
