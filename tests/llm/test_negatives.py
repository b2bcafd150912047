"""Hard negatives against comparing every pair. Vectors are made up."""

import itertools

import numpy as np
import pytest

from tillroll.llm import negatives

SCHEMA = "vec_id long, label long, vector array<long>, score string"


def compared(rows, anchors):
    for a, label, v, _ in anchors:
        others = sorted((-int(np.dot(v, w)), i, x == label)
                        for i, x, w, _ in rows if i != a)
        for p, i in [(-s, i) for s, i, same in others if same][:5]:
            fits = [(-s, j) for s, j, same in others if not same
                    and 50 * p <= -100 * s <= 95 * p]
            for rank, (n, j) in enumerate(fits[:3]):
                yield a, i, rank + 1, j, p, n


def test_the_curve_visits_each_cell_and_moves_by_one():
    for axes, bits in ((2, 2), (3, 2), (2, 4)):
        cells = np.array(list(itertools.product(range(1 << bits),
                                                repeat=axes)))
        keys = [bytes(k) for k in negatives.hilbert_order(cells, bits)]
        assert len(set(keys)) == len(cells)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("block,sample", [(512, 4096), (16, 40), (7, 0)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block, sample):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "SAMPLE_ROWS", sample)
    monkeypatch.setattr(negatives, "PAGE_BLOCKS", 9)
    rng = np.random.default_rng(3)
    centre = rng.integers(-20, 20, (4, 6))
    rows = [(i, i % 4, (centre[i % 3] + rng.integers(-9, 9, 6)).tolist(), "x")
            for i in range(400)]
    rows += [(400 + i, i % 4, rows[0][2], "x") for i in range(60)]  # one vector
    rows += [(500, 9, [0] * 6, "x"), (501, 8, [-99] * 6, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    chosen = [r for r in rows if r[0] % 20 == 0 or r[0] > 499]
    got = negatives.hard_negatives(table, table.where(
        "vec_id % 20 = 0 or vec_id > 499")).collect()
    assert sorted(map(tuple, got)) == sorted(compared(rows, chosen))


def test_odd_embeddings_take_no_part(spark):
    odd = [(1, [1.0, 2.0], None), (2, None, 1), (3, [1.0, None], 1), (4, [], 1),
           (5, [float("nan"), 1.0], 1), (6, [1.0, float("inf")], 1),
           (7, [0.5, -0.001], 9), (8, [0.5, 1.0], 9)]
    rows = negatives.labelled_vectors(spark.createDataFrame(
        odd, "vec_id long, embedding array<float>, label int")).collect()
    assert [tuple(r) for r in rows] == [(7, 0, [128, -1]), (8, 9, [128, 256])]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(empty, empty).count() == 0
