import numpy as np
import pytest

from refinery.llm import vector_blocks
from refinery.llm.hard_negatives import mine_hard_negatives, strassen

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, positives int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 3, 9), (33, 17, 40), (64, 64, 65), (7, 0, 3)])
def test_strassen_equals_the_plain_product(shape):
    rng = np.random.default_rng(1)
    m, k, n = shape
    a, b = rng.integers(-(2**28), 2**28, (m, k)), rng.integers(-(2**28), 2**28, (k, n))
    assert (strassen(a, b, leaf=2) == a @ b).all()


def test_sums_that_overflow_on_the_way_cancel_out():
    a = np.full((4, 4), 2**62, dtype=np.int64)
    assert (strassen(a, np.eye(4, dtype=np.int64), leaf=1) == a).all()


def _brute_force(x, labels):
    found = []
    for a in range(0, len(x), 100):
        scores = x @ x[a]
        order = np.lexsort((np.arange(len(x)), -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            inside = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found += [(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(inside[:10], 1)]
    return sorted(found)


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "VECTORS_PER_BLOCK", 300)
    monkeypatch.setattr(vector_blocks, "QUERIES_PER_BLOCK", 4)
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(1200, 19)) + 2 * rng.normal(size=(6, 19))[rng.integers(0, 6, 1200)]).astype(np.float32)
    labels = np.where(rng.random(1200) < 0.4, 3, rng.integers(0, 5, 1200))  # one label holds half of all rows
    x[500:560] = x[100]  # ties
    rows = [(i, v, int(n), "clash", 1) for i, (v, n) in enumerate(zip(x.tolist(), labels, strict=True))]
    odd = [None, [None] * 19, [float("nan")] * 19, [float("inf")] * 19, [1.0], []]
    rows += [(1200 + i, v, 1, None, None) for i, v in enumerate(odd)]
    rows += [(1300, x[0].tolist(), None, None, None), (None, x[0].tolist(), 1, None, None)] + rows[:120]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == _brute_force(np.floor(256 * x.astype(float)).astype(np.int64), labels)


def test_empty_tables_and_lone_labels_give_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).isEmpty()
    alone = [(0, [1.0, 0.0], 1, None, None), (1, [1.0, 0.5], 2, None, None)]
    assert mine_hard_negatives(spark.createDataFrame(alone, SCHEMA)).isEmpty()
