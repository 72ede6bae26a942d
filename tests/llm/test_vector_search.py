import math

import numpy as np
import pytest

from refinery.llm import hamming_search, pivot_search, vector_blocks

SCHEMA = "vec_id long, embedding array<float>, vector string, score int"


def _table(spark, n=3000, d=24, seed=1):
    rng = np.random.default_rng(seed)
    x = (rng.normal(size=(n, d)) + 3 * rng.normal(size=(12, d))[rng.integers(0, 12, n)]).astype(np.float32)
    x[200:230] = x[100]  # ties
    rows = [(i, v, "clash", 1) for i, v in enumerate(x.tolist())]
    odd = [[0.0] * d, None, [None] * d, [float("nan")] * d, [float("inf")] * d, [1.0], []]
    rows += [(n + i, v, None, None) for i, v in enumerate(odd)] + [(None, x[0].tolist(), None, None)]
    return x.astype(np.float64), spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_blocks, "VECTORS_PER_BLOCK", 700)
    monkeypatch.setattr(vector_blocks, "QUERIES_PER_BLOCK", 20)


def test_inner_products_equal_brute_force(spark, small_blocks):
    x, table = _table(spark)
    z = np.vstack([np.floor(256 * x), np.zeros((1, x.shape[1]))])
    got = {}
    for r in pivot_search.highest_products(table).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == {i for i in range(len(z)) if i % 50 == 0}
    for q, rows in got.items():
        scores = z @ z[q]
        order = sorted((i for i in range(len(z)) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert sorted(rows) == [(n + 1, i, int(scores[i])) for n, i in enumerate(order)]


def test_nearest_neighbours_reach_their_recall(spark, small_blocks):
    x, table = _table(spark)
    found, hits = {}, 0
    for r in hamming_search.nearest_neighbours(table).collect():
        assert math.isclose(r["score"], float(np.linalg.norm(x[r["query_id"]] - x[r["vec_id"]])), rel_tol=1e-12)
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    assert set(found) == set(range(0, len(x), 100))
    for q, rows in found.items():
        distance = np.linalg.norm(x - x[q], axis=1)
        order = sorted((i for i in range(len(x)) if i != q), key=lambda i: (distance[i], i))[:10]
        assert sorted(rows) == list(range(1, 11))
        hits += len(set(order) & set(rows.values()))
    assert hits >= 0.9 * 10 * len(found)
    assert [found[100][n] for n in range(1, 11)] == list(range(200, 210))


@pytest.mark.parametrize("search", [hamming_search.nearest_neighbours, pivot_search.highest_products])
def test_tiny_and_empty_tables(spark, search):
    # A few hand-made vectors: all other rows are returned when there are fewer than asked for.
    rows = [(0, [1.0, 0.5], None, 1), (1, [0.5, 1.0], None, 1), (2, [2.0, 1.0], None, 1)]
    got = search(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["query_id"], r["rank"]) for r in got) == [(0, 1), (0, 2)]
    assert search(spark.createDataFrame([], SCHEMA)).count() == 0
    assert search(spark.createDataFrame(rows[:1], SCHEMA)).count() == 0


def test_samples_of_very_large_tables_are_not_empty(spark, monkeypatch):
    vectors = vector_blocks.usable_vectors(_table(spark)[1], "vec_id", "embedding")
    monkeypatch.setattr(type(vectors), "count", lambda self: 10_000_000_000)
    assert len(vector_blocks.sample_vectors(vectors, 2000))


@pytest.mark.parametrize("search, k", [(hamming_search.nearest_neighbours, 10), (pivot_search.highest_products, 5)])
def test_repeated_ids_are_searched_and_found_once(spark, search, k):
    x, _ = _table(spark, n=400)
    once = [(i, v, "x", 1) for i, v in enumerate(x.tolist())]
    repeats = once[:150] + [(3, [99.0] * x.shape[1], "x", 1)]
    got = search(spark.createDataFrame(once + repeats, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, search(spark.createDataFrame(once, SCHEMA)).collect()))
    for query in {r["query_id"] for r in got}:
        assert len({r["vec_id"] for r in got if r["query_id"] == query}) == k
