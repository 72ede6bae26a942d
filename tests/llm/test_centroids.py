import hashlib

import numpy as np

from refinery.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, leading int"


def _brute_force(x, ids, clusters, rounds):
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    places = x[order[:clusters]].copy()
    for turn in range(rounds + 1):
        distance = ((x[:, None] - places) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        for c in set(nearest) if turn < rounds else ():
            places[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    return nearest, distance.min(axis=1), places


def _rows(x, start=0):
    return [(start + i, v, "clash", None) for i, v in enumerate(x.tolist())]


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(900, 24)) + 2 * rng.normal(size=(9, 24))[rng.integers(0, 9, 900)]).astype(np.float32)
    x[300:420] = x[7]  # many copies of one vector tie everywhere
    odd = [None, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0], []]
    rows = _rows(x) + [(2000 + i, v, None, None) for i, v in enumerate(odd)] + [(None, x[0].tolist(), None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    assigned, clusters = centroids.cluster_vectors(table, clusters=12, dimensions=24)
    nearest, distance, places = _brute_force(np.floor(64 * x.astype(float)).astype(np.int64), range(900), 12, 3)
    got = sorted(tuple(r) for r in assigned.collect())
    assert got == [(i, int(c), int(d)) for i, (c, d) in enumerate(zip(nearest, distance, strict=True))]
    for row in clusters.collect():
        assert row["centroid"] == places[row["cluster"]].tolist()
        assert row["vectors"] == (nearest == row["cluster"]).sum()
        assert row["inertia"] == distance[nearest == row["cluster"]].sum()


def test_repeated_rows_count_each_time_and_small_tables_have_fewer_clusters(spark):
    # Hand-made vectors on a line; the last row repeats the one before it.
    x = np.array([[0.0, 0.0], [1.0, 0.0], [9.0, 0.0]], dtype=np.float32)
    table = spark.createDataFrame([*_rows(x), (2, [9.0, 0.0], None, 1)], SCHEMA)
    assigned, clusters = centroids.cluster_vectors(table, dimensions=2)
    assert sorted(r["vec_id"] for r in assigned.collect()) == [0, 1, 2, 2]
    assert sum(r["vectors"] for r in clusters.collect()) == 4 and clusters.count() == 3


def test_empty_tables_give_no_rows(spark):
    assigned, clusters = centroids.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert assigned.isEmpty() and clusters.isEmpty()


def test_the_rotation_rules_out_most_centroids():
    rng = np.random.default_rng(2)
    spread = np.geomspace(100, 0.1, 40)
    x = np.floor(rng.normal(size=(2000, 40)) * spread).astype(np.int64)
    axes = np.linalg.eigh(np.cov(x.T))[1][:, ::-1]
    leading, rest = centroids.split_rotated(x, axes)
    bound = ((leading[1:] - leading[0]) ** 2).sum(axis=1) + (rest[1:] - rest[0]) ** 2
    true = ((x[1:] - x[0]) ** 2).sum(axis=1)
    assert (bound <= true + 1e-6).all() and (bound > 0.9 * true).mean() > 0.9
