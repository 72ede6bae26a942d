"""Exact highest inner products, with candidates ruled out by a table of pivot distances.

By the triangle inequality the distance of two points is at least the
difference of their distances to any third one.  With many such pivots the
largest difference is a tight lower bound, which turns into an upper bound of
the inner product.  Candidates are evaluated in the order of that bound until
no later one can enter the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.vector_blocks import best_rows, sample_vectors, search_blocks, usable_vectors

PIVOTS = 32
SAMPLE_ROWS = 2000
STEP = 512


def choose_pivots(sample: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Points of the sample that lie far from each other."""
    chosen = [0]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(pivots, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def pivot_table(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every point to every pivot."""
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def highest_in_block(pivots: np.ndarray, k: int, query_ids, queries, ids, vectors) -> tuple:
    """Each query's ``k`` highest inner products in the block, exactly."""
    table, asked = pivot_table(vectors, pivots), pivot_table(queries, pivots)
    norms, out = (vectors**2).sum(axis=1), ([], [], [])
    for qid, query, distances in zip(query_ids, queries, asked, strict=True):
        apart = np.abs(table - distances).max(axis=1)
        # A hair above the bound makes up for rounding in the distances.
        bound = (query @ query + norms - apart**2) / 2
        bound += 1e-9 * (query @ query + norms) + 1e-6
        bound[ids == qid] = -np.inf
        order = np.argsort(-bound)
        order = order[: len(order) - int((ids == qid).sum())]
        rows, scores = np.empty(0, dtype=np.int64), np.empty(0)
        for start in range(0, len(order), STEP):
            if len(rows) == k and bound[order[start]] < scores[-1]:
                break
            rows = np.concatenate([rows, order[start : start + STEP]])
            scores = np.concatenate([scores, vectors[order[start : start + STEP]] @ query])
            best = best_rows(-scores, ids[rows], k)
            rows, scores = rows[best], scores[best]
        for column, values in zip(out, (np.full(len(rows), qid), ids[rows], scores.astype(np.int64)), strict=True):
            column.append(values)
    return tuple(np.concatenate(column) for column in out)


def highest_products(table: DataFrame, query_every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of every row whose ``vec_id`` is divisible by ``query_every``.

    Components are first turned into whole numbers, ``floor(scale * x)``, so
    scores are exact.  Missing vectors and those with missing or non-finite
    components take no part; extra columns are ignored and an empty table
    gives no rows.  Pivots come from a sample of at most ``SAMPLE_ROWS``
    vectors and steer only the order of the work, never the result.
    """
    vectors = usable_vectors(table, "vec_id", "embedding").withColumn(
        "vector", F.transform("vector", lambda v: F.floor(v * scale).cast("double"))
    )
    sample = sample_vectors(vectors, SAMPLE_ROWS)
    if not len(sample):
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = choose_pivots(sample)
    search = lambda *block: highest_in_block(pivots, k, *block)
    return search_blocks(vectors, F.col("vec_id") % query_every == 0, search, k, "long", descending=True)
