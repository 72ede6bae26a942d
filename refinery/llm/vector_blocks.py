"""Running a stated set of query vectors against all vectors, block by block.

Vectors are dealt into blocks of bounded size and so are the queries.  Each
pair of blocks is one small task that returns its best rows for each query;
a ranking over those rows gives the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.storage import materialize

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096


def usable_vectors(table: DataFrame, key: str, vector: str, *others: str) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and ``others`` of the rows that can be compared, stored once.

    Left out are missing vectors, vectors with a missing, NaN or infinite
    component, and vectors whose length isn't the most common one.  Of rows
    that share an id the one with the smallest vector is used, so that every
    id is searched, and found, once.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = table.filter(x.isNotNull() & F.coalesce(finite, F.lit(False)) & F.col(key).isNotNull())
    rows = rows.select(F.col(key).cast("long").alias("vec_id"), x.cast("array<double>").alias("vector"), *others)
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (usual["n"] if usual else 0))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("vector", *others)).alias("row")).select("vec_id", "row.*")
    return materialize(one, "usable-vectors")


def sample_vectors(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` vectors, those whose ids have the smallest hashes; none only if there are none."""
    total, grain = vectors.count(), 1 << 40
    share = min(grain, int(1.1 * grain * rows / max(total, 1)) + 1)
    dice = F.pmod(F.xxhash64("vec_id"), F.lit(grain))
    found = vectors.filter(dice < share).orderBy(dice, "vec_id").limit(rows).collect()
    if total and not found:
        found = vectors.orderBy(dice, "vec_id").limit(rows).collect()
    return np.array([r["vector"] for r in sorted(found)], dtype=np.float64)


def compare_blocks(
    queries: DataFrame, vectors: DataFrame, best: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """What ``best`` returns for every pair of a group of queries and a block of vectors, each pair in a small task.

    Both tables have a ``vec_id`` by which their rows are dealt.
    """
    blocks = -(-vectors.count() // VECTORS_PER_BLOCK) or 1
    groups = -(-queries.count() // QUERIES_PER_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = queries.withColumn("part", deal(groups)).withColumn("block", every(blocks))
    right = vectors.withColumn("block", deal(blocks)).withColumn("part", every(groups))

    def both(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        return best(q, v) if len(q) and len(v) else pd.DataFrame({name: [] for name in names})

    names = [field.split()[0] for field in schema.split(", ")]
    keys = ("block", "part")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(both, schema)


def search_blocks(
    vectors: DataFrame,
    is_query: Column,
    best_of_block: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple],
    k: int,
    score_type: str,
    descending: bool,
) -> DataFrame:
    """The ``k`` best vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``best_of_block(query_ids, queries, ids, vectors)`` returns the query ids,
    vector ids and scores of each query's best rows in the block.  Ties go to
    the smaller ``vec_id``.
    """

    def best(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        found = best_of_block(q["vec_id"].to_numpy(), np.stack(q["vector"]), v["vec_id"].to_numpy(), np.stack(v["vector"]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    near = compare_blocks(vectors.filter(is_query), vectors, best, f"query_id long, vec_id long, score {score_type}")
    order = F.desc("score") if descending else F.asc("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], scores[near]))[:k]]
